"""Detect trips that deduplication missed because they were resent with slightly different timestamps.

Two trips match when their zones and fare are equal and both timestamps are within a tolerance.
Trips are bucketed into a grid by pickup and dropoff time, so matches lie in the same or adjacent cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    ifnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripmill.functions.times import seconds, time_bucket
from tripmill.operators.components import connected_components
from tripmill.operators.joins import broadcast_if_small
from tripmill.runtime import materialize
from tripmill.schemas import ROUTE_KEY, TRIP_KEY

TOLERANCE_SECONDS = 15
TRIPS_PER_SALT = 256

MATCH_COLUMNS = (*ROUTE_KEY, "fare_amount")
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
CELL_KEY = (*MATCH_COLUMNS, "x", "y")

# Block width in cells. Larger blocks have fewer boundary trips but more rows to sort.
BLOCK_CELLS = 240

# Components are first computed within ranges of this many cells to spread long chains across tasks.
STRETCH_CELLS = 20_000

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_near_duplicate_pairs(
    staged: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    part_size: int = TRIPS_PER_SALT,
) -> DataFrame:
    """Return one row per pair of near-duplicate trips, with the earlier trip first.

    Each trip is compared only with trips in the same or adjacent cells, so the cost is proportional to the
    number of pairs found. Cells with more than `part_size` trips are salted to spread their join across
    multiple tasks.
    """
    trips = materialize(
        _assign_grid_cells(
            _filter_candidates(staged.select(*TRIP_KEY, "vendor_id"), tolerance),
            tolerance,
        )
    )
    first, second = (
        trips.selectExpr(
            *CELL_KEY,
            f"pickup_datetime AS {side}_pickup",
            f"dropoff_datetime AS {side}_dropoff",
            f"vendor_id AS {side}_by",
        )
        for side in ("first", "second")
    )
    same_x_offsets = ((0, -1), (0, 0))
    return (
        _salted_join(
            _explode_neighbour_cells(first, same_x_offsets + FORWARD_NEIGHBOUR_OFFSETS),
            second,
            part_size,
        )
        .filter("(first_pickup, first_dropoff) < (second_pickup, second_dropoff)")
        .filter(col("second_pickup") - col("first_pickup") <= seconds(tolerance))
        .filter(
            F.abs(col("second_dropoff") - col("first_dropoff")) <= seconds(tolerance)
        )
        .selectExpr(
            *MATCH_COLUMNS,
            "first_pickup",
            "first_dropoff",
            "second_pickup",
            "second_dropoff",
            "ifnull(first_by = second_by, false) AS same_vendor",
        )
    )


def find_near_duplicate_clusters(
    trips: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return every trip that has a near duplicate, with its cluster's size and earliest trip.

    Trip pairs are never generated. All trips in a cell match each other, so connected components are
    computed over cells, each of which has at most eight neighbours regardless of its trip count.
    """
    candidates = materialize(
        _assign_grid_cells(
            _filter_candidates(trips.select(*TRIP_KEY), tolerance), tolerance
        )
    )
    edges = _find_linked_cells(candidates, tolerance).select(
        _cell_id(col("x") - col("dx"), col("y") - col("dy")).alias("one"),
        _cell_id(col("x"), col("y")).alias("other"),
        *MATCH_COLUMNS,
        expr(f"x div {STRETCH_CELLS} AS stretch"),
    )
    members = (
        candidates.withColumn("node", _cell_id(col("x"), col("y")))
        .join(
            connected_components(edges, near=[*MATCH_COLUMNS, "stretch"]),
            "node",
            "left",
        )
        .select(*TRIP_KEY, coalesce("component", "node").alias("component"))
    )
    clusters = (
        members.groupBy("component")
        .agg(
            F.min(struct(*TIME_COLUMNS)).alias("keeper"),
            count("*").alias("cluster_size"),
        )
        .filter(col("cluster_size") > 1)
    )
    return members.join(materialize(clusters), "component").select(
        *TRIP_KEY,
        col("keeper.pickup_datetime").alias("keeper_pickup"),
        col("keeper.dropoff_datetime").alias("keeper_dropoff"),
        "cluster_size",
        (struct(*TIME_COLUMNS) == col("keeper")).alias("is_keeper"),
    )


def _salted_join(left: DataFrame, right: DataFrame, part_size: int) -> DataFrame:
    """Join on the cell key, salting skewed cells of `right` by row count and replicating `left` to every salt."""
    salt_counts = right.groupBy(*CELL_KEY).agg(
        ceil(count("*") / part_size).alias("parts")
    )
    if salt_counts.filter("parts > 1").isEmpty():
        return left.join(right, list(CELL_KEY))
    skewed_cells = broadcast_if_small(materialize(salt_counts.filter("parts > 1")))
    num_salts = ifnull("parts", lit(1))
    salts = explode(sequence(lit(0), num_salts - 1)), pmod(
        xxhash64(*right.columns), num_salts
    )
    # An explicit partition count stops AQE from coalescing these partitions: their input is small but their output is large.
    num_partitions = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.join(skewed_cells, list(CELL_KEY), "left")
        .withColumn("salt", salt)
        .drop("parts")
        .repartition(num_partitions, *CELL_KEY, "salt")
        for df, salt in zip((left, right), salts)
    )
    return left.join(right, [*CELL_KEY, "salt"])


def _filter_candidates(trips: DataFrame, tolerance: int) -> DataFrame:
    """Drop trips that cannot have a near duplicate (nearly all of them) using a single shuffle.

    Within a block of cells, a trip is kept if the previous or next pickup is within the tolerance. Trips
    near a block boundary are always kept, since their match may be in another block.
    """
    max_gap = seconds(tolerance)
    width = tolerance * BLOCK_CELLS
    block_window = Window.partitionBy(
        *MATCH_COLUMNS,
        *[time_bucket(col(time_col), width) for time_col in TIME_COLUMNS],
    ).orderBy("pickup_datetime")
    pickup = col("pickup_datetime")
    near_boundary = [
        time_bucket(col(time_col) - max_gap, width)
        != time_bucket(col(time_col) + max_gap, width)
        for time_col in TIME_COLUMNS
    ]
    nearest_gap = least(
        pickup - lag(pickup).over(block_window),
        lead(pickup).over(block_window) - pickup,
    )
    return (
        trips.dropna(subset=list(ROUTE_KEY))
        .withColumn("_nearest", nearest_gap)
        .filter((col("_nearest") <= max_gap) | near_boundary[0] | near_boundary[1])
        .drop("_nearest")
    )


def _assign_grid_cells(trips: DataFrame, tolerance: int) -> DataFrame:
    return trips.withColumns(
        {
            axis: time_bucket(col(time_col), tolerance)
            for axis, time_col in zip("xy", TIME_COLUMNS)
        }
    )


def _explode_neighbour_cells(
    df: DataFrame, offsets: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Emit each row once per offset, shifting its cell by that offset and recording it as `dx` and `dy`."""
    offsets_sql = ", ".join(f"({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    shifted_coords = {"x": col("x") + col("dx"), "y": col("y") + col("dy")}
    return df.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        shifted_coords
    )


def _cell_id(x: Column, y: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so both produce the same string.
    return concat_ws(" ", *ROUTE_KEY, col("fare_amount") + 0.0, x, y)


def _find_linked_cells(candidates: DataFrame, tolerance: int) -> DataFrame:
    """Return each cell and offset for which a trip in cell (x, y) matches one in cell (x - dx, y - dy).

    Each trip is shifted by the tolerance in the direction of the offset, giving a corner of its search range.
    A trip in the neighbouring cell matches if it does not exceed that corner on either axis. Sorting on one
    axis and taking a running minimum on the other checks all corners in a single pass.
    """
    occupied_cells = candidates.select(*CELL_KEY).distinct()
    corners = _explode_neighbour_cells(candidates, FORWARD_NEIGHBOUR_OFFSETS).join(
        occupied_cells, list(CELL_KEY), "left_semi"
    )
    neighbour_trips = candidates.join(
        corners.select(*CELL_KEY, "dx", "dy").distinct(), list(CELL_KEY)
    )

    def add_sweep_coords(df: DataFrame, is_corner: bool) -> DataFrame:
        shift = seconds(tolerance if is_corner else 0)
        epoch_times = [
            col(time_col) - expr("TIMESTAMP_NTZ '1970-01-01'")
            for time_col in TIME_COLUMNS
        ]
        sweep_coord, cross_coord = (
            time * col(offset_col) + shift
            for time, offset_col in zip(epoch_times, ("dx", "dy"))
        )
        return df.withColumns(
            {"along": sweep_coord, "across": cross_coord, "corner": lit(is_corner)}
        )

    sweep_window = Window.partitionBy(*CELL_KEY, "dx", "dy").orderBy("along")
    return (
        add_sweep_coords(corners, True)
        .unionByName(add_sweep_coords(neighbour_trips, False))
        .withColumn(
            "nearest", F.min(when(~col("corner"), col("across"))).over(sweep_window)
        )
        .filter(col("corner") & (col("nearest") <= col("across")))
        .select(*CELL_KEY, "dx", "dy")
        .distinct()
    )
