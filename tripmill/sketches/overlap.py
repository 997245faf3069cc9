"""Estimate overlap between loads using one-permutation MinHash signatures (Li, Owen and Zhang, 2012).

Trip keys are hashed into bins, and a load's signature is the minimum hash in each bin. The Jaccard similarity
of two loads is estimated as the fraction of matching bins among those that are non-empty in either load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    ifnull,
    lit,
    pmod,
    sequence,
)

from tripmill.functions.keys import key_hash
from tripmill.plans.staging import is_valid
from tripmill.schemas import LOAD_KEY, TRIP_KEY
from tripmill.warehouse.spec import TableSpec
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

LOAD_SIGNATURES = TableSpec("summaries.load_signatures")

# The standard error of an estimate is at most 0.5 / sqrt(NUM_BINS), which is below 0.01.
NUM_BINS = 4096

# The matrix of load pairs is partitioned into tiles with about this many loads per side.
LOADS_PER_TILE = 1000

FIRST_LOAD_KEY = ["first_taxi_type", "first_extracted_at"]
SECOND_LOAD_KEY = ["second_taxi_type", "second_extracted_at"]
LOAD_ORDER_CONDITION = (
    "(first_extracted_at, first_taxi_type) < (second_extracted_at, second_taxi_type)"
)


def sign_loads(raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW) -> DataFrame:
    """Compute MinHash signatures: up to `NUM_BINS` rows per load, with the minimum hash of valid trip keys per bin."""
    return (
        raw.filter(is_valid(window))
        .select(*LOAD_KEY, key_hash(TRIP_KEY).alias("hash"))
        .groupBy(*LOAD_KEY, pmod("hash", lit(NUM_BINS)).cast("smallint").alias("bin"))
        .agg(F.min("hash").alias("hash"))
    )


def find_overlapping_loads(signatures: DataFrame) -> DataFrame:
    """Estimate `overlap` for load pairs that share at least one hash. Other pairs are never generated."""
    hashes = signatures.select(*LOAD_KEY, "hash")
    bins = signatures.groupBy(*LOAD_KEY).agg(collect_list("bin"))
    return (
        hashes.toDF(*FIRST_LOAD_KEY, "hash")
        .join(hashes.toDF(*SECOND_LOAD_KEY, "hash"), "hash")
        .filter(LOAD_ORDER_CONDITION)
        .groupBy(*FIRST_LOAD_KEY, *SECOND_LOAD_KEY)
        .agg(count("*").alias("agreeing"))
        .join(bins.toDF(*FIRST_LOAD_KEY, "first_bins"), FIRST_LOAD_KEY)
        .join(bins.toDF(*SECOND_LOAD_KEY, "second_bins"), SECOND_LOAD_KEY)
        .selectExpr(
            *FIRST_LOAD_KEY,
            *SECOND_LOAD_KEY,
            "agreeing / size(array_union(first_bins, second_bins)) AS overlap"
        )
    )


def build_overlap_matrix(
    signatures: DataFrame, loads_per_tile: int = LOADS_PER_TILE
) -> DataFrame:
    """Return the estimates from `find_overlapping_loads`, with zero overlap for all other load pairs.

    The result size is quadratic in the number of loads but independent of their row counts.
    """
    return (
        generate_load_pairs(signatures.select(*LOAD_KEY).distinct(), loads_per_tile)
        .join(
            find_overlapping_loads(signatures), FIRST_LOAD_KEY + SECOND_LOAD_KEY, "left"
        )
        .select(
            *FIRST_LOAD_KEY,
            *SECOND_LOAD_KEY,
            ifnull("overlap", lit(0.0)).alias("overlap")
        )
    )


def generate_load_pairs(
    loads: DataFrame, loads_per_tile: int = LOADS_PER_TILE
) -> DataFrame:
    """Generate all load key pairs with a tiled self-join. More loads increase the task count, not the task size."""
    tiles_per_side = loads.count() // loads_per_tile + 1
    tiled_loads = loads.select(
        "*",
        pmod(F.hash(*LOAD_KEY), lit(tiles_per_side)),
        explode(sequence(lit(0), lit(tiles_per_side - 1))),
    )
    join_inputs = tiled_loads.toDF(*FIRST_LOAD_KEY, "row", "column"), tiled_loads.toDF(
        *SECOND_LOAD_KEY, "column", "row"
    )
    left, right = (
        df.repartition(tiles_per_side**2, "row", "column") for df in join_inputs
    )
    return (
        left.join(right, ["row", "column"])
        .filter(LOAD_ORDER_CONDITION)
        .select(*FIRST_LOAD_KEY, *SECOND_LOAD_KEY)
    )
