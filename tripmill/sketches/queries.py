"""Named queries that compute estimates and samples from a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.dataset import Dataset
from tripmill.schemas import TRIP_KEY
from tripmill.sketches import distinct, frequencies, membership, overlap, sampling
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import create_replace
from tripmill.windows import HISTORY_WINDOW


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trips per zone and month from persisted per-load sketches."""
    sketches = _write_and_read_table(
        distinct.sketch_loads(Dataset(spark, folder).raw(), HISTORY_WINDOW),
        distinct.TRIP_SKETCHES,
    )
    return distinct.estimate_distinct_trips(sketches)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of fares, totals and distances with a bounded rank error."""
    return frequencies.estimate_amount_quantiles(Dataset(spark, folder).staged())


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes that account for at least 0.1% of the rows in the raw table."""
    return frequencies.find_frequent_routes(Dataset(spark, folder).raw())


def approx_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Identify corrections that are definitely new trips, using a persisted Bloom filter of the raw table's keys."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    membership.build_key_filter(warehouse, dataset.raw(), HISTORY_WINDOW)
    return membership.probe_key_filter(warehouse, dataset.corrections(), HISTORY_WINDOW)


def approx_load_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise overlap between loads to detect reloaded or republished files."""
    signatures = overlap.sign_loads(Dataset(spark, folder).raw(), HISTORY_WINDOW)
    return overlap.build_overlap_matrix(
        _write_and_read_table(signatures, overlap.LOAD_SIGNATURES)
    )


def stratified_dev_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 1% stratified sample of the staged trips and return its keys and weights."""
    sample = _write_and_read_table(
        sampling.build_dev_sample(Dataset(spark, folder).staged()), sampling.DEV_SAMPLE
    )
    return sample.select(
        *TRIP_KEY, "taxi_type", "payment_type_name", "stratum_trips", "weight"
    )


def _write_and_read_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).table(spec)
    create_replace(df, table)
    return table.read()
