"""Build the payment lookup table from default codes or a seed file, and apply edits to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from tripmill.operators.dedup import deduplicate
from tripmill.runtime import create_small_dataframe
from tripmill.schemas import PAYMENT_LOOKUP_SCHEMA
from tripmill.sources.csv_files import read_csv

# Maps the payment codes reported by taxi meters to their names.
STANDARD_PAYMENT_TYPES = {
    0: "flex_fare",
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}


def build_default_lookup(spark: SparkSession) -> DataFrame:
    """Build the default payment lookup for warehouses without a seed file."""
    return create_small_dataframe(
        spark, STANDARD_PAYMENT_TYPES.items(), PAYMENT_LOOKUP_SCHEMA
    )


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a manually maintained CSV seed file. A malformed file fails the job that reads it."""
    return read_csv(spark, path, PAYMENT_LOOKUP_SCHEMA)


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Drop edits with a null ID or name, then deduplicate by ID and timestamp, keeping the name that sorts last."""
    return (
        edits.dropna(subset=PAYMENT_LOOKUP_SCHEMA.names)
        .groupBy("payment_type_id", "edited_at")
        .agg(F.max("payment_type_name").alias("payment_type_name"))
    )


def apply_edits(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert `edits` into `lookup`, keeping the latest name for each ID."""
    name_versions = lookup.unionByName(
        deduplicate_edits(edits), allowMissingColumns=True
    )
    return deduplicate(
        name_versions, ["payment_type_id"], [desc_nulls_last("edited_at")]
    ).select(PAYMENT_LOOKUP_SCHEMA.names)
