"""Export tables as CSV files that round-trip losslessly."""

from pyspark.sql import DataFrame

from tripmill.folders import Folder
from tripmill.runtime import estimate_input_bytes
from tripmill.sources.csv_files import CSV_OPTIONS
from tripmill.warehouse.periods import LARGE_WRITE_BYTES

# Compressed CSV is not splittable, so each file must be small enough for one task.
ROWS_PER_FILE = 2_000_000

MANIFEST_FOLDER = "_manifest"
METADATA_ENTRIES = (MANIFEST_FOLDER, "_SUCCESS", "_temporary")


def write_csv(
    df: DataFrame, path: str, folder_by: str | None = None, compression: str = "gzip"
) -> None:
    """Write `df` as UTF-8 CSV with headers, optionally partitioned by the `folder_by` column.

    Nulls are written as empty fields and empty strings as `""`. A previous export partitioned by `folder_by`
    is overwritten, but `FileExistsError` is raised if `path` contains anything else.
    """
    allowed_prefixes = (
        (*METADATA_ENTRIES, f"{folder_by}=") if folder_by else METADATA_ENTRIES
    )
    unexpected_entries = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not part of an earlier delivery"
        )
    if folder_by and estimate_input_bytes(df) >= LARGE_WRITE_BYTES:
        df = df.hint("rebalance", folder_by)
    writer = df.write.partitionBy(folder_by) if folder_by else df.write
    writer.mode("overwrite").options(
        **CSV_OPTIONS,
        compression=compression,
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(path)
