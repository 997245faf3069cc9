"""Build packed training sequences from raw documents, removing toxic texts, near duplicates and benchmark leaks.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables.
The first three only filter rows and preserve the input schema. Null texts are treated as empty: they pass the
toxicity and decontamination filters, one survives deduplication, and it is packed as a single end-of-text token.
Exact duplicate rows are reduced to one, and every stage accepts an empty table.

Each stage limits the session's Arrow batch size. Its result is evaluated lazily, so the limit remains set
after the stage returns. `run` restores the original setting.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tripmill.folders import create_scratch_folder
from tripmill.llm.corpus import Corpus, packing_vocabulary
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.packing import assemble_sequences, pack_documents
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.llm.toxicity import drop_toxic
from tripmill.runtime import write_and_read

# Spark's default limit is 64 MB, but a task holds several off-heap copies of each batch, in the JVM and in Python.
BATCH_BYTES = 2_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already has an explicit limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents in `docs`, and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near duplicates."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since the text around a question may contain its answer."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk with its token IDs and position."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, packing_vocabulary(), capacity=1024).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next stage completes.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_folder = None
    had_batch_limit = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        for name, stage in STAGES:
            stage_folder = create_scratch_folder(spark, name)
            docs = write_and_read(stage(spark, docs, sf_dir), stage_folder)
            if previous_folder:
                previous_folder.discard()
            previous_folder = stage_folder
    finally:
        if not had_batch_limit:
            spark.conf.unset(BATCH_SETTING)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a folder of tables, and store one row for each training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
