"""Corpus table readers and the settings shared by the named queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tripmill.llm.tokens import Vocabulary
from tripmill.llm.toxicity import ToxicityModel, train_from_labels

FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Corpus tables stored at `<path>/<name>.parquet`. Only the tables a job reads need to exist."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the training documents: `doc_id`, `text` and any other columns."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the toxicity labels for a subset of the documents: `doc_id` and `toxic` (0 or 1)."""
        return self._read("labels")

    def toxicity_model(self, docs: DataFrame) -> ToxicityModel:
        """Train a toxicity model on `docs`, excluding the held-out documents and their labels."""
        return train_from_labels(
            docs.filter(~is_held_out()), self.labels().filter(~is_held_out())
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set for model evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def packing_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary for sequence packing from `TOKENIZER_DIR`."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def token_file_vocabulary() -> Vocabulary:
    """Load the lowercase word vocabulary for token files from `TOKENIZER_DIR`."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)
