"""Small synthetic test documents, and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import create_df

SYLLABLES = "ka lo mi ne ru sa ti vo zé ßu ña or en ul".split()

# Names that collide with the operators' output and intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "n_words n_hit spans item_ids matches labels score shard slot order cell before count words found encoded "
    "fitting host path rule verdict fingerprint identity component keeper kept salt cohort cohorts ids start "
    "length piece offset toxic ticket features SHARD_ a.b `odd"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_split_words(text: str | None) -> list[str]:
    """Split text into words with the reference regex, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "?!"),
    (None, "A text without an id"),
    (905, "A repeated row"),
    (905, "A repeated row"),
    (906, "One id"),
    (906, "with two texts"),
    (-(2**63), "İ K ÉCOLE 🙂 中文\u00a0\u2003 \x00 end"),
    (2**63 - 1, generate_text(0, 70_000)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3, "text")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` to `df` with the literal value "extra"."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
