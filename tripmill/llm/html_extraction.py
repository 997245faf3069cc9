"""Extract the main text of web pages using per-host wrapper induction."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from tripmill.llm.dom import parse_page
from tripmill.llm.spreading import join_lookup
from tripmill.llm.texts import iter_chunk_slices, text_or_empty
from tripmill.llm.urls import extract_host
from tripmill.llm.wrappers import extract_articles
from tripmill.runtime import materialize

COHORT_PAGES = 128
COHORT_CHARS = 32 * 2**20
OUTPUT_CHARS = 4 * 2**20

_OUTPUT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with blocks in document order joined by blank lines.

    Each host's pages are hashed by ID and URL into cohorts of about `cohort_pages`, so a large host cannot
    overload a task. A wrapper is induced from all pages in a cohort and then applied to them. Each page is
    shuffled once and parsed once.

    Null or empty `html` produces empty text, and malformed markup is parsed as in a browser. Pages without a host
    are processed individually. Duplicate rows are retained, other columns are ignored, and empty input produces
    an empty result.
    """
    pages_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        extract_host("url").alias("host"),
        text_or_empty("html").alias("html"),
    )
    hosts_df = pages_df.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    page_hash = xxhash64("page_id", "url")
    salted_df = join_lookup(
        pages_df,
        materialize(hosts_df.filter("cohorts > 1"), "hosts"),
        "host",
        page_hash,
    )
    salted_df = salted_df.select(
        *pages_df.columns, pmod(page_hash, coalesce("cohorts", lit(1))).alias("cohort")
    )
    sorted_df = salted_df.repartition("host", "cohort").sortWithinPartitions(
        "host", "cohort", "page_id", "url", "html"
    )
    return sorted_df.mapInArrow(
        partial(_extract_batches, max_pages=4 * cohort_pages),
        "page_id long, url string, text string",
    )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["html"])
        for page in batch[chunk].to_pylist()
    )
    output_rows, num_chars = [], 0
    for (host, _), cohort in groupby(pages, itemgetter("host", "cohort")):
        for page_chunk in _split_cohort(cohort, max_pages if host else 1):
            articles = extract_articles(
                [parse_page(page["html"]) for page in page_chunk]
            )
            for page, blocks in zip(page_chunk, articles):
                output_rows.append(
                    {
                        "page_id": page["page_id"],
                        "url": page["url"],
                        "text": "\n\n".join(blocks),
                    }
                )
                num_chars += len(page["html"]) + len(page["url"] or "") + 1
            if num_chars >= OUTPUT_CHARS:
                yield pa.RecordBatch.from_pylist(output_rows, _OUTPUT_SCHEMA)
                output_rows, num_chars = [], 0
    yield pa.RecordBatch.from_pylist(output_rows, _OUTPUT_SCHEMA)


def _split_cohort(cohort: Iterable[dict], max_pages: int) -> Iterator[list[dict]]:
    """Split a cohort into chunks that fit in memory, even when its pages are large or heavily duplicated."""
    chunk, num_chars = [], 0
    for page in cohort:
        if len(chunk) == max_pages or num_chars >= COHORT_CHARS:
            yield chunk
            chunk, num_chars = [], 0
        chunk.append(page)
        num_chars += len(page["html"])
    yield chunk
