"""Queries that run each corpus operator on a folder of tables, replacing large outputs with checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
)

from tripmill.folders import create_scratch_folder
from tripmill.llm.corpus import (
    Corpus,
    is_held_out,
    packing_vocabulary,
    token_file_vocabulary,
)
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.html_extraction import extract_main_text
from tripmill.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tripmill.llm.licenses import scan_licenses
from tripmill.llm.packing import pack_documents
from tripmill.llm.sharding import assign_shards, shard_for_key
from tripmill.llm.simhash import group_near_duplicates
from tripmill.llm.texts import text_or_empty
from tripmill.llm.token_files import read_token_files, write_token_files
from tripmill.llm.urls import UrlRule, classify_urls
from tripmill.runtime import materialize

SHARDS = 8

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences and a checksum of its token ids."""
    pieces = pack_documents(Corpus(spark, folder).documents(), packing_vocabulary())
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL, with the matching rule and terms."""
    classified = classify_urls(Corpus(spark, folder).pages(), URL_RULES)
    hit_cols = [
        array_join(name, ",").alias(name) for name in ("strict_hits", "soft_hits")
    ]
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *hit_cols, "soft_weight"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, with the count and first/last position of MIT, Apache or GPL mentions."""
    scanned = scan_licenses(Corpus(spark, folder).documents(), TEMPLATES)
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(family_indices))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, its shard and slot with eight shards, and its shard after resharding to nine."""
    size = octet_length(text_or_empty()).cast("long") + 1
    checksum = crc32(text_or_empty())
    digests = (
        Corpus(spark, folder)
        .documents()
        .select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    )
    new_shard = shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard")
    sharded = assign_shards(materialize(digests, "digests"), SHARDS)
    return sharded.select(
        *digests.columns, lit("key").alias("law"), "shard", "slot", new_shard
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    output_path = create_scratch_folder(spark, "tokens").path
    write_token_files(
        Corpus(spark, folder).documents(), output_path, token_file_vocabulary()
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(Corpus(spark, folder).pages()).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest document id in its near-duplicate component."""
    groups = group_near_duplicates(Corpus(spark, folder).documents())
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents()
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        corpus.toxicity_model(docs).score().alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
