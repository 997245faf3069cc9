import math
import random

import pytest

from tests.compare import assert_matches_sql
from tests.llm.build import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_split_words,
)
from tripmill.llm import queries, sql
from tripmill.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from tripmill.llm.licenses import license_word_idf, scan_licenses

BSD = next(template.wording for template in NOTICES if template.label == "bsd")


def collect_license_scan(spark, texts, *templates):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), *templates).collect(),
        key=lambda row: row.doc_id,
    )


def test_finds_every_occurrence_of_license_name(spark):
    rng = random.Random(1)
    templates = [*FAMILY_NAMES, Template("echo", "mit mit"), Template("one", "public")]
    parts = [
        "MIT",
        "mit",
        "License",
        "licenses",
        "apache",
        "general",
        "public",
        "é",
        " ",
        " ",
        "-",
        ".\n",
        "\u00a0",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    for row in collect_license_scan(spark, texts, templates):
        words, phrases = reference_split_words(row.text), [
            reference_split_words(template.wording) for template in templates
        ]
        expected = [
            (n, i)
            for n, phrase in enumerate(phrases)
            for i in range(len(words))
            if words[i:][: len(phrase)] == phrase
        ]
        assert [(match.template, match.start) for match in row.matches] == expected
        assert (row.n_words, row.score) == (len(words), float(bool(expected)))


def test_finds_each_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 30)}\n# {notice.wording.upper()}\n{generate_text(2, 30)}"
        for notice in NOTICES
    ]
    for index, row in enumerate(collect_license_scan(spark, texts, NOTICES)):
        assert [tuple(match) for match in row.matches] == [
            (index, 30, NOTICES[index].label, 1.0)
        ]


def test_matches_reworded_notice_only_if_key_phrases_are_intact(spark):
    # The notice is deliberately altered.
    reworded = BSD.replace("Redistribution and use", "Use").replace(
        "modification,", "any further modification,"
    )
    negated = BSD.replace("are permitted", "are not permitted")
    scattered = (
        f"source and binary forms are permitted {generate_text(1, 40)} "
        + f" {generate_text(2, 9)} ".join(BSD.split())
    )
    results = collect_license_scan(spark, [reworded, negated, scattered])
    assert [(row.labels, len(row.matches)) for row in results] == [
        (["bsd"], 1),
        ([], 0),
        ([], 0),
    ]
    assert 0.7 < results[0].score < 1


def test_frequent_words_have_lower_idf(spark):
    idf = license_word_idf(
        documents(spark, enumerate(["mit mit", "Mit License", None])), FAMILY_NAMES[:2]
    )
    assert idf == pytest.approx(
        {
            "mit": 1 + math.log(4 / 3),
            "license": 1 + math.log(2),
            "apache": 1 + math.log(4),
        }
    )


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 50_000) + " MIT License"),
        (2, "Apache License " * 20_000),
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert len(results) == len(rows) and all(
        row.n_words == len(reference_split_words(row.text)) for row in results
    )
    assert {row.doc_id: len(row.matches) for row in results if row.labels} == {
        1: 1,
        2: 20_000,
    }
    assert {row.words for row in results} == {"extra"}
    assert scan_licenses(documents(spark, [])).collect() == []


def test_corpus_scan_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, tables
):
    findings_df = queries.license_findings(spark, tables)
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    assert_matches_sql(
        findings_df.drop("labels", "score"), sql.LICENSE_FAMILY_PLACES, tables
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in findings_df.collect()
    )
