"""Detect license names and notices with a positional index of their rarest words, using only Spark built-ins."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripmill.llm.license_templates import TEMPLATES, Template
from tripmill.llm.spreading import unique_column_name
from tripmill.llm.texts import WORD_PATTERN, extract_words

RARE_WORDS = 6

# Allow one inserted or deleted word per this many words in a notice.
WORDS_PER_SHIFT = 8

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_ENTRIES_SCHEMA = """array<struct<label: string, length: int, slack: int, key_phrases: array<string>,
    rare: array<struct<word: string, position: int>>, weights: array<struct<word: string, share: double>>>>"""


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency (IDF) of each template word across `docs`.

    Only template words are counted, so the result is bounded by their vocabulary. It can be reused across scans.
    """
    vocabulary = sorted(
        {word for template in templates for word in _words(template.wording)}
    )
    matched_words = array_distinct(
        F.filter(extract_words("text"), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so the empty string is a safe sentinel key for the total document count.
    doc_counts = dict(
        docs.select(explode(array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each full `text` for licenses and add `n_words`, `matches`, sorted `labels` and the highest `score`.

    The index stores the positions of each template's top `RARE_WORDS` words by `idf`, which is computed from
    `docs` by default. Each occurrence of an indexed word yields a candidate start position for a template. At
    least half of the template's rare words (and at least two, if it has that many) must appear at their expected
    offsets, with a tolerance of a few words for notices. The candidate matches if it also contains all key
    phrases and covers at least `min_score` of the template's total IDF weight.

    Each match holds the `template` index in `templates`, a zero-based `start` word offset, the `label`, and the
    covered IDF fraction as its `score`. Every occurrence of a license name matches with a score of 1. The scan
    runs row by row and requires no shuffle.

    Null or empty text has no words, no matches and a score of 0. Duplicate rows are retained. The four output
    columns overwrite existing columns of the same name; all others are preserved. Empty input produces an empty
    result.
    """
    idf = license_word_idf(docs, templates) if idf is None else idf
    entries = [_build_index_entry(template, idf) for template in templates]
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        for rare_word in entry["rare"]:
            postings[rare_word["word"]].append(
                {"template": template_id, "position": rare_word["position"]}
            )

    words_name = unique_column_name(docs, "words")
    words = col(words_name)
    index = _nested_literal(entries, _ENTRIES_SCHEMA)
    aligned = F.filter(
        _find_candidates(words, postings),
        lambda candidate: _rare_words_match(
            words, index[candidate.template], candidate.start
        ),
    )
    scored = transform(
        aligned,
        lambda candidate: _score_candidate(words, index[candidate.template], candidate),
    )
    verified = F.filter(scored, lambda match: match.score >= min_score)
    matches = _evaluate_once(
        verified, lambda candidates: _deduplicate_matches(candidates, index)
    )
    match_columns = {"n_words": size(words).cast("long"), "matches": matches}
    summary_columns = {
        "labels": array_sort(array_distinct("matches.label")),
        "score": coalesce(array_max("matches.score"), lit(0.0)),
    }
    return (
        docs.withColumn(words_name, extract_words("text"))
        .withColumns(match_columns)
        .withColumns(summary_columns)
        .drop(words_name)
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_index_entry(template: Template, idf: Mapping[str, float]) -> dict:
    """Build the index entry for a template, including its rare words and normalized IDF weights."""
    words = _words(template.wording)
    if not words:
        raise ValueError(f"A template for {template.label} has no words")
    ranked_words = sorted(set(words), key=lambda word: (-idf[word], -len(word), word))
    total_idf = sum(idf[word] for word in ranked_words)
    return {
        "label": template.label,
        "length": len(words),
        "slack": len(words) // WORDS_PER_SHIFT if template.key_phrases else 0,
        "key_phrases": [
            f" {' '.join(_words(phrase))} "
            for phrase in template.key_phrases or [template.wording]
        ],
        "rare": [
            {"word": word, "position": words.index(word)}
            for word in ranked_words[:RARE_WORDS]
        ],
        "weights": [
            {"word": word, "share": idf[word] / total_idf} for word in ranked_words
        ],
    }


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), schema)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside a loop."""
    return transform(array(value), func)[0]


def _slice_words(words: Column, start: Column, stop: Column) -> Column:
    clamped_start = greatest(start, lit(0))
    return F.slice(words, clamped_start + 1, greatest(stop - clamped_start, lit(0)))


def _find_candidates(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Return the sorted, distinct (`template`, `start`) candidates for the indexed words in a text."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)
    positions = array_compact(
        transform(
            words, lambda word, position: when(word.isin(list(postings)), position)
        )
    )

    def get_candidates_at(position: Column) -> Column:
        def build_candidate(posting: Column) -> Column:
            return struct(
                posting.template.alias("template"),
                (position - posting.position).alias("start"),
            )

        return transform(index[words[position]], build_candidate)

    # Deduplicate by comparing sorted neighbors: `array_distinct` is quadratic on texts with many license words.
    sorted_candidates = sort_array(flatten(transform(positions, get_candidates_at)))
    return _evaluate_once(
        sorted_candidates,
        lambda candidates: F.filter(
            candidates, lambda x, i: ~x.eqNullSafe(get(candidates, i - 1))
        ),
    )


def _rare_words_match(words: Column, entry: Column, start: Column) -> Column:
    def is_aligned(rare_word: Column) -> Column:
        position = start + rare_word.position
        return array_contains(
            _slice_words(words, position - entry.slack, position + entry.slack + 1),
            rare_word.word,
        )

    min_matches = least(size(entry.rare), greatest(size(entry.rare) / 2, lit(2)))
    return size(F.filter(entry.rare, is_aligned)) >= min_matches


def _score_candidate(words: Column, entry: Column, candidate: Column) -> Column:
    """Add `label` and `score` to a candidate. The score is null if any key phrase is missing."""

    def score_passage(passage: Column) -> Column:
        def add_if_missing(acc: Column, weight: Column) -> Column:
            return acc + when(
                passage.contains(concat(space, weight.word, space)), 0.0
            ).otherwise(weight.share)

        coverage = 1 - aggregate(entry.weights, lit(0.0), add_if_missing)
        return when(
            forall(entry.key_phrases, lambda phrase: passage.contains(phrase)), coverage
        )

    space = lit(" ")
    passage_words = _slice_words(
        words,
        candidate.start - entry.slack,
        candidate.start + entry["length"] + entry.slack,
    )
    passage = concat(space, array_join(passage_words, " "), space)
    return candidate.withField("label", entry.label).withField(
        "score", _evaluate_once(passage, score_passage)
    )


def _deduplicate_matches(matches: Column, index: Column) -> Column:
    """Keep the first of each run of nearby matches for the same template.

    Inserted or deleted words can make a single notice match at several neighboring start positions.
    """

    def is_first(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        exceeds_slack = match.start - previous.start > index[match.template].slack
        return (i == 0) | (previous.template != match.template) | exceeds_slack

    deduplicated = F.filter(matches, is_first)
    return transform(
        deduplicated,
        lambda match: match.withField("start", greatest(match.start, lit(0))),
    )
