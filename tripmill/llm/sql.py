"""DuckDB reference SQL that computes the expected results of selected corpus queries in tests."""

from tripmill.llm.urls import SOFT_TERMS, STRICT_TERMS

_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_A_TO_Z}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TERM_VALUES = ", ".join(
    [*(f"('{term}', NULL)" for term in STRICT_TERMS), *map(str, SOFT_TERMS.items())]
)

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), terms(term, weight) AS (VALUES {_TERM_VALUES}
), parts AS (
    SELECT page_id, url, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_A_TO_Z}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitting AS (
    SELECT page_id, rules.host || rules.path AS rule, verdict
    FROM parts JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), hits AS (
    SELECT page_id, string_agg(term, ',' ORDER BY term) FILTER (weight IS NULL) AS strict_hits,
           string_agg(term, ',' ORDER BY term) FILTER (weight > 0) AS soft_hits,
           count(weight) AS soft_terms, sum(weight)::DOUBLE AS soft_weight
    FROM parts JOIN terms ON list_contains(regexp_extract_all(lower(url_decode(url)), '\\pL+'), term)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(strict_hits IS NOT NULL OR soft_terms >= 2 AND soft_weight >= 2, 'block', 'allow'))
           AS verdict,
       coalesce(strict_hits, '') AS strict_hits, coalesce(soft_hits, '') AS soft_hits,
       coalesce(soft_weight, 0) AS soft_weight
FROM parts LEFT JOIN fitting USING (page_id) LEFT JOIN hits USING (page_id)
"""

# Covers only the `license_findings` columns that summarize MIT, Apache and GPL mentions.
LICENSE_FAMILY_PLACES = f"""
WITH names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
), docs AS (SELECT doc_id, {_WORDS} AS words FROM documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([words[i + 1:i + 3] FOR i IN range(len(words))]) AS next
    FROM docs
), places AS (SELECT doc_id, place, label FROM starts JOIN names ON next[:len(phrase)] = phrase)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item, size, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, list(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(len([word FOR word IN hit IF NOT list_contains(hit, word - 1)]), 0) AS n_spans
FROM docs LEFT JOIN found USING (doc_id)
"""
