import pytest

from tests.build import count_rows, create_df
from tests.compare import assert_matches_sql
from tests.llm.build import with_conflicting_columns
from tripmill.llm import queries, sql
from tripmill.llm.urls import UrlRule, UrlVocabulary, classify_urls

# All URLs are synthetic test data.
RULE_CASES = {
    "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block"),
    "https://m.example.net/en/casino": (
        "m.example.net",
        "/en/casino",
        "example.net/en/",
        "allow",
    ),
    "https://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "http://a.net?next=http://b.org/fr/": ("a.net", "", None, "allow"),
    "http://ÉCOLE.magnet/a\nb": ("École.magnet", "/a\nb", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
VOCABULARY_CASES = {
    "http://CASINO24.example/": "block",
    "http://a.example/%70orn": "block",
    "http://free-bets.example/": "block",
    "http://a.example/" + "page/" * 100_000 + "viagra": "block",
    "http://a.example/poker/poker/poker": "allow",
    "http://a.example/free-cheap-flights": "allow",
    "http://sussex.example/adult-education/specialist": "allow",
    "http://a.example/écasino": "allow",
}


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", [(None, url) for url in urls])
    )


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(pages(spark, [*RULE_CASES] * 2), queries.URL_RULES)
    assert count_rows(classified_df, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in RULE_CASES.items()
    }
    assert set(count_rows(classified_df, "found", "fitting")) == {("extra", "extra")}


def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(spark):
    assert (
        dict(
            classify_urls(pages(spark, VOCABULARY_CASES))
            .select("url", "verdict")
            .collect()
        )
        == VOCABULARY_CASES
    )


def test_matches_all_overlapping_terms(spark):
    vocabulary = UrlVocabulary(
        ["bad.example"], {"red": 1.0, "red-fox": 2.0, "fox": 0.25}, min_soft_terms=4
    )
    classified_df = classify_urls(
        pages(spark, ["x://a/red-fox", "x://very.bad.example"]), vocabulary=vocabulary
    )
    assert [
        tuple(row)
        for row in classified_df.select(
            "strict_hits", "soft_hits", "soft_weight", "verdict"
        ).collect()
    ] == [
        ([], ["fox", "red", "red-fox"], 3.25, "allow"),
        (["bad.example"], [], 0.0, "block"),
    ]


def test_blocks_on_tie_accepts_empty_inputs_and_rejects_invalid_rule(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    classified_df = classify_urls(
        pages(spark, ["x://a.example", "x://casino"]), rules, UrlVocabulary([], {})
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"]
    assert classify_urls(pages(spark, []), rules).collect() == []
    with pytest.raises(ValueError):
        UrlRule("deny", "a.example")


def test_url_verdicts_match_reference_sql(spark, tables):
    assert_matches_sql(queries.url_verdicts(spark, tables), sql.URL_VERDICTS, tables)
