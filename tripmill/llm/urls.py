"""Classify URLs using host and path rules, falling back to a weighted vocabulary when no rule matches."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from tripmill.llm.spreading import unique_column_name
from tripmill.llm.texts import lower_ascii, text_or_empty

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

# Any one of these terms identifies an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "levitra",
    "warez",
    "keygen",
)

# Terms used by such sites and link spam, but also by legitimate sites. More ambiguous terms have lower weights.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "sex",
            "sexy",
            "nude",
            "nudes",
            "erotic",
            "escort",
            "escorts",
            "fetish",
            "nsfw",
        ),
        1.5,
    ),
    **dict.fromkeys(
        ("bet", "bets", "betting", "gambling", "poker", "roulette", "jackpot", "slots"),
        1.5,
    ),
    **dict.fromkeys(
        (
            "pills",
            "steroids",
            "payday",
            "replica",
            "spam",
            "backlinks",
            "torrent",
            "ads",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "dating",
            "webcam",
            "lottery",
            "odds",
            "pharmacy",
            "meds",
            "loans",
            "crack",
            "bonus",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("free", "cheap", "buy", "win", "cash", "prize", "hot", "girls", "live", "x"),
        0.5,
    ),
    **dict.fromkeys(
        ("click", "track", "tracker", "popup", "banner", "affiliate", "farm"), 0.5
    ),
}

_TERM_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.list_(pa.string()),
        "soft_hits": pa.list_(pa.string()),
        "soft_weight": "f8",
    }
)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and all its subdomains for paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it has any `strict` term, or at least `min_soft_terms` distinct `soft` terms with a total
    weight of at least `min_soft_weight`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased. Empty without `://`."""
    return lower_ascii(regexp_extract(text_or_empty(url), URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty without `://`."""
    return regexp_extract(text_or_empty(url), URL_PARTS_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add a `verdict` (allow or block) for each `url`, plus columns explaining it. Does not shuffle.

    The longest rule matching `host` and `path` applies and is recorded in `rule`; block takes precedence on ties.
    If no rule matches, the vocabulary applies. One Aho-Corasick pass over the percent-decoded, lower-cased URL
    finds the distinct `strict_hits` and `soft_hits`, and the latter's total `soft_weight`. A term matches only if
    it has no adjacent letter, so "sussex" has no hits. Rules are inlined in the query plan, so put long blocklists
    in the vocabulary.

    A null or empty URL has an empty host and path and is allowed. Rows are classified independently, including
    duplicates. Existing columns with the names above are overwritten and all others are preserved. Empty input
    produces an empty result.
    """
    rule_col = unique_column_name(pages, "fitting")
    hits_col = unique_column_name(pages, "found")
    rule, hits = col(rule_col), col(hits_col)
    meets_soft_thresholds = (size(hits.soft_hits) >= vocabulary.min_soft_terms) & (
        hits.soft_weight >= vocabulary.min_soft_weight
    )
    vocabulary_verdict = when(
        (size(hits.strict_hits) > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumns(
            {
                rule_col: _match_longest_rule(rules),
                hits_col: _find_term_hits(text_or_empty("url"), vocabulary),
            }
        )
        .withColumns(
            {
                "rule": rule["rule"],
                "verdict": coalesce(rule["verdict"], vocabulary_verdict),
            }
        )
        .withColumns({name: hits[name] for name in _TERM_HITS_TYPE.names})
        .drop(rule_col, hits_col)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_exprs = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _find_term_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    @arrow_udf("strict_hits array<string>, soft_hits array<string>, soft_weight double")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            rows = []
            for terms in (
                _find_whole_word_terms(automaton, unquote(url).lower())
                for url in urls.to_pylist()
            ):
                soft_hits = sorted(terms - strict_terms)
                rows.append(
                    (
                        sorted(terms & strict_terms),
                        soft_hits,
                        sum(soft_weights[term] for term in soft_hits),
                    )
                )
            yield pa.array(rows, _TERM_HITS_TYPE)

    return match_terms(url)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    padded = f" {url} "
    matches = automaton.iter(padded) if len(automaton) else ()
    return {
        term
        for end, term in matches
        if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
    }
