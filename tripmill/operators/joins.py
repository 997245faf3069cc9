"""Null-safe joins and size-aware broadcast lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from tripmill.functions.keys import quoted

BROADCAST_BYTES = 8 * 2**20
LOOKUP_SALTS = 32


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether the planner's size estimate for `df`, from file or cache statistics, is within `max_bytes`."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to a regular shuffle join."""
    return broadcast(df) if is_small(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a broadcast semi join on `keys_df` to reduce a downstream shuffle.

    If `keys_df` is too large to broadcast, return `df` unfiltered, since the filter would itself need a shuffle.
    """
    return (
        join_null_safe(df, broadcast(keys_df), keys_df.columns, "left_semi")
        if is_small(keys_df)
        else df
    )


def enrich_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
    where: Column | None = None,
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join the non-key columns of `lookup` onto `facts`; `on` maps fact columns to lookup columns.

    `where` is an optional extra join condition. Unmatched facts get null or the value in `defaults`.
    If the lookup is too large to broadcast, the join is salted, since one key often accounts for most facts.
    """
    aliases = {lookup_key: f"_lookup_{lookup_key}" for lookup_key in on.values()}
    conditions = [
        expr(f"{quoted(fact_key)} = {quoted(aliases[lookup_key])}")
        for fact_key, lookup_key in on.items()
    ]
    if where is not None:
        conditions.append(where)
    lookup = lookup.withColumnsRenamed(aliases)
    if is_small(lookup, max_broadcast_bytes):
        lookup = broadcast(lookup)
    else:
        facts = facts.withColumn(
            "_salt", pmod(F.hash(*map(quoted, facts.columns)), lit(LOOKUP_SALTS))
        )
        lookup = lookup.withColumn(
            "_lookup_salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
        )
        conditions.append(col("_salt") == col("_lookup_salt"))
    enriched = facts.join(lookup, conditions, "left").drop(
        "_salt", "_lookup_salt", *aliases.values()
    )
    return enriched.withColumns(
        {name: coalesce(name, lit(v)) for name, v in (defaults or {}).items()}
    )
