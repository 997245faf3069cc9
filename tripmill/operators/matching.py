"""Maximum bipartite matching between requests and offers that expire after a fixed time.

Greedily matching each request to the oldest open offer is optimal, but needs a sequential scan of each
group. This module uses Kőnig's theorem instead: a maximum matching has the same size as a minimum vertex
cover. At any point in time, the cover is in one of two states:

- covering requests, which costs one per request;
- covering offers, which costs one per new offer, plus one per open offer on entering this state.

Each time bucket reduces to a 2x2 matrix of minimum state transition costs. The matrices are computed
independently and then combined in time order, so a large group is parallelised across its buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, sort_array, struct

from tripmill.functions.times import time_bucket

# In `rr`, `ro`, `or` and `oo`, the first letter is the bucket's initial state and the second is the current state.
# Events with the same timestamp are processed in this order: new offers, requests, expiries.
SLOT_COSTS_SQL = """
    aggregate(
        _instants,
        named_struct('waiting', _carried, 'rr', 0L, 'ro', _carried, 'or', 0L, 'oo', 0L),
        (cost, now) -> named_struct(
            'waiting', cost.waiting + now.offers - now.expiries,
            'rr', least(cost.rr + now.requests, least(cost.ro, cost.rr + cost.waiting) + now.offers),
            'ro', least(cost.ro, cost.rr + cost.waiting) + now.offers,
            'or', least(cost.or + now.requests, least(cost.oo, cost.or + cost.waiting) + now.offers),
            'oo', least(cost.oo, cost.or + cost.waiting) + now.offers))
"""

CHAIN_COST_SQL = """
    aggregate(
        _slots,
        named_struct('r', 0L, 'o', 0L),
        (cost, slot) -> named_struct(
            'r', least(cost.r + slot.costs.rr, cost.o + slot.costs.or),
            'o', least(cost.r + slot.costs.ro, cost.o + slot.costs.oo)),
        cost -> cost.r)
"""


def count_max_matches(
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    is_offer_col: str,
    wait_seconds: int,
) -> DataFrame:
    """Return the number of `requests` per group and the maximum number that can be `served`.

    An offer can serve one request that arrives 0 to `wait_seconds` seconds after it, inclusive.
    Each group should cover a bounded time range, such as a day.
    """
    event_counts = events.groupBy(*group_cols, col(time_col).alias("_at")).agg(
        count_if(is_offer_col).alias("offers"),
        count_if(~col(is_offer_col)).alias("requests"),
    )
    # Emit an expiry event for each timestamp's offers. It sorts after all other events at the expiry time.
    expiry_sql = f"_at + INTERVAL '{wait_seconds:d}' SECOND"
    timeline = event_counts.selectExpr(
        *group_cols,
        f"stack(2, _at, 0L, offers, requests, {expiry_sql}, offers, 0L, 0L) AS (_at, expiries, offers, requests)",
    )
    # The bucket width equals the wait time, so the offers carried into a bucket are exactly those that expire in it.
    buckets = (
        timeline.filter("expiries + offers + requests > 0")
        .withColumn("_slot", time_bucket(col("_at"), wait_seconds))
        .repartition(*group_cols, "_slot")
        .groupBy(*group_cols, "_slot")
        .agg(
            sort_array(
                collect_list(struct("_at", "expiries", "offers", "requests"))
            ).alias("_instants"),
            F.sum("expiries").alias("_carried"),
            F.sum("requests").alias("requests"),
        )
    )
    return (
        buckets.select(
            *group_cols, "_slot", "requests", expr(SLOT_COSTS_SQL).alias("costs")
        )
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list(struct("_slot", "costs"))).alias("_slots"),
            F.sum("requests").alias("requests"),
        )
        .select(*group_cols, "requests", expr(CHAIN_COST_SQL).alias("served"))
    )
