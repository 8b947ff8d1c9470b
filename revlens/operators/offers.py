"""What to offer current customers next: another product hub or a higher tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hubs that are recommended, in alphabetical order; each has one bit in a customer's set.
HUBS = ["analytics", "cms", "crm", "marketing", "sales"]
#: Tiers from the lowest to the highest.
TIERS = ["starter", "professional", "enterprise"]


def live_on(subs: DataFrame, day: str) -> DataFrame:
    """Subscriptions that have started by ``day`` and end after it or not at all."""
    on = F.to_date(F.lit(day))
    end = F.col("subscription_end_date")
    return subs.where((F.col("subscription_start_date") <= on) & (end.isNull() | (end > on)))


def cross_sell_candidates(live: DataFrame) -> DataFrame:
    """The hub that each customer most likely lacks, judged by which hubs customers hold together.

    A customer's hubs are a set of bits, so all customers fall into at most 31
    sets.  Affinities and the best offer are worked out per set and joined
    back; subscriptions are never joined with each other.  The affinity of hub
    b to hub a is the share of a's customers that also hold b.  On a tie the
    alphabetically first hub wins.  Customers with all hubs have no row.
    """
    bits = F.create_map(*[x for i, hub in enumerate(HUBS) for x in (F.lit(hub), F.lit(1 << i))])
    held = live.where(F.col("hub").isin(HUBS)).groupBy("customer_id").agg(F.bit_or(bits[F.col("hub")]).alias("hubs"))
    sets = held.groupBy("hubs").agg(F.count("*").alias("n"))

    def has(i: int):
        return F.col("hubs").bitwiseAND(1 << i) > 0

    pairs = [(i, j) for i in range(len(HUBS)) for j in range(len(HUBS)) if i != j]
    shares = sets.agg(*[F.coalesce(F.try_divide(F.sum(F.when(has(i) & has(j), F.col("n"))), F.sum(F.when(has(i), F.col("n")))), F.lit(0.0))
                        .alias(f"share_{i}_{j}") for i, j in pairs])
    offers = F.array_compact(F.array(*[F.when(has(i) & ~has(j), F.struct(
        (-F.col(f"share_{i}_{j}")).alias("order"), F.lit(HUBS[j]).alias("hub"), F.lit(HUBS[i]).alias("based_on"))) for i, j in pairs]))
    best = sets.join(F.broadcast(shares)).select("hubs", F.array_min(offers).alias("best"))  # one row of shares
    return held.join(F.broadcast(best), "hubs").where("best IS NOT NULL").select(  # at most 31 sets
        "customer_id", F.bit_count("hubs").cast("bigint").alias("hubs_held"), F.col("best.hub").alias("recommended_hub"),
        F.col("best.based_on").alias("based_on_hub"), (-F.col("best.order")).alias("affinity"))


def tier_upgrade_candidates(live: DataFrame, events: DataFrame, day: str, days: int = 90) -> DataFrame:
    """Subscriptions used more in the last ``days`` than half of those one tier above in the same hub.

    ``events`` are staged sessions, counted by subscription.  The yardstick is
    the median over all live subscriptions of the next tier, unused ones
    included; hubs without any have no candidates.
    """
    on = F.to_date(F.lit(day))
    recent = events.where(F.col("subscription_id").isNotNull() & F.col("event_date").between(F.date_sub(on, days - 1), on))
    sessions = recent.groupBy("subscription_id").agg(F.count("*").alias("sessions_90d"))
    used = live.where(F.col("hub").isNotNull() & F.col("tier").isin(TIERS)).join(sessions, "subscription_id", "left").select(
        "subscription_id", "customer_id", "hub", "tier", F.coalesce("sessions_90d", F.lit(0)).cast("bigint").alias("sessions_90d"))
    # a median keeps one count per different number of sessions, not every subscription
    typical = used.groupBy("hub", F.col("tier").alias("next_tier")).agg(F.median("sessions_90d").alias("benchmark_sessions"))
    above = F.create_map(*[F.lit(x) for pair in zip(TIERS, TIERS[1:]) for x in pair])
    return used.withColumn("next_tier", above[F.col("tier")]).join(typical, ["hub", "next_tier"]).where(
        "sessions_90d > benchmark_sessions").select(
        "subscription_id", "customer_id", "hub", "tier", "next_tier", "sessions_90d", "benchmark_sessions")
