"""Subscription cohorts and merged customer activity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subscription_cohorts(subs: DataFrame, as_of: str, months: tuple[int, ...] = (1, 12)) -> DataFrame:
    """Monthly cohorts by first subscription start with retention at month k.

    A customer is retained at month k when any of its subscriptions is live
    on its first start plus k calendar months (day clipped to month end).
    The rate is NULL until the k-th month after the cohort month has ended
    by the run date.  First starts are joined back to the subscriptions (one
    row per customer on the small side), so a customer with very many
    subscriptions is split by the join rather than gathered by a window.
    """
    run = F.to_date(F.lit(as_of))
    first = subs.groupBy("customer_id").agg(F.min("subscription_start_date").alias("first_start"))
    s, e = F.col("subscription_start_date"), F.col("subscription_end_date")
    flags = []
    for k in months:
        at = F.add_months(F.col("first_start"), k)
        flags.append(F.max(((s <= at) & (e.isNull() | (e > at))).cast("int")).alias(f"r{k}"))
    per_customer = (subs.select("customer_id", "subscription_start_date", "subscription_end_date")
                    .join(first, "customer_id")
                    .groupBy("customer_id", "first_start").agg(*flags))
    cohort = F.trunc("first_start", "month")
    agg = per_customer.groupBy(cohort.alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"), *[F.sum(f"r{k}").alias(f"k{k}") for k in months])
    out = [F.col("cohort_month"), F.col("cohort_size")]
    for k in months:
        month_end = F.last_day(F.add_months(F.col("cohort_month"), k))
        out.append(F.when(month_end < run, F.col(f"k{k}") / F.col("cohort_size"))
                   .cast("double").alias(f"retention_rate_month_{k}"))
    return agg.select(*out)


def cohort_revenue_retention(subs: DataFrame, as_of: str, months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Net revenue retention of monthly cohorts by first subscription start.

    A customer's starting MRR is the revenue of its subscriptions live on
    its first start; its MRR at month k is the revenue of those live on the
    first start plus k calendar months (expansion and new hubs included).
    ``net_revenue_retention_month_k`` is the cohort's MRR at month k over
    its starting MRR, NULL until the k-th month after the cohort month has
    ended by the run date or when the starting MRR is not positive.
    """
    run = F.to_date(F.lit(as_of))
    first = subs.groupBy("customer_id").agg(F.min("subscription_start_date").alias("first_start"))
    s, e = F.col("subscription_start_date"), F.col("subscription_end_date")
    rev = F.coalesce(F.col("monthly_revenue").cast("double"), F.lit(0.0))

    def live_on(at):
        return (s <= at) & (e.isNull() | (e > at))

    sums = [F.sum(F.when(live_on(F.col("first_start")), rev).otherwise(0.0)).alias("m0")]
    sums += [F.sum(F.when(live_on(F.add_months(F.col("first_start"), k)), rev).otherwise(0.0)).alias(f"m{k}")
             for k in months]
    per_customer = (subs.select("customer_id", "subscription_start_date", "subscription_end_date", "monthly_revenue")
                    .join(first, "customer_id").groupBy("customer_id", "first_start").agg(*sums))
    agg = per_customer.groupBy(F.trunc("first_start", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), *[F.sum(f"m{k}").alias(f"m{k}") for k in (0, *months)])
    out = [F.col("cohort_month"), F.col("customers"), F.col("m0").alias("starting_mrr")]
    for k in months:
        ended = F.last_day(F.add_months(F.col("cohort_month"), k)) < run
        out.append(F.when(ended & (F.col("m0") > 0), F.col(f"m{k}") / F.col("m0"))
                   .alias(f"net_revenue_retention_month_{k}"))
    return agg.select(*out)


def active_customer_periods(subs: DataFrame, keys: tuple[str, ...] = ("customer_id", "hub", "tier")) -> DataFrame:
    """Merged periods per key during which at least one subscription was live.

    Intervals are ``[start, end)`` with NULL end open; reversed and
    zero-length intervals are dropped; an interval starting on another's end
    day continues it.  Each interval contributes +1 on its start day and -1
    on its end day; per key and day these are summed map-side, so a window
    partition holds at most one row per distinct day of the key.  The
    running sum is the number live that day; a period opens when it rises
    from zero and closes when it returns to zero.
    """
    keys = list(keys)
    s, e = F.col("subscription_start_date"), F.col("subscription_end_date")
    valid = subs.filter(e.isNull() | (e > s))
    marks = F.array(
        F.struct(s.alias("day"), F.lit(1).alias("d"), F.lit(1).alias("starts")),
        F.struct(e.alias("day"), F.lit(-1).alias("d"), F.lit(0).alias("starts")),
    )
    per_day = (valid.select(*keys, F.explode(marks).alias("m"))
               .filter(F.col("m.day").isNotNull())
               .groupBy(*keys, F.col("m.day").alias("day"))
               .agg(F.sum("m.d").alias("d"), F.sum("m.starts").alias("starts")))
    w = Window.partitionBy(*keys).orderBy("day")
    running = per_day.withColumn("live", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    opened = (running.withColumn("opens", ((F.col("live") - F.col("d") <= 0) & (F.col("live") > 0)).cast("int"))
              .withColumn("period", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return opened.groupBy(*keys, "period").agg(
        F.min("day").alias("period_start"),
        F.max(F.when(F.col("live") == 0, F.col("day"))).alias("_closed"),
        F.max_by("live", "day").alias("_last_live"),
        F.sum("starts").alias("subscriptions"),
        F.max("live").alias("max_concurrent"),
    ).select(*keys, "period_start",
             F.when(F.col("_last_live") == 0, F.col("_closed")).alias("period_end"),
             "subscriptions", "max_concurrent")
