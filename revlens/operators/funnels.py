"""Conversion funnels: Visitor -> Signup -> Trial -> Paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import first_match, upper_trim

STAGES = ["Visitor", "Signup", "Trial", "Paid"]


def _pct(num, den):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den) * 100.0).otherwise(F.lit(0.0))


def stage_counts(counts: DataFrame) -> DataFrame:
    """Per hub (trimmed) one column per stage; repeated rows add up, missing stages are 0."""
    keyed = counts.select(F.trim("hub").alias("hub"), "stage", "count")
    wide = keyed.groupBy("hub").pivot("stage", STAGES).agg(F.sum("count"))
    return wide.select("hub", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in STAGES])


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Per hub: stage counts, three step rates and the overall rate."""
    w = stage_counts(counts).toDF("hub", "visitors", "signups", "trials", "paid")
    return w.select("hub", "visitors", "signups", "trials", "paid",
                    _pct("signups", "visitors").alias("visitor_to_signup_pct"),
                    _pct("trials", "signups").alias("signup_to_trial_pct"),
                    _pct("paid", "trials").alias("trial_to_paid_pct"),
                    _pct("paid", "visitors").alias("overall_conversion_pct"))


def funnel_steps(counts: DataFrame) -> DataFrame:
    """Per hub and stage: count, share of the previous and of the first stage,
    plus trial conversion (Paid / Signup) and activation (Trial / Signup)."""
    wide = stage_counts(counts)
    long = wide.select("hub", "Signup", "Trial", "Paid", "Visitor", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).alias("stage_count"))
        for i, s in enumerate(STAGES)])).alias("x"))
    prev = F.col("prev_count")
    cols = long.select("hub", "x.stage", F.col("x.stage_order").cast("int").alias("stage_order"),
                       F.col("x.stage_count").cast("bigint").alias("stage_count"),
                       "Visitor", "Signup", "Trial", "Paid")
    w = Window.partitionBy("hub").orderBy("stage_order")
    cols = cols.withColumn("prev_count", F.lag("stage_count").over(w))
    return cols.select(
        "hub", "stage", "stage_order", "stage_count",
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev > 0, F.col("stage_count") / prev * 100.0).otherwise(F.lit(0.0)).alias("pct_of_previous"),
        _pct("stage_count", "Visitor").alias("pct_of_first"),
        _pct("Paid", "Signup").alias("trial_conversion_pct"),
        _pct("Trial", "Signup").alias("activation_pct"))


def funnel_bottleneck(steps: DataFrame) -> DataFrame:
    """Per hub: the step with the lowest conversion from its previous stage (earliest on a tie)."""
    later = steps.filter(F.col("stage_order") >= 2)
    best = later.groupBy("hub").agg(F.min_by(
        F.struct("stage", "pct_of_previous"), F.struct("pct_of_previous", "stage_order")).alias("b"))
    return best.select("hub", F.col("b.stage").alias("bottleneck_stage"),
                       F.col("b.pct_of_previous").alias("conversion_pct"))


def _current_stage_counts(usage: DataFrame, key) -> DataFrame:
    st = F.col("stage")
    return usage.groupBy(key).agg(
        *[F.count_if(st == s).alias(n) for s, n in zip(STAGES, ["visitors", "signups", "trials", "paid"])],
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(F.when(st == "Paid", F.col("monthly_recurring_revenue"))).alias("avg_paid_mrr"))


def funnel_by_tier(usage: DataFrame) -> DataFrame:
    """Per tier: rows currently at each stage (not cumulative), step rates,
    total rows and mean MRR of paying rows."""
    g = _current_stage_counts(usage, F.trim("tier").alias("tier"))
    return g.select("tier", "visitors", "signups", "trials", "paid",
                    _pct("signups", "visitors").alias("visitor_to_signup_pct"),
                    _pct("trials", "signups").alias("signup_to_trial_pct"),
                    _pct("paid", "trials").alias("trial_to_paid_pct"),
                    "total_rows", "avg_paid_mrr")


# Market group per normalised country name.
MARKETS = {"UNITED STATES": "US", "UNITED KINGDOM": "EUROPE", "GERMANY": "EUROPE",
           "INDIA": "INTERNATIONAL", "AUSTRALIA": "INTERNATIONAL", "CANADA": "INTERNATIONAL"}


def funnel_by_country(usage: DataFrame) -> DataFrame:
    """Per country: stage counts, step rates, total and paying rows, and a market group."""
    keyed = usage.withColumn("country", upper_trim("country")).filter(
        F.col("country").isNotNull() & (F.col("country") != ""))
    g = _current_stage_counts(keyed, "country")
    c = F.col("country")
    market = first_match(*[(c == k, v) for k, v in MARKETS.items()], otherwise="OTHER")
    return g.select("country", "visitors", "signups", "trials", "paid",
                    _pct("signups", "visitors").alias("visitor_to_signup_pct"),
                    _pct("trials", "signups").alias("signup_to_trial_pct"),
                    _pct("paid", "trials").alias("trial_to_paid_pct"),
                    "total_rows", F.col("paid").alias("paying_rows"), market.alias("market_group"))

