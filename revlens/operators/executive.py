"""Executive summary and rule-based findings.

Every input here is already reduced (the daily fact, segment rollups,
pricing rows); the summary is a cross join of one-row aggregates, so it has
exactly one row even on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_over_month(fact: DataFrame, as_of: str) -> DataFrame:
    """This and last month's mean MRR and customers per fact row, this month's
    mean churn and month-over-month growth (0 unless last month is positive)."""
    run = F.to_date(F.lit(as_of))
    this_m = F.trunc(run, "month")
    last_m = F.add_months(this_m, -1)
    d = F.col("metric_date")
    cur = d >= this_m
    prev = (d >= last_m) & (d < this_m)
    agg = fact.filter(d >= last_m).agg(
        F.avg(F.when(cur, F.col("total_mrr"))).alias("current_month_avg_mrr"),
        F.avg(F.when(prev, F.col("total_mrr"))).alias("previous_month_avg_mrr"),
        F.avg(F.when(cur, F.col("active_customers"))).alias("current_month_avg_customers"),
        F.avg(F.when(prev, F.col("active_customers"))).alias("previous_month_avg_customers"),
        F.avg(F.when(cur, F.col("daily_churn_rate_pct"))).alias("current_month_avg_churn_rate"),
    )

    def growth(c, p):
        return F.when(F.col(p) > 0, (F.col(c) - F.col(p)) / F.col(p) * 100.0).otherwise(F.lit(0.0))

    return agg.select(
        this_m.alias("current_month"), "current_month_avg_mrr", "previous_month_avg_mrr",
        "current_month_avg_customers", "previous_month_avg_customers", "current_month_avg_churn_rate",
        growth("current_month_avg_mrr", "previous_month_avg_mrr").alias("mrr_growth_mom_pct"),
        growth("current_month_avg_customers", "previous_month_avg_customers").alias("customer_growth_mom_pct"))


def hub_performance(latest: DataFrame) -> DataFrame:
    """Per hub on the latest day: total MRR and customers, mean ARPU and churn."""
    return latest.groupBy("hub").agg(
        F.sum("total_mrr").alias("hub_total_mrr"),
        F.sum("active_customers").alias("hub_total_customers"),
        F.avg("arpu").alias("hub_avg_arpu"),
        F.avg("daily_churn_rate_pct").alias("hub_avg_churn_rate"))


def top_hub(performance: DataFrame) -> DataFrame:
    """The hub with the highest total MRR (ties: smallest name, NULL hub last)."""
    best = performance.agg(F.min_by(
        F.struct("hub", "hub_total_mrr"),
        F.struct((-F.col("hub_total_mrr")).alias("m"), F.col("hub").isNull().alias("n"), F.col("hub").alias("h"))
    ).alias("b"))
    return best.select(F.col("b.hub").alias("top_hub"), F.col("b.hub_total_mrr").alias("top_hub_mrr"))


def executive_summary(mom: DataFrame, top: DataFrame, dim: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One-row executive report."""
    seg = dim.agg(
        F.count_if(F.col("customer_segment") == "CHAMPION").alias("_champions"),
        F.sum(F.when(F.col("customer_segment") == "CHAMPION", F.col("current_mrr"))).alias("champion_mrr"),
        F.count_if(F.col("churn_risk") == "HIGH").alias("total_high_risk_customers"))
    row = mom.crossJoin(top.agg(F.first("top_hub").alias("top_hub"), F.first("top_hub_mrr").alias("top_hub_mrr"))) \
        .crossJoin(seg).crossJoin(opportunities)
    return row.select(
        "current_month", "current_month_avg_mrr", "current_month_avg_customers", "current_month_avg_churn_rate",
        "mrr_growth_mom_pct", "customer_growth_mom_pct", "top_hub", "top_hub_mrr",
        F.when(F.col("_champions") > 0, F.col("_champions")).alias("champion_customers"),
        "champion_mrr", "total_high_risk_customers", "immediate_pricing_opportunities",
        "total_pricing_upside_pct", (12 * F.col("current_month_avg_mrr")).alias("current_arr"),
        F.lit("EXECUTIVE_SUMMARY").alias("report_type"))


def _alerts(base: DataFrame, rules: list[tuple[str, object, object]]) -> DataFrame:
    items = F.array(*[F.when(cond, F.struct(F.lit(code).alias("alert_code"), value.cast("double").alias("value")))
                      for code, cond, value in rules])
    return base.select(F.explode(F.array_compact(items)).alias("a")).select("a.alert_code", "a.value")


def executive_alerts(summary: DataFrame) -> DataFrame:
    """Slow-growth and high-risk-count alerts from the executive summary."""
    g = F.col("mrr_growth_mom_pct")
    risk = F.col("total_high_risk_customers")
    return _alerts(summary, [
        ("SLOW_GROWTH", g < 3, g),
        ("HIGH_RISK_CUSTOMERS", risk > 0.1 * F.col("current_month_avg_customers"), risk),
    ])


def growth_and_churn_alerts(summary: DataFrame, dim: DataFrame, churn_threshold: float = 0.05) -> DataFrame:
    """Growth, scale, churn and high-risk-share alerts."""
    share = dim.agg(F.when(F.count(F.lit(1)) > 0,
                           100.0 * F.count_if(F.col("churn_risk") == "HIGH") / F.count(F.lit(1)))
                    .alias("_risk_share"))
    base = summary.crossJoin(share)
    g = F.col("mrr_growth_mom_pct")
    churn = F.col("current_month_avg_churn_rate") / 100.0
    return _alerts(base, [
        ("LOW_GROWTH", g < 5, g),
        ("HIGH_GROWTH", g > 20, g),
        ("HIGH_CHURN", churn > churn_threshold, churn),
        ("HIGH_RISK_SHARE", F.col("_risk_share") > 15, F.col("_risk_share")),
    ])


def product_recommendations(sensitivity: DataFrame, benchmark: DataFrame, product: DataFrame) -> DataFrame:
    """Per product findings: price sensitivity, mean competitor price, and a
    retention (short tenure) or upsell (long tenure) finding."""
    coef = F.col("elasticity_coefficient")
    a = sensitivity.select("hub", "tier",
                           F.when(coef < -1, "PRICE_SENSITIVE").otherwise("ROOM_TO_RAISE").alias("finding"),
                           coef.alias("value"))
    b = benchmark.select("hub", "tier", F.lit("COMPETITOR_PRICE").alias("finding"), F.col("avg_price").alias("value"))
    m = F.col("avg_months_active")
    c = product.select("hub", "tier", F.when(m < 6, "RETENTION").when(m > 18, "UPSELL").alias("finding"),
                       m.alias("value")).filter(F.col("finding").isNotNull())
    return a.unionByName(b).unionByName(c).select("hub", "tier", "finding", F.col("value").cast("double"))
