"""Revenue projections: baselines joined to tables of assumptions.

Baselines (products, markets or customers) are paired with a small
assumptions table broadcast to every task; months are generated with
``sequence`` so every baseline, scenario and month is computed in one plan.
No random numbers and no driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.columns import first_match

# Pricing strategies: (price multiplier, adoption impact, monthly growth, CAC multiplier).
STRATEGIES = [
    ("Conservative", 1.05, 0.985, 0.0175, 1.0),
    ("Optimistic", 1.175, 0.975, 0.03, 1.0),
    ("Aggressive", 1.375, 0.875, 0.055, 1.2),
]
NEW_REVENUE_SHARE = 0.2
EXPANSION_REVENUE_SHARE = 0.1


def strategy_assumptions(spark: SparkSession) -> DataFrame:
    """The three pricing strategies as an assumptions table."""
    return spark.createDataFrame(
        STRATEGIES, "scenario string, price_multiplier double, adoption_impact double, "
                    "monthly_growth double, cac_multiplier double")


def _trunc(c):
    """Truncate toward zero, as integer conversion does."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")


def price_change_impact(baseline: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One-step projected MRR, ARR and percent impact of each scenario on each baseline row."""
    pairs = baseline.crossJoin(scenarios)
    base = F.col("current_price") * F.col("current_customers")
    projected = base * (1 + F.col("price_change")) * (1 + F.col("customer_growth") / 12.0)
    return pairs.select(
        "hub", "tier", "scenario", base.alias("base_mrr"), projected.alias("projected_mrr"),
        (12 * projected).alias("projected_arr"),
        F.when(base != 0, (projected - base) / base * 100.0).otherwise(F.lit(0.0)).alias("impact_pct"))


def revenue_projection(baseline: DataFrame, scenarios: DataFrame, months: int = 12) -> DataFrame:
    """Monthly customers, MRR, ARR, customer lifetime value, its ratio to
    acquisition cost, and profit per baseline row and scenario."""
    p, c, a = F.col("price_change"), F.col("churn_adjustment"), F.col("cac_adjustment")
    pairs = baseline.crossJoin(scenarios).select(
        "hub", "tier", "scenario", "current_customers",
        (F.col("current_price") * (1 + p)).alias("price"),
        (F.col("churn_rate") * (1 + c)).alias("churn"),
        (F.col("cac") * (1 + a)).alias("cac_adj"),
        (F.col("customer_growth") * F.greatest(F.lit(0.1), 1 + F.col("price_elasticity") * p)).alias("growth"),
    )
    monthly = pairs.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"))
    m = F.col("month")
    grown = _trunc(F.col("current_customers") * F.pow(1 + F.col("growth"), m / 12.0))
    customers = F.greatest(F.lit(1), _trunc(grown * F.pow(1 - F.col("churn"), m)))
    monthly = monthly.withColumn("customers", customers.cast("bigint"))
    mrr = F.col("price") * F.col("customers")
    w = Window.partitionBy("hub", "tier", "scenario").orderBy("month")
    prev = F.lag("customers").over(w)
    profit = F.when(m == 1, 0.7 * mrr).otherwise(
        F.greatest(-mrr, 0.7 * mrr - F.col("cac_adj") * (F.col("customers") - prev)))
    cltv = F.col("price") / F.greatest(F.lit(0.001), F.col("churn"))
    return monthly.select(
        "hub", "tier", "scenario", F.col("month").cast("int").alias("month"), "customers", "price",
        mrr.alias("mrr"), (12 * mrr).alias("arr"), cltv.alias("customer_ltv"),
        (cltv / F.greatest(F.lit(1.0), F.col("cac_adj"))).alias("ltv_cac_ratio"),
        profit.cast("double").alias("profit"))


def projection_summary(projection: DataFrame) -> DataFrame:
    """Per baseline row and scenario: final-month figures, total profit, final
    margin and a grade from the LTV to CAC ratio."""
    g = projection.groupBy("hub", "tier", "scenario").agg(
        F.max_by("customers", "month").alias("final_customers"),
        F.max_by("mrr", "month").alias("final_mrr"),
        F.max_by("arr", "month").alias("final_arr"),
        F.sum("profit").alias("total_profit"),
        F.max_by("profit", "month").alias("_final_profit"),
        F.max_by("ltv_cac_ratio", "month").alias("ltv_cac_ratio"),
    )
    ratio = F.col("ltv_cac_ratio")
    return g.select(
        "hub", "tier", "scenario", "final_customers", "final_mrr", "final_arr", "total_profit",
        F.when(F.col("final_mrr") > 0, F.col("_final_profit") / F.col("final_mrr") * 100.0)
        .otherwise(F.lit(0.0)).alias("margin_pct"),
        "ltv_cac_ratio",
        first_match((ratio > 3, "Excellent"), (ratio > 2, "Good"), otherwise="Poor").alias("grade"))


def strategy_forecast(baseline: DataFrame, assumptions: DataFrame, as_of: str, months: int = 12) -> DataFrame:
    """Monthly forecast per baseline row under each pricing strategy with compounding churn."""
    run = F.to_date(F.lit(as_of))
    pairs = baseline.crossJoin(assumptions)
    monthly = pairs.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"))
    m = F.col("month")
    churn = F.col("churn_rate")
    first = _trunc(F.col("current_customers") * F.col("adoption_impact"))
    later = F.greatest(F.lit(1), _trunc(first * F.pow(1 + F.col("monthly_growth"), m - 1)
                                        * F.pow(1 - churn, m - 1)))
    customers = F.when(m == 1, first).otherwise(later).cast("bigint")
    price = F.col("current_price") * F.col("price_multiplier")
    mrr = price * customers
    ltv = F.when(churn > 0, price / churn).otherwise(price * 1000.0)
    cac = F.col("cac") * F.col("cac_multiplier")
    return monthly.select(
        "hub", "tier", "scenario", F.col("month").cast("int").alias("month"),
        F.date_add(run, (30 * m).cast("int")).alias("forecast_date"),
        customers.alias("customers"), price.alias("price"), mrr.alias("mrr"), (12 * mrr).alias("arr"),
        ltv.alias("ltv"), cac.alias("cac"),
        F.when(cac <= 0, ltv).otherwise(ltv / cac).alias("ltv_cac_ratio"),
        (NEW_REVENUE_SHARE * mrr).alias("new_revenue"), (EXPANSION_REVENUE_SHARE * mrr).alias("expansion_revenue"))


def impact_vs_baseline(summary: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each scenario's final ARR and customers against the Conservative strategy's month 12."""
    base = forecast.filter((F.col("scenario") == "Conservative") & (F.col("month") == 12)).select(
        "hub", "tier", F.col("arr").alias("baseline_arr"), F.col("customers").alias("baseline_customers"))
    j = summary.join(base, ["hub", "tier"], "left")
    rev = F.when(F.col("baseline_arr") > 0,
                 (F.col("final_arr") - F.col("baseline_arr")) / F.col("baseline_arr") * 100.0).otherwise(F.lit(0.0))
    cust = F.when(F.col("baseline_customers") > 0,
                  (F.col("final_customers") - F.col("baseline_customers")) / F.col("baseline_customers") * 100.0
                  ).otherwise(F.lit(0.0))
    j = j.withColumn("revenue_impact_pct", rev).withColumn("customer_impact_pct", cust)
    ratio = F.col("ltv_cac_ratio")
    verdict = first_match(((ratio > 3) & (F.col("revenue_impact_pct") > 0), "excellent"), (ratio > 2, "good"),
                          (ratio < 2, "revise"), otherwise="moderate")
    return j.select("hub", "tier", "scenario", "baseline_arr", "baseline_customers",
                    "revenue_impact_pct", "customer_impact_pct", verdict.alias("verdict"))
