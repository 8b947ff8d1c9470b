"""Pricing analysis: demand curves, elasticity, competitor benchmarks and the
price-point optimisation fact.

Price curves and competitor lists are small lookup tables (products x
test prices); they are joined to product aggregates that Spark has already
reduced to one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import first_match, lower_trim, surrogate_key


def price_curve(elasticity: DataFrame) -> DataFrame:
    """Adoption by test price per product: keys normalised, repeated rows once,
    rows without price or adoption dropped."""
    return (elasticity.select(lower_trim("hub").alias("hub"), lower_trim("tier").alias("tier"),
                              "price", "adoption_rate")
            .distinct()
            .filter(F.col("price").isNotNull() & F.col("adoption_rate").isNotNull())
            .select("hub", "tier", F.col("price").cast("double").alias("price"), "adoption_rate"))


def demand_curve(curve: DataFrame, hub: str, tier: str) -> DataFrame:
    """Adoption and potential revenue by price for one product."""
    return (curve.filter((F.col("hub") == hub) & (F.col("tier") == tier))
            .select("price", "adoption_rate", (F.col("price") * F.col("adoption_rate")).alias("potential_revenue"))
            .orderBy("price"))


def price_sensitivity(curve: DataFrame) -> DataFrame:
    """Per product: least-squares slope of ln(adoption) on ln(price) and whether
    demand is elastic (slope below -1).  Products need two distinct prices."""
    pos = curve.filter((F.col("adoption_rate") > 0) & (F.col("price") > 0))
    agg = pos.groupBy("hub", "tier").agg(
        F.regr_slope(F.ln("adoption_rate"), F.ln("price")).alias("elasticity_coefficient"),
        F.count_distinct("price").alias("_prices"))
    return agg.filter((F.col("_prices") >= 2) & F.col("elasticity_coefficient").isNotNull()).select(
        "hub", "tier", "elasticity_coefficient",
        F.when(F.col("elasticity_coefficient") < -1, "ELASTIC").otherwise("INELASTIC").alias("sensitivity"))


def price_point_elasticity(curve: DataFrame) -> DataFrame:
    """Arc (midpoint) elasticity at each test price against the next lower price."""
    w = Window.partitionBy("hub", "tier").orderBy("price")
    p0, q0 = F.lag("price").over(w), F.lag("adoption_rate").over(w)
    p, q = F.col("price"), F.col("adoption_rate")
    dq = (q - q0) / ((q + q0) / 2)
    dp = (p - p0) / ((p + p0) / 2)
    with_e = curve.withColumn("elasticity", F.when((dp != 0) & ((q + q0) != 0), dq / dp))
    e = F.abs(F.col("elasticity"))
    cls = first_match((F.col("elasticity").isNull(), "UNDEFINED"), (F.abs(e - 1) <= 0.05, "UNIT_ELASTIC"),
                      (e > 1.05, "ELASTIC"), otherwise="INELASTIC")
    return with_e.select("hub", "tier", "price", "adoption_rate", "elasticity", cls.alias("elasticity_class"))


def competitor_benchmark(prices: DataFrame, vendor: str | None = None) -> DataFrame:
    """Per product: vendors with a price and the mean, lowest and highest price,
    optionally for one vendor only."""
    df = prices if vendor is None else prices.filter(F.col("vendor") == vendor)
    keyed = df.select(lower_trim("product_hub").alias("hub"), lower_trim("tier").alias("tier"),
                      "vendor", F.col("price_usd").cast("double").alias("price"))
    return keyed.groupBy("hub", "tier").agg(
        F.count_distinct(F.when(F.col("price").isNotNull(), F.col("vendor"))).alias("vendors"),
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def fact_pricing_optimization(curve: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and test price: projected customers and revenue against
    today, revenue rank, optimum, risk, recommendation and priority.

    Today is the product's mean revenue ``P`` and active subscriptions ``N``.
    The base point is the test price nearest ``P`` (the lower on a tie);
    customers at another price scale ``N`` by adoption relative to the base.
    """
    base = products.select("hub", "tier", F.col("avg_monthly_revenue").alias("P"),
                           F.col("active_subscribers").alias("N"))
    joined = curve.join(base, ["hub", "tier"])
    near = Window.partitionBy("hub", "tier").orderBy(F.abs(F.col("price") - F.col("P")), "price")
    a0 = F.first("adoption_rate").over(near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_base = joined.withColumn("a0", a0)
    n = F.col("N").cast("double")
    potential = F.when(F.col("a0") != 0, n * F.col("adoption_rate") / F.col("a0"))
    rev = potential * F.col("price")
    current_rev = F.col("P") * n
    proj = with_base.select(
        "hub", "tier", F.col("price").alias("price_point"), "adoption_rate",
        F.col("P").alias("current_avg_price"), F.col("N").cast("bigint").alias("current_customers"),
        potential.alias("potential_customers"), rev.alias("potential_monthly_revenue"),
        F.when(current_rev != 0, (rev - current_rev) / current_rev * 100.0).alias("revenue_change_pct"),
        F.when(n != 0, (potential - n) / n * 100.0).alias("customer_change_pct"),
    )
    rank_w = Window.partitionBy("hub", "tier").orderBy(
        F.col("potential_monthly_revenue").desc_nulls_last(), "price_point")
    ranked = proj.withColumn("revenue_rank", F.row_number().over(rank_w).cast("int"))
    top = F.col("revenue_rank") == 1
    cc, rc = F.col("customer_change_pct"), F.col("revenue_change_pct")
    risk = first_match((cc.isNull(), "UNKNOWN_RISK"), (cc >= -5, "LOW_RISK"), (cc >= -15, "MEDIUM_RISK"),
                       otherwise="HIGH_RISK")
    ranked = ranked.withColumn("risk_level", risk)
    low = F.col("risk_level") == "LOW_RISK"
    low_or_med = F.col("risk_level").isin("LOW_RISK", "MEDIUM_RISK")
    rec = first_match((rc < 0, "AVOID"), ((rc >= 10) & low, "IMPLEMENT_IMMEDIATELY"),
                      ((rc >= 5) & low_or_med, "TEST_RECOMMENDED"), (rc >= 5, "CAREFUL_TESTING"),
                      otherwise="MONITOR")
    ranked = ranked.withColumn("recommendation", rec)
    rec_c = F.col("recommendation")
    priority = first_match((rec_c == "IMPLEMENT_IMMEDIATELY", "Q1"), (rec_c == "TEST_RECOMMENDED", "Q2"),
                           (rec_c == "CAREFUL_TESTING", "Q3"), otherwise="Q4_OR_LATER")
    return ranked.select(
        surrogate_key("hub", "tier", "price_point").alias("pricing_key"),
        "hub", "tier", "price_point", "adoption_rate", "current_avg_price", "current_customers",
        "potential_customers", "potential_monthly_revenue", "revenue_change_pct", "customer_change_pct",
        "revenue_rank",
        F.when(top, F.col("price_point")).alias("optimal_price"),
        F.when(top, F.col("revenue_change_pct")).alias("optimal_revenue_uplift_pct"),
        "risk_level", "recommendation", priority.alias("priority"),
    )


def optimal_prices(pricing: DataFrame) -> DataFrame:
    """The best test price per product with a readable recommendation."""
    readable = F.initcap(F.lower(F.regexp_replace("recommendation", "_", " ")))
    return pricing.filter(F.col("revenue_rank") == 1).select(
        "hub", "tier", "current_avg_price", "optimal_price", "optimal_revenue_uplift_pct",
        readable.alias("recommendation"))


def strategy_distribution(pricing: DataFrame) -> DataFrame:
    """Price scenarios per recommendation and product."""
    return pricing.groupBy("recommendation", "hub", "tier").agg(F.count(F.lit(1)).alias("scenarios"))


def top_pricing_opportunities(pricing: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest revenue uplifts among immediate opportunities (a top-k report)."""
    imm = pricing.filter(F.col("recommendation") == "IMPLEMENT_IMMEDIATELY")
    top = imm.orderBy(F.col("revenue_change_pct").desc_nulls_last(), "hub", "tier", "price_point").limit(k)
    w = Window.orderBy(F.col("revenue_change_pct").desc_nulls_last(), "hub", "tier", "price_point")
    return top.select(F.row_number().over(w).cast("int").alias("opportunity_rank"),
                      "hub", "tier", "price_point", "current_avg_price", "revenue_change_pct")


def pricing_opportunities(pricing: DataFrame) -> DataFrame:
    """Count and summed uplift of best prices recommended for immediate implementation."""
    best = pricing.filter((F.col("revenue_rank") == 1) & (F.col("recommendation") == "IMPLEMENT_IMMEDIATELY"))
    return best.agg(F.count(F.lit(1)).alias("immediate_pricing_opportunities"),
                    F.sum("optimal_revenue_uplift_pct").alias("total_pricing_upside_pct"))
