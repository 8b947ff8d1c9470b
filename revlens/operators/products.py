"""The product dimension: one row per hub and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import first_match, surrogate_key

# Display name and category per hub code.
HUBS = {
    "cms": ("Content Management", "GROWTH"),
    "crm": ("Customer Relationship", "REVENUE"),
    "analytics": ("Business Intelligence", "INTELLIGENCE"),
    "marketing": ("Marketing Automation", "GROWTH"),
    "sales": ("Sales Enablement", "REVENUE"),
}

# Display name and rank per tier code.
TIERS = {"starter": ("Starter", 1), "professional": ("Professional", 2), "enterprise": ("Enterprise", 3)}


def dim_products(subs: DataFrame) -> DataFrame:
    """Per (hub, tier) of staged subscriptions: key, display names, tier rank,
    category, revenue statistics, subscribers and retention.

    ``active_subscribers`` counts active rows while ``total_subscribers``
    counts distinct customers, so ``retention_rate`` can exceed 1.
    """
    rev = F.col("monthly_revenue").cast("double")
    agg = subs.groupBy("hub", "tier").agg(
        F.avg(rev).alias("avg_monthly_revenue"),
        F.min(rev).alias("min_monthly_revenue"),
        F.max(rev).alias("max_monthly_revenue"),
        F.count_distinct("customer_id").alias("total_subscribers"),
        F.count_if(F.col("is_active")).alias("active_subscribers"),
    )
    hub, tier = F.col("hub"), F.col("tier")
    hub_name = first_match(*[(hub == k, v[0]) for k, v in HUBS.items()], otherwise="Other")
    category = first_match(*[(hub == k, v[1]) for k, v in HUBS.items()], otherwise="OTHER")
    tier_name = first_match(*[(tier == k, v[0]) for k, v in TIERS.items()], otherwise="Unknown")
    tier_rank = first_match(*[(tier == k, v[1]) for k, v in TIERS.items()], otherwise=0)
    return agg.select(
        surrogate_key("hub", "tier").alias("product_key"),
        "hub", "tier",
        hub_name.alias("hub_display_name"),
        tier_name.alias("tier_display_name"),
        F.concat(hub, F.lit(" - "), tier_name).alias("product_full_name"),
        tier_rank.cast("int").alias("tier_rank"),
        category.alias("product_category"),
        "avg_monthly_revenue", "min_monthly_revenue", "max_monthly_revenue",
        "total_subscribers", "active_subscribers",
        F.when(F.col("total_subscribers") > 0,
               F.col("active_subscribers") / F.col("total_subscribers")).alias("retention_rate"),
    )
