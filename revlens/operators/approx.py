"""Approximate distinct counts with HyperLogLog++ sketches.

Sketches merge map-side, so memory per group is fixed by the relative
standard deviation, not by the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_active_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with usage per event day."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def feature_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per feature over all time (NULL features left out)."""
    return events.filter(F.col("feature_used").isNotNull()).groupBy("feature_used").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
