"""The per-plan usage export: numbers arrive as text and are parsed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import plain_decimal

USAGE_COLUMNS = ["customer_id", "hub", "tier", "monthly_recurring_revenue", "months_active",
                 "churned", "stage", "country", "state"]


def parse_usage(raw: DataFrame) -> DataFrame:
    """Parse revenue and tenure text to doubles; unparsable values become NULL.

    No rows are dropped here.
    """
    return raw.select(
        "customer_id", "hub", "tier",
        plain_decimal("monthly_recurring_revenue").alias("monthly_recurring_revenue"),
        plain_decimal("months_active").alias("months_active"),
        "churned", "stage", "country", "state")


def clean_ingest(raw: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Parse numbers, drop rows with a NULL in any column of ``subset`` (default
    all columns, so rows without a state drop out) and add ``ltv`` = MRR x months."""
    parsed = parse_usage(raw)
    kept = parsed.dropna(how="any", subset=subset or USAGE_COLUMNS)
    return kept.withColumn("ltv", F.col("monthly_recurring_revenue") * F.col("months_active"))
