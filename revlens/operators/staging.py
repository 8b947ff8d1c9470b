"""Cleaning of the raw sources into staged tables.

Staging drops rows that cannot be keyed, normalises text dimensions, derives
bands and flags, and removes re-sent copies.  Filters come first so Parquet
receives them as pushed predicates, and copies are removed with a keyed
aggregation that combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import first_match, lower_trim, upper_trim


def stage_customers(raw: DataFrame) -> DataFrame:
    """One row per customer with normalised dimensions and missing-value flags.

    Rows lacking an id or a signup date are dropped.  Re-sent rows are exact
    copies of another row with the same id, so removing repeated rows (a hash
    aggregation on all columns, combined map-side) leaves one row per id.
    ``is_missing_email`` / ``is_missing_country`` look at the raw value: NULL
    or exactly '' (a blank-only value is not missing).
    """
    kept = raw.filter(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
    return kept.distinct().select(
        "customer_id", "company_name",
        upper_trim("industry").alias("industry"),
        upper_trim("company_size").alias("company_size"),
        upper_trim("country").alias("country"),
        upper_trim("state").alias("state"),
        "email", "first_name", "last_name", "phone", "signup_date", "created_at", "updated_at",
        (F.col("email").isNull() | (F.col("email") == "")).alias("is_missing_email"),
        (F.col("country").isNull() | (F.col("country") == "")).alias("is_missing_country"),
    )


def stage_subscriptions(raw: DataFrame, as_of: str) -> DataFrame:
    """One row per subscription with normalised hub and tier and a capped end.

    ``effective_end_date`` is the end when it is known and not after the run
    date, otherwise the run date.  Rows with invalid revenue or reversed
    dates are flagged, not dropped.
    """
    run = F.to_date(F.lit(as_of))
    end = F.col("subscription_end_date")
    kept = raw.filter(
        F.col("subscription_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("subscription_start_date").isNotNull()
    )
    return kept.select(
        "subscription_id", "customer_id",
        lower_trim("product_hub").alias("hub"),
        lower_trim("subscription_tier").alias("tier"),
        "monthly_revenue", "subscription_start_date", "subscription_end_date", "is_active",
        lower_trim("payment_method").alias("payment_method"),
        "created_at", "updated_at",
        F.when(end.isNotNull() & (end <= run), end).otherwise(run).alias("effective_end_date"),
        F.coalesce(F.col("monthly_revenue") <= 0, F.lit(False)).alias("has_invalid_revenue"),
        F.coalesce(end < F.col("subscription_start_date"), F.lit(False)).alias("has_invalid_dates"),
    )


def engagement_level(minutes: str = "session_duration_minutes", pages: str = "pages_viewed"):
    """Engagement band of a session from its minutes and pages viewed."""
    m, p = F.col(minutes), F.col(pages)
    return first_match(
        ((m >= 30) & (p >= 10), "HIGH"),
        ((m >= 15) & (p >= 5), "MEDIUM"),
        ((m >= 5) & (p >= 2), "LOW"),
        otherwise="MINIMAL",
    )


def _valid_usage(raw: DataFrame) -> DataFrame:
    m = F.col("session_duration_minutes")
    kept = raw.filter(
        F.col("event_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("event_date").isNotNull()
        & (m >= 0) & (F.col("pages_viewed") >= 0) & (F.col("api_calls") >= 0)
    )
    return kept.select(
        "event_id", "customer_id", "subscription_id", "event_date",
        "session_duration_minutes", "pages_viewed", "api_calls",
        lower_trim("feature_used").alias("feature_used"),
        "event_timestamp",
    )


def _with_rates(valid: DataFrame) -> DataFrame:
    m = F.col("session_duration_minutes")
    return valid.select(
        "*",
        F.when(m > 0, F.col("pages_viewed") / m).otherwise(F.lit(0.0)).alias("pages_per_minute"),
        F.when(m > 0, F.col("api_calls") / m).otherwise(F.lit(0.0)).alias("api_calls_per_minute"),
        engagement_level().alias("engagement_level"),
    )


def clean_usage_rows(raw: DataFrame) -> DataFrame:
    """Row-level part of usage staging (no de-duplication).

    Used both by batch staging and by the streaming jobs, which remove
    re-delivered events with their own state.
    """
    return _with_rates(_valid_usage(raw))


def stage_usage_events(raw: DataFrame) -> DataFrame:
    """One row per valid usage session with rates and an engagement band.

    Sessions with a NULL id, customer or date, or with NULL or negative
    minutes, pages or API calls are dropped.  Events are delivered at least
    once and copies are identical, so removing repeated rows leaves one row
    per event id.  Copies are removed before the rates and band are derived
    (they are functions of the other columns), which keeps the hashed key
    to the source columns.
    """
    return _with_rates(_valid_usage(raw).distinct())


def stage_support_interactions(raw: DataFrame) -> DataFrame:
    """One row per support ticket with normalised text and banded speed and satisfaction."""
    hours, score = F.col("resolution_time_hours"), F.col("satisfaction_score")
    kept = raw.filter(
        F.col("interaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("interaction_date").isNotNull()
    )
    return kept.select(
        "interaction_id", "customer_id", "interaction_date",
        upper_trim("interaction_type").alias("interaction_type"),
        upper_trim("category").alias("category"),
        upper_trim("priority").alias("priority"),
        "resolution_time_hours", "satisfaction_score", "resolved",
        first_match((hours <= 2, "FAST"), (hours <= 8, "NORMAL"), (hours <= 24, "SLOW"),
                    otherwise="VERY_SLOW").alias("resolution_speed"),
        first_match((score >= 4, "SATISFIED"), (score >= 3, "NEUTRAL"),
                    otherwise="DISSATISFIED").alias("satisfaction_category"),
    )


def stage_pricing_plans(raw: DataFrame) -> DataFrame:
    """The list-price table projected to hub, tier, price and seats, rows unchanged."""
    return raw.select("hub", "tier", "price_usd", "seats_included")


def stage_usage(usage: DataFrame) -> DataFrame:
    """Usage-export projection with lifetime value per row (MRR x months active)."""
    return usage.select(
        "customer_id", "hub", "tier", "monthly_recurring_revenue", "months_active", "churned",
        (F.col("monthly_recurring_revenue") * F.col("months_active")).alias("ltv"),
    )
