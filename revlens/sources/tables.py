"""Raw source tables: declared schemas and a schema-checked reader.

Every source is read with the columns and types declared here.  Parquet files
carry their own footer schema, so reading them costs no inference pass; the
reader then projects and casts to the declared schema and fails with a clear
message when a declared column is missing.  Projection happens before any
other work, so only declared columns reach the scan (``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.sources import storage

# Declared input schemas, one DDL string per source table.
SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id string, company_name string, first_name string, last_name string, "
        "email string, phone string, industry string, company_size string, country string, "
        "state string, signup_date date, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "subscriptions": (
        "subscription_id string, customer_id string, product_hub string, "
        "subscription_tier string, monthly_revenue decimal(18,2), "
        "subscription_start_date date, subscription_end_date date, is_active boolean, "
        "payment_method string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "usage_events": (
        "event_id string, customer_id string, subscription_id string, event_date date, "
        "event_timestamp timestamp_ntz, session_duration_minutes double, "
        "pages_viewed bigint, api_calls bigint, feature_used string"
    ),
    "support_interactions": (
        "interaction_id string, customer_id string, interaction_date date, "
        "interaction_type string, category string, priority string, "
        "resolution_time_hours double, satisfaction_score double, resolved boolean"
    ),
    "customer_extracts": (
        "extract_date date, customer_id string, company_name string, industry string, "
        "company_size string, country string, state string, email string, "
        "signup_date date, updated_at timestamp_ntz"
    ),
    "usage_data": (
        "customer_id string, hub string, tier string, monthly_recurring_revenue string, "
        "months_active string, churned boolean, stage string, country string, state string"
    ),
    "pricing_plans": "hub string, tier string, price_usd decimal(18,2), seats_included int",
    "pricing_elasticity": "hub string, tier string, price decimal(18,2), adoption_rate double",
    "competitive_pricing": (
        "product_hub string, tier string, vendor string, price_usd decimal(18,2)"
    ),
    "funnel_data": "hub string, stage string, count bigint",
    "pricing_scenarios": (
        "scenario string, price_change double, customer_growth double, "
        "churn_adjustment double, cac_adjustment double"
    ),
    "product_economics": (
        "hub string, tier string, current_price double, current_customers double, "
        "churn_rate double, cac double, price_elasticity double"
    ),
}


#: How text tables are delivered: a header, and fields quoted where needed with quotes in them doubled.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project and cast ``df`` to the declared schema of source ``name``."""
    schema = schema_of(name)
    present = set(df.columns)
    if name == "usage_data" and "stage" not in present:  # exports of paying plans only carry no stage
        df, present = df.withColumn("stage", F.lit("Paid")), present | {"stage"}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source {name!r} lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``{root}/{name}.csv`` or, without that, ``{root}/{name}.parquet``.

    CSV files have a header; their columns are found by name and cast to the
    declared types.  Quoted fields may hold commas, doubled quotes and line
    breaks, spaces are kept, and an empty field is NULL.  Where rows end in
    carriage return and line feed, quoted line breaks become line feeds.  A
    file is read by one task, so large tables should come as many files.
    """
    path = f"{root.rstrip('/')}/{name}"
    if not storage.exists(spark, f"{path}.csv"):
        return conform(spark.read.parquet(f"{path}.parquet"), name)
    text = spark.read.options(**CSV_FORMAT).csv(f"{path}.csv")
    return conform(text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns]), name)
