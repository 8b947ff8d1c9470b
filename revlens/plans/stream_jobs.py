"""Streaming and incremental jobs over the usage events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DEFAULT_RUN_DATE
from revlens.plans import inputs
from revlens.session import new_run_dir
from revlens.streaming import usage_merge, usage_stream

#: Files that one micro-batch takes from a backlog.
FILES_PER_BATCH = 200


def streaming_customer_day_usage(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the usage events, maintain per-customer-day totals in an upserted
    table, and return the table's current rows once the stream has caught up."""
    state_dir = state_dir or new_run_dir(spark, "customer_day_usage")
    stream = usage_stream.read_usage_table_stream(spark, f"{root.rstrip('/')}/usage_events.parquet", FILES_PER_BATCH)
    usage_stream.catch_up(usage_stream.customer_day_usage(stream), f"{state_dir}/table", f"{state_dir}/checkpoint")
    return usage_stream.read_upserted(spark, f"{state_dir}/table", ["customer_id", "event_date"])


def streaming_feature_daily_usage(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Streaming sessions and distinct customers per feature and day."""
    state_dir = state_dir or new_run_dir(spark, "feature_daily_usage")
    stream = usage_stream.read_usage_table_stream(spark, f"{root.rstrip('/')}/usage_events.parquet", FILES_PER_BATCH)
    usage_stream.catch_up(usage_stream.feature_customer_day(stream), f"{state_dir}/table", f"{state_dir}/checkpoint")
    return usage_stream.feature_daily_usage(spark, f"{state_dir}/table")


def usage_summary_upsert(spark: SparkSession, root: str, as_of: str = DEFAULT_RUN_DATE,
                         repeated_days: int = 3, state_dir: str | None = None) -> DataFrame:
    """Maintain the per-customer usage summary by merging one batch per event date.

    The first delivery holds every day before the run date.  The run date's
    delivery repeats the last ``repeated_days`` days, as exports do to catch
    late events: only events not seen before count.  It is applied a second
    time, which changes nothing.
    """
    state_dir = state_dir or new_run_dir(spark, "usage_summary")
    events = inputs.raw(spark, root, "usage_events")
    run = dt.date.fromisoformat(as_of)
    day = F.col("event_date")
    usage_merge.apply_delivery(spark, state_dir, f"d{run - dt.timedelta(days=1):%Y%m%d}", events.where(day < F.lit(run)))
    latest = events.where(day >= F.lit(run - dt.timedelta(days=repeated_days)))
    for _ in range(2):
        usage_merge.apply_delivery(spark, state_dir, f"d{run:%Y%m%d}", latest)
    return usage_merge.current_summary(spark, state_dir)
