"""Incremental per-customer usage summary: merge each delivery of events
into the stored summary instead of rebuilding it.

State lives in three folders under a state directory:

* ``events``: every merged event, partitioned by ``event_date`` and delivery.
  A re-delivered event can only repeat an event of the same day, so checking
  whether an event or a (customer, day) pair is new reads only the
  partitions of the delivery's days.
* ``summary``: a log of changed rows, one version per delivery.  A delivery
  holds one batch per event date, merged in date order: each adds a row for
  every customer with new events that day, with the totals up to and
  including that batch.  Customers without new events are not written.
  A customer's last row in a delivery is marked, so that reading the current
  summary leaves the rows of earlier days out before it compares any.
* ``full``: now and then, the latest row of every customer, so that reading
  the summary never goes back through the whole log.

A delivery is skipped when its key is not later than the last one in the log,
so applying it again changes nothing.  Its events are stored before its
summary rows are committed; events of an interrupted attempt are ignored
(their key is later than the last one committed) and replaced on the rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.staging import clean_usage_rows, stage_usage_events
from revlens.sources import storage

#: Deliveries in the log after which the latest row of every customer is written.
FULL_AFTER = 16
STATE = ("customer_id string, delivery string, batch_date date, total_active_days bigint, total_events bigint, "
         "total_session_minutes double, total_pages_viewed bigint, total_api_calls bigint, feature_set array<string>, "
         "first_activity_date date, last_activity_date date, is_last boolean")


def _latest_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each customer's last row in the log."""
    full = storage.current_version(spark, f"{state_dir}/full")
    since = storage.version_name(full) if full else ""
    log = [f"{state_dir}/summary/{v}" for v in storage.committed_versions(spark, f"{state_dir}/summary") if v[2:] > since]
    paths = [full, *log] if full else log
    if not paths:
        return spark.createDataFrame([], STATE)
    rows = spark.read.schema(STATE).parquet(*paths).where(F.coalesce("is_last", F.lit(True)))  # unmarked in older logs
    last = F.max_by(F.struct(*rows.columns), F.struct("delivery", "batch_date"))
    return rows.groupBy("customer_id").agg(last.alias("last")).select("last.*")


def daily_changes(fresh: DataFrame, seen_days: DataFrame) -> DataFrame:
    """What new events add per customer and day, in the columns of the summary.

    ``feature_set`` names only the features whose first new event is on that
    day, so a customer's sets together stay as small as the list of features.
    """
    by_feature = fresh.groupBy("customer_id", "event_date", "feature_used").agg(
        F.count(F.lit(1)).alias("events"), F.sum("session_duration_minutes").alias("minutes"),
        F.sum("pages_viewed").alias("pages"), F.sum("api_calls").alias("calls"))
    # A customer now has at most a row per day and feature: one shuffle by customer serves all that follows.
    rows = by_feature.unionByName(seen_days.withColumn("seen", F.lit(True)), allowMissingColumns=True).repartition("customer_id")
    first = F.min("event_date").over(Window.partitionBy("customer_id", "feature_used"))
    days = rows.withColumn("first", first).groupBy("customer_id", "event_date").agg(
        F.sum("events").alias("total_events"), F.sum("minutes").alias("total_session_minutes"),
        F.sum("pages").alias("total_pages_viewed"), F.sum("calls").alias("total_api_calls"),
        F.collect_list(F.when(F.col("first") == F.col("event_date"), F.col("feature_used"))).alias("feature_set"),
        F.max("seen").alias("seen"))
    return days.where("total_events IS NOT NULL").select(
        "customer_id", F.col("event_date").alias("batch_date"),
        F.when(F.col("seen").isNull(), 1).otherwise(0).cast("bigint").alias("total_active_days"),
        "total_events", "total_session_minutes", "total_pages_viewed", "total_api_calls",
        F.when(F.size("feature_set") > 0, F.col("feature_set")).alias("feature_set"),
        F.col("event_date").alias("first_activity_date"), F.col("event_date").alias("last_activity_date"))


def merge_days(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of changed customers after each day's batch, on top of the stored ``state``."""
    by_day = Window.partitionBy("customer_id").orderBy("batch_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ["total_active_days", "total_events", "total_session_minutes", "total_pages_viewed", "total_api_calls"]
    added = changes.select(
        "customer_id", "batch_date", *(F.sum(name).over(so_far).alias(name) for name in totals),
        F.flatten(F.collect_list("feature_set").over(so_far)).alias("feature_set"),
        F.min("first_activity_date").over(so_far).alias("first_activity_date"),
        F.max("last_activity_date").over(so_far).alias("last_activity_date"),
        F.lead("batch_date").over(by_day).isNull().alias("is_last"))
    stored = state.select("customer_id", F.struct(*totals, "feature_set", "first_activity_date", "last_activity_date").alias("old"))
    return added.join(stored, "customer_id", "left").select(
        "customer_id", "batch_date", *((F.coalesce(f"old.{name}", F.lit(0)) + F.col(name)).alias(name) for name in totals),
        F.array_union(F.coalesce("old.feature_set", F.array().cast("array<string>")), "feature_set").alias("feature_set"),
        F.least("old.first_activity_date", "first_activity_date").alias("first_activity_date"),
        F.greatest("old.last_activity_date", "last_activity_date").alias("last_activity_date"), "is_last")


def staged_by_day(raw_events: DataFrame, tasks: int) -> DataFrame:
    """Staged events, range-partitioned by day then id.

    Each task gets a contiguous run of days (few files per day) while a very
    large day still spreads over tasks.  All copies of an event are in one
    task, so the shuffle that deals out the days also serves to remove them.
    """
    return stage_usage_events(raw_events.repartitionByRange(tasks, "event_date", "event_id"))


def apply_delivery(spark: SparkSession, state_dir: str, key: str, raw_events: DataFrame) -> bool:
    """Merge raw usage events of any number of days into the stored summary, one batch per day.

    ``key`` must sort after every earlier delivery's.  Returns whether the
    delivery was applied (False when it already was).
    """
    log, store = f"{state_dir}/summary", f"{state_dir}/events"
    current = storage.current_version(spark, log)
    applied = storage.version_name(current) if current else ""
    if current is not None and applied >= key:
        return False
    events = stage_usage_events(raw_events)
    dates = clean_usage_rows(raw_events).select("event_date").distinct().collect()
    days = [f"{store}/event_date={r[0].isoformat()}" for r in dates]
    stored = spark.read.schema(events.withColumn("delivery", F.lit("")).schema).option("basePath", store)
    known_days = [day for day in days if storage.exists(spark, day)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if known_days:  # only the partitions of the delivery's days are listed and read
        known = stored.parquet(*known_days).where(F.col("delivery") <= applied)
        fresh = events.join(known.select("event_id").distinct(), "event_id", "left_anti").repartitionByRange(
            parts, "event_date", "event_id")
    else:  # a task holds its rows up to three times, to remove copies and to sort them: so three times as many tasks
        known = events.limit(0)
        fresh = staged_by_day(raw_events, 3 * parts)
    (fresh.withColumn("delivery", F.lit(key)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "delivery").parquet(store))
    if days:  # each now has a folder: its events are new, or were stored before
        fresh = stored.parquet(*days).where(F.col("delivery") == key)
    changes = daily_changes(fresh, known.select("customer_id", "event_date").distinct())
    merged = merge_days(_latest_rows(spark, state_dir), changes).withColumn("delivery", F.lit(key))
    storage.write_version(merged, log, version=key)
    full = storage.current_version(spark, f"{state_dir}/full")
    since = storage.version_name(full) if full else ""
    if sum(v[2:] > since for v in storage.committed_versions(spark, log)) >= FULL_AFTER:
        storage.write_version(_latest_rows(spark, state_dir), f"{state_dir}/full", version=key)
    return True


def current_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored summary in the columns of the one-pass usage summary."""
    return _latest_rows(spark, state_dir).select(
        "customer_id", "total_active_days", "total_events", "total_session_minutes", "total_pages_viewed",
        "total_api_calls", F.size("feature_set").cast("bigint").alias("unique_features_used"),
        (F.col("total_session_minutes") / F.col("total_events")).alias("avg_session_duration"),
        "first_activity_date", "last_activity_date")
