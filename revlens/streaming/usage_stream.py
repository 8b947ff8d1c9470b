"""Continuously maintained usage aggregates from the usage event stream.

Events are delivered at least once, in any lateness.  A streaming
``dropDuplicates`` on the event id keeps one copy even when copies arrive in
different micro-batches; no watermark is set because late rows must still
count, so the de-duplication state holds every event id (kept in RocksDB,
outside the heap, whatever the session names).  Aggregates run in update mode and
each micro-batch's changed rows are upserted into a table (see
``upsert_sink``); the checkpoint makes a restart resume without losing or
double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlens.operators.staging import clean_usage_rows
from revlens.sources import storage
from revlens.sources.tables import conform, schema_of

#: State grows with the number of events: it stays on disk, and all stores of an executor share one memory limit.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting costs a lookup per written row
}


def read_usage_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of usage events arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema_of("usage_events")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), "usage_events")


def read_usage_table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of usage events, one Parquet file or a folder of them, as a stream."""
    if storage.is_folder(spark, table):
        return read_usage_stream(spark, table, "*", max_files_per_trigger)
    folder, name = table.rsplit("/", 1)
    return read_usage_stream(spark, folder, name, max_files_per_trigger)


def customer_day_usage(events: DataFrame) -> DataFrame:
    """Streaming per-(customer, event day) sessions, usage sums and high-engagement sessions."""
    clean = clean_usage_rows(events).dropDuplicates(["event_id"])
    return clean.groupBy("customer_id", "event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_minutes").alias("total_minutes"),
        F.sum("pages_viewed").alias("total_pages"),
        F.sum("api_calls").alias("total_api_calls"),
        F.count_if(F.col("engagement_level") == "HIGH").alias("high_engagement_sessions"))


def feature_customer_day(events: DataFrame) -> DataFrame:
    """Streaming sessions per (feature, day, customer); distinct customers per
    feature and day follow by counting these rows in the stored table."""
    clean = clean_usage_rows(events).filter(F.col("feature_used").isNotNull()).dropDuplicates(["event_id"])
    return clean.groupBy("feature_used", "event_date", "customer_id").agg(F.count(F.lit(1)).alias("sessions"))


def upsert_sink(table: str):
    """A ``foreachBatch`` function that upserts each micro-batch's changed rows.

    Rows of batch ``b`` go to ``{table}/batch=b``, replaced if the batch is
    replayed after a failure, so the sink is idempotent.  ``read_upserted``
    keeps, per key, the row of the latest batch (a merge-on-read table).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id:012d}")
    return write


def read_upserted(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current rows of an upserted table: the latest committed batch's row per key."""
    table = table.rstrip("/")
    batches = [f"{table}/{name}" for name in storage.committed_versions(spark, table, "batch=")]
    df = spark.read.option("basePath", table).parquet(*batches)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def _upserting(stream: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    return (stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(upsert_sink(table)))


def _start(writer: DataStreamWriter, conf: RuntimeConfig) -> StreamingQuery:
    """Start a query with its state in ``STATE_STORE``; it keeps the settings that it started with."""
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def run_to_table(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start an update-mode query that upserts into ``table`` until it is stopped."""
    return _start(_upserting(stream, table, checkpoint), stream.sparkSession.conf)


def catch_up(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert what has arrived by now into ``table`` and return (for scheduled runs).

    Files that arrive meanwhile wait for the next run.
    """
    _start(_upserting(stream, table, checkpoint).trigger(availableNow=True), stream.sparkSession.conf).awaitTermination()


def feature_daily_usage(spark: SparkSession, table: str) -> DataFrame:
    """Sessions and distinct customers per feature and day from the stored table."""
    rows = read_upserted(spark, table, ["feature_used", "event_date", "customer_id"])
    return rows.groupBy("feature_used", "event_date").agg(
        F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("customers"))
