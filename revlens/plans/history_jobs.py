"""Change-history jobs: the customer snapshot and point-in-time lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import history
from revlens.plans import inputs
from revlens.session import new_run_dir
from revlens.sources import storage


def applied_through(spark: SparkSession, table: str) -> str | None:
    """ISO date of the last extract applied to the history in ``table``."""
    current = storage.current_version(spark, f"{table}/open")
    return storage.version_name(current) if current else None


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The committed history: closed versions up to the applied extract plus the open versions.

    Closed rows written by an interrupted attempt belong to a later extract
    and are left out until that extract is committed.
    """
    through = applied_through(spark, table)
    if through is None:
        return history.empty_history(spark)
    opened = spark.read.parquet(storage.current_version(spark, f"{table}/open"))
    closed_dir = f"{table}/closed"
    if not storage.exists(spark, closed_dir):
        return opened
    closed = spark.read.parquet(closed_dir)
    closed = closed.filter(F.col("extract") <= F.lit(through)).drop("extract")
    return closed.unionByName(opened)


def apply_extract_to_table(spark: SparkSession, table: str, extract: DataFrame, extract_date: dt.date) -> bool:
    """Apply one extract to the history stored in ``table``.

    The table has two parts: ``closed`` (append-only, one partition per
    extract) and ``open`` (one committed version per applied extract, named
    by extract date).  The closed rows of the extract are written first
    (replacing any earlier attempt of the same extract), then the new open
    version; its commit marks the extract applied.  An extract dated on or
    before the last applied one is skipped, so a restart resumes at the
    first extract not yet applied and re-applying changes nothing.
    Returns whether the extract was applied.
    """
    through = applied_through(spark, table)
    if through is not None and through >= extract_date.isoformat():
        return False
    current = storage.current_version(spark, f"{table}/open")
    open_versions = spark.read.parquet(current) if current else history.empty_history(spark)
    closed, still_open = history.apply_extract(open_versions, extract)
    day = extract_date.isoformat()
    closed.write.mode("overwrite").parquet(f"{table}/closed/extract={day}")
    storage.write_version(still_open, f"{table}/open", version=day)
    return True


def customer_snapshot(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Type-2 history of customer attributes, applying the extracts in date order.

    ``table`` is the history folder (a fresh one under the shared folder by
    default).  Only the list of extract dates -- one value per extract --
    reaches the driver.
    """
    table = table or new_run_dir(spark, "customer_snapshot")
    extracts = inputs.raw(spark, root, "customer_extracts")
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    for d in dates:
        apply_extract_to_table(spark, table, extracts.filter(F.col("extract_date") == F.lit(d)), d)
    return read_history(spark, table)


def customer_attributes_as_of(spark: SparkSession, root: str, at: str = "2024-12-01 00:00:00") -> DataFrame:
    """Customer attributes as they stood at moment ``at``."""
    return history.attributes_as_of(customer_snapshot(spark, root), at)
