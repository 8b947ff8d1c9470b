"""Type-2 change history of customer attributes from periodic extracts.

Per customer, the first row seen opens a version valid from its
``updated_at``.  A later row whose ``updated_at`` is strictly later than the
open version's closes it at that time and opens a new version, even when no
attribute changed; equal or earlier rows are ignored; a customer missing
from an extract keeps its open version.  Applying an extract twice changes
nothing, because its rows are then no longer strictly later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["customer_id", "company_name", "industry", "company_size", "country", "state",
                   "email", "signup_date", "updated_at"]


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], (
        "customer_id string, company_name string, industry string, company_size string, country string, "
        "state string, email string, signup_date date, updated_at timestamp_ntz, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz"))


def _earliest_per_customer(extract: DataFrame) -> DataFrame:
    """Within one extract, the rows in ``updated_at`` order are applied one by
    one; only rows that raise the running maximum open versions."""
    rows = extract.select(*HISTORY_COLUMNS).distinct()
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    prev_max = F.max("updated_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("_prev", prev_max).filter(
        F.col("_prev").isNull() | (F.col("updated_at") > F.col("_prev"))).drop("_prev")


def apply_extract(open_versions: DataFrame, extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one extract to the open versions.

    Returns ``(closed, still_open)``: the versions this extract closes
    (including versions opened and closed within the extract) and the new
    set of open versions.  Closed versions never change again, so a stored
    history only appends them; the work per extract is proportional to the
    open versions and the extract, not to the whole history.
    """
    rows = _earliest_per_customer(extract)
    open_at = open_versions.select("customer_id", F.col("updated_at").alias("_open_at"))
    cand = rows.join(open_at, "customer_id", "left").filter(
        F.col("_open_at").isNull() | (F.col("updated_at") > F.col("_open_at"))).drop("_open_at")
    nxt = Window.partitionBy("customer_id").orderBy("updated_at")
    opened = cand.select(*HISTORY_COLUMNS, F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(nxt).alias("valid_to"))
    first_new = cand.groupBy("customer_id").agg(F.min("updated_at").alias("_close_at"))
    touched = open_versions.join(first_new, "customer_id", "left")
    closed_now = touched.filter(F.col("_close_at").isNotNull()).select(
        *HISTORY_COLUMNS, "valid_from", F.col("_close_at").alias("valid_to"))
    untouched = touched.filter(F.col("_close_at").isNull()).select(*HISTORY_COLUMNS, "valid_from", "valid_to")
    closed = closed_now.unionByName(opened.filter(F.col("valid_to").isNotNull()))
    still_open = untouched.unionByName(opened.filter(F.col("valid_to").isNull()))
    return closed, still_open


def build_history(extracts: DataFrame) -> DataFrame:
    """The whole history from all extracts at once, equal to applying them one
    by one in extract-date order: a row opens a version when its
    ``updated_at`` is later than every earlier-applied row of its customer."""
    rows = extracts.select("extract_date", *HISTORY_COLUMNS).distinct()
    w = Window.partitionBy("customer_id").orderBy("extract_date", "updated_at")
    prev_max = F.max("updated_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opening = rows.withColumn("_prev", prev_max).filter(
        F.col("_prev").isNull() | (F.col("updated_at") > F.col("_prev")))
    nxt = Window.partitionBy("customer_id").orderBy("extract_date", "updated_at")
    return opening.select(*HISTORY_COLUMNS, F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(nxt).alias("valid_to"))


def attributes_as_of(history: DataFrame, at: str) -> DataFrame:
    """Customer attributes from the version valid at moment ``at``."""
    t = F.to_timestamp_ntz(F.lit(at))
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.filter(live).select("customer_id", "company_size", "country", "email", "valid_from")
