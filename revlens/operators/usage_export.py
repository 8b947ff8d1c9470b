"""Rollups of the parsed usage export: overview, tenure histogram, geography,
slices and filter lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import lower_trim, upper_trim

# The 50 US state codes plus DC.
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
)


def usage_overview(usage: DataFrame, by: str = "hub") -> DataFrame:
    """Per hub: rows, mean MRR and mean tenure."""
    return usage.groupBy(lower_trim(by).alias(by)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("monthly_recurring_revenue").alias("avg_mrr"),
        F.avg("months_active").alias("avg_months_active"))


def tenure_histogram(usage: DataFrame, bins: int = 20, column: str = "months_active") -> DataFrame:
    """Equal-width histogram of tenure: every bin present, the maximum in the last bin."""
    v = F.col(column)
    vals = usage.select(v.alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("v") - F.col("lo")) / width).cast("int")))
    counts = vals.crossJoin(F.broadcast(bounds)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spark = usage.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def customers_by_country(usage: DataFrame) -> DataFrame:
    """Rows with a customer id per normalised country (NULL and '' left out)."""
    c = upper_trim("country")
    return (usage.select(c.alias("country"), "customer_id")
            .filter(F.col("country").isNotNull() & (F.col("country") != ""))
            .groupBy("country").agg(F.count("customer_id").alias("customers")))


def customers_by_us_state(usage: DataFrame) -> DataFrame:
    """Rows with a customer id per valid US state code for United States rows."""
    us = usage.filter(lower_trim("country") == "united states")
    st = upper_trim("state")
    return (us.select(st.alias("state"), "customer_id")
            .filter(F.col("state").isin(*US_STATES))
            .groupBy("state").agg(F.count("customer_id").alias("customers")))


def usage_slice(usage: DataFrame, hub=None, tier=None, country=None, mrr=None, months=None) -> DataFrame:
    """Rows for one hub, tier and country (case and padding ignored) within
    inclusive MRR and tenure ranges; ``None`` means no filter."""
    cond = F.lit(True)
    for col, value in (("hub", hub), ("tier", tier), ("country", country)):
        if value is not None:
            cond = cond & (lower_trim(col) == value.strip().lower())
    if mrr is not None:
        cond = cond & F.col("monthly_recurring_revenue").between(*mrr)
    if months is not None:
        cond = cond & F.col("months_active").between(*months)
    return usage.filter(cond)


def dimension_values(columns: list[DataFrame]) -> DataFrame:
    """Distinct normalised values across several one-column frames, with how
    many of the columns contain each value."""
    tagged = None
    for i, df in enumerate(columns):
        part = df.select(lower_trim(df.columns[0]).alias("value"), F.lit(i).alias("src")).filter(
            F.col("value").isNotNull()).distinct()
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("value").agg(F.count_distinct("src").cast("int").alias("sources"))


def measure_bounds(usage: DataFrame) -> DataFrame:
    """Minimum and maximum of MRR and tenure, for range filters."""
    return usage.agg(F.min("monthly_recurring_revenue").alias("min_mrr"),
                     F.max("monthly_recurring_revenue").alias("max_mrr"),
                     F.min("months_active").alias("min_months"),
                     F.max("months_active").alias("max_months"))
