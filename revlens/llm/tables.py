"""Helpers shared by the text operators: saved intermediate tables, running totals and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import new_run_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its running tasks and not the steps before them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one in the order of ``order``.

    Rows are range-partitioned and sorted once and saved with their partition
    number.  Each partition sums its own rows; the partitions' sums, one row
    each, give every partition its starting value.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    ranged = saved(ranged, "ranged")
    starts = (ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    before = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn(total, F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0)))
            .drop("_part", "_row", "_start"))


def value_ranks(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct value of ``column`` with its rank from 0 by code point, null last."""
    return (df.select(column).distinct()
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col(column).asc_nulls_last())) - 1))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b).

    Returns one row per node that has an edge to another node: ``node`` and
    ``root``, the smallest node it can reach.  Each round hangs every node's
    neighbours under its smallest neighbour, so the rounds grow with the
    logarithm of the longest chain.  No node's neighbours are gathered: a
    round is a grouped minimum and a join.
    """
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "edges")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(down.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = now
