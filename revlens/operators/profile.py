"""What a table holds, column by column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Rows are gathered up to this size before their equal values are counted.
BLOCK_BYTES = 32 << 20


def value_counts(df: DataFrame) -> DataFrame:
    """How many rows hold each value: (place of the column, value as text, n).

    Equal values are counted before the shuffle, so a frequent value does not
    load one task.  Distinct values grow with the table, so they are dealt to
    at least as many tasks as read it.  Finding that number runs the shuffles
    that ``df`` holds; a table as it is read holds none.
    """
    def count_block(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, column in enumerate(pa.Table.from_batches(block).columns):
            counts = column.value_counts()
            yield pa.record_batch([pa.array([place] * len(counts), pa.int32()), counts.field(0), counts.field(1)], names=["place", "value", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from count_block(block)
                block, size = [], 0
        if block:
            yield from count_block(block)

    text = df.select(*[F.col(f"`{c}`").cast("string") for c in df.columns])
    counts = text.mapInArrow(run, "place int, value string, n long")
    readers = df.rdd.getNumPartitions()
    if readers > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        counts = counts.repartition(readers, "place", "value")
    return counts.groupBy("place", "value").agg(F.sum("n").alias("n"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, filled rows, distinct values and characters of every column.

    The table is read once; the counts of its values are then summed per
    column.  ``characters`` is NULL for columns that are not text.
    """
    fields = df.schema.fields
    counts = value_counts(df)
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, StringType)) for i, f in enumerate(fields)], "place int, column_name string, is_text boolean")
    n = F.coalesce("n", F.lit(0))
    return F.broadcast(columns).join(counts, "place", "right").unionByName(  # one row per column
        columns.select("place", "column_name", "is_text", F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
    ).groupBy("column_name", "is_text").agg(
        F.sum(n).alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), n)), F.lit(0)).alias("filled_rows"),
        F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.length("value") * n), F.lit(0)).alias("total")
    ).select(F.lit(table).alias("table_name"), "column_name", "row_count", "filled_rows", "distinct_values",
             F.when(F.col("is_text"), F.col("total")).alias("characters"))
