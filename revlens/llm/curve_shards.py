"""Sharding along a Hilbert curve over several metadata columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import running_totals, saved, value_ranks

#: Bits of each quantised dimension.
BITS = 10


def hilbert_index(axes: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below ``2 ** bits``.

    ``axes`` has one row per dimension.  The curve enters each cell through
    the corner its parent cell prescribes: from the highest bit down, a set
    bit flips the lower bits of the first axis, a clear one swaps them with
    the axis at hand.
    """
    x = axes.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            is_set = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(is_set, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            index = index << 1 | (x[axis] >> bit & 1)
    return index


def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack([a.to_numpy(), b.to_numpy(), c.to_numpy()])))


def _quantised(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column by its rank among the distinct values, scaled to the curve's cells."""
    ranks = saved(value_ranks(df, column), "ranks")
    n = max(ranks.count(), 1)
    ranks = ranks.select(F.col(column).alias("_value"), F.floor(F.col("rank") * (1 << BITS) / n).cast("int").alias("_cell"))
    return df.join(ranks, F.col(column).eqNullSafe(F.col("_value"))).drop("_value", column).withColumnRenamed("_cell", column)


def curve_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Give every document a shard so that files cover small ranges of source, language and size.

    Source and language are quantised by rank and size by its logarithm; rows
    are sorted by their place on the curve and cut into ``shards`` runs whose
    row counts differ by one at most.  Equal texts with equal metadata lie
    side by side.

    Returns the id column, ``size`` (UTF-8 bytes of the text, none for null,
    plus 8), ``text_crc32`` (0 for null), ``curve``, ``shard`` from 0 and
    ``slot``, the row's place in its shard from 0; one row per input row.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"),
                             (F.octet_length(text) + 8).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "metadata")
    total = rows.count()
    rows = _quantised(_quantised(rows, "source"), "lang")
    size_cell = F.least(F.floor(F.log2("size") * (1 << BITS) / 40), F.lit((1 << BITS) - 1)).cast("int")
    rows = rows.withColumn("curve", F.pandas_udf(_curve, "long")("source", "lang", size_cell)).withColumn("one", F.lit(1))
    placed = running_totals(rows, ["curve", "text_hash", "id"], "one", "place")
    # integer arithmetic: the first row of shard s is ceil(s * total / shards)
    shard = F.expr(f"CAST(place * {shards} DIV {max(total, 1)} AS INT)")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) DIV {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", (F.col("place") - first).cast("long"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder per shard, each file sorted by slot for min/max pruning."""
    rows = docs.join(placed.select(id_col, "shard", "slot"), id_col)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(path))
