"""Removal of lines that many documents share, decided on line hashes alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import SPACE, saved, shuffle_partitions

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _line_keys(docs: DataFrame) -> DataFrame:
    """One thin row per line that has a key: document, position and 128 bits of hash."""
    lines = docs.select("id", "text_hash", F.size(_lines("text")).alias("n_lines"), F.posexplode(_lines("text")))
    key = F.translate(F.btrim("col", F.lit(SPACE)), _UPPER, _LOWER)
    return (lines.withColumn("key", key).where("key <> ''")
            .select("id", "text_hash", "n_lines", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))


def _dropped(keys: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """The line positions to drop.

    Hashes are range-partitioned and sorted by document and position, so that
    one pass over a hash's run sees its first occurrence and counts its
    documents.  A hash that alone fills a quarter of a partition is decided
    from grouped counts instead; there are at most four such hashes per
    partition, so their list is small at any input size.
    """
    parts = shuffle_partitions(keys.sparkSession)
    large = keys.count() / (4 * parts)
    hot = keys.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_hash", "pos")).alias("first"))
    hot = F.broadcast(saved(hot.where(F.col("n") > max(large, min_docs)), "hot-lines").drop("n"))
    in_hot = keys.join(hot, ["h1", "h2"])
    spread = (in_hot.select("h1", "h2", "id", "text_hash").distinct().groupBy("h1", "h2").count()
              .where(F.col("count") >= min_docs).select("h1", "h2"))
    hot_drops = (in_hot.join(F.broadcast(spread), ["h1", "h2"])
                 .withColumn("is_first", F.col("first").eqNullSafe(F.struct("id", "text_hash", "pos"))))

    run = Window.partitionBy("h1", "h2")
    in_order = run.orderBy("id", "text_hash", "pos")
    document = F.struct("id", "text_hash")
    ranged = keys.join(hot, ["h1", "h2"], "left_anti").repartitionByRange(parts, "h1", "h2")
    drops = (ranged.withColumn("place", F.row_number().over(in_order))
             .withColumn("is_new", F.when(F.lag(document).over(in_order).eqNullSafe(document), 0).otherwise(1))
             .withColumn("n_docs", F.sum("is_new").over(run))
             .where(F.col("n_docs") >= min_docs).withColumn("is_first", F.col("place") == 1))
    columns = ["id", "text_hash", "n_lines", "pos", "is_first"]
    both = hot_drops.select(columns).unionByName(drops.select(columns))
    return both.where("NOT is_first") if keep_first else both


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Which lines of each document stay, as run-length compressed bitmaps.

    ``docs`` has ``id``, ``text`` and ``text_hash``.  Returns a row for each
    document that loses a line: ``id``, ``text_hash`` and ``keep``, an array
    of (first, length) runs of the lines that stay.
    """
    keys = saved(_line_keys(docs), "line-keys")
    drops = (_dropped(keys, min_docs, keep_first).groupBy("id", "text_hash")
             .agg(F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("pos")).alias("gone")))
    return drops.select("id", "text_hash", F.expr("""
        filter(transform(sequence(0, size(gone)), i -> struct(
                   if(i = 0, 0, gone[i - 1] + 1) AS first,
                   if(i = size(gone), n_lines, gone[i]) - if(i = 0, 0, gone[i - 1] + 1) AS length)),
               r -> r.length > 0)""").alias("keep"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, keep_first: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without surrounding white space and with A-Z in
    lower case; lines without a key always stay.  ``keep_first`` leaves the
    first occurrence of each such line in place, by document and position.

    Returns the id column, ``text`` (the lines that stay, joined by line
    feeds), ``n_lines`` (before dropping) and ``n_dropped``, one row per input
    row.  A null or empty text is one empty line.  Rows that repeat exactly
    count as one document and lose the same lines; rows that share only an id
    are different documents; a null id is an id.  Other columns are ignored,
    or returned in a struct ``carried`` if ``carry`` names them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *([F.struct(*carry).alias("carried")] if carry else []))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    maps = keep_bitmaps(rows.select("id", "text", "text_hash"), min_docs, keep_first).select(
        F.col("id").alias("map_id"), F.col("text_hash").alias("map_hash"), "keep")
    joined = rows.join(maps, F.col("id").eqNullSafe(F.col("map_id")) & (F.col("text_hash") == F.col("map_hash")), "left")
    kept = F.expr("CASE WHEN keep IS NULL THEN lines ELSE flatten(transform(keep, r -> slice(lines, r.first + 1, r.length))) END")
    return (joined.withColumn("lines", _lines("text")).withColumn("kept", kept)
            .select(F.col("id").alias(id_col), F.array_join("kept", "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), *(["carried"] if carry else [])))
