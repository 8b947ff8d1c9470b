"""Mixing of sources to target weights by word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import running_totals, saved, value_ranks

_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Target words of each source: ``source``, ``rank``, ``source_size``, ``target``.

    The budget is ``share`` of all words, split by weight.  No source gets
    more than ``max_epochs`` times its own words; what it cannot take is split
    again among the others.  Only the split's level, one number, passes
    through the driver.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("rank") % len(weights) + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranks = value_ranks(totals, "source").withColumnRenamed("source", "ranked")
    sources = saved(totals.join(ranks, F.col("source").eqNullSafe(F.col("ranked"))).drop("ranked")
                    .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_epochs)), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        taken, left = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                  F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (budget - taken) / left if left else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 0) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    Sources take ``weights`` in turn by code point of their name, null last.
    A source's documents are put in a random order fixed by ``seed``, id and
    text.  All of them are taken as many times as fit whole in the target; one
    more pass in that order is cut where the target is reached.

    Returns the id column, ``size`` (words of the text; 0 for null or empty),
    ``source_size``, ``target`` and ``taken`` (words, repeats counted), one row
    per input row.  Other columns are ignored.
    """
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"),
                              F.xxhash64(F.lit(seed), id_col, text_col).alias("key")), "sizes")
    targets = source_targets(sizes, weights, share, max_epochs)
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)  # one row per source
    targets = (targets.withColumn("start", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
               .withColumnRenamed("source", "of"))
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    placed = running_totals(rows, ["rank", "key", "id"], "size", "place")
    last = F.least("size", F.greatest(F.lit(0), F.col("rest") - (F.col("place") - F.col("start"))))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))
