"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import saved
from revlens.llm.vectors import matrix, usable_vectors

#: Vectors from which rotation and radius are learned.
TRAINING_VECTORS = 4000
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 16_384
#: Bits of a code's substrings; each substring has an index of its own.
SUBSTRING_BITS = 16
_ONES = np.array([bin(i).count("1") for i in range(1 << SUBSTRING_BITS)], np.uint8)


@dataclass
class BinaryCodes:
    """A learned rotation whose signs are a vector's code, and the search radius."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One 16-bit substring per column."""
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u2")


def learn_codes(sample: np.ndarray, k: int, recall: float, rounds: int = 30) -> BinaryCodes:
    """Rotate the sample so that its signs lose little, and find the radius that covers near neighbours.

    Codes have at least 64 bits, rounded up to whole substrings.  The radius is the ``recall`` quantile
    of the code distances between sample vectors and their nearest ones, ``k`` of them or the share of
    ``k`` that a sample of this size would show.
    """
    mean = sample.mean(axis=0)
    width = max(64, -(-sample.shape[1] // SUBSTRING_BITS) * SUBSTRING_BITS)
    rng = np.random.default_rng(0)
    start = np.linalg.qr(rng.normal(size=(width, width)))[0][:sample.shape[1]]
    centred = sample - mean
    rotation = start
    for _ in range(rounds):  # alternate between the nearest signs and the rotation nearest to them
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation), full_matrices=False)
        rotation = left @ right
    codes = BinaryCodes(mean, rotation, 0)
    code = codes.encode(sample)
    near = min(k, len(sample) - 1)
    if near < 1:
        return codes
    asked = slice(0, 500)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(scores)), np.arange(len(scores))] = -np.inf
    top = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    apart = _ONES[code[asked, None] ^ code[top]].sum(axis=2)
    codes.radius = int(np.ceil(np.quantile(apart, recall)))
    return codes


def _neighbours(codes: BinaryCodes, k: int, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's ``k`` nearest vectors of one block among those within the radius."""
    code, asked = codes.encode(vectors), codes.encode(queries)
    index = []  # per substring: its values, and the rows that have each
    for part in code.T:
        order = np.argsort(part, kind="stable")
        values, first = np.unique(part[order], return_index=True)
        index.append((values, np.append(first, len(part)), order))
    reach = codes.radius // len(index)  # codes within the radius are this near in one substring at least
    for row, query in enumerate(queries):
        probed = np.zeros(len(ids), bool)
        for (values, first, order), own in zip(index, asked[row]):
            near = _ONES[values ^ own] <= reach
            probed[order[np.repeat(near, np.diff(first))]] = True
        found = np.flatnonzero(probed)
        found = found[_ONES[code[found] ^ asked[row]].sum(axis=1) <= codes.radius]
        if np.count_nonzero(ids[found] != query_ids[row]) < k:  # too few so near: look at the whole block
            found = np.arange(len(ids))
        found = found[ids[found] != query_ids[row]]
        scores = vectors[found] @ query
        best = np.lexsort((ids[found], -scores))[:k] if len(found) <= 4 * k else _top(scores, ids[found], k)
        yield np.full(len(best), query_ids[row]), ids[found[best]], scores[best]


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    best = np.flatnonzero(scores >= limit)
    return best[np.lexsort((ids[best], -scores[best]))[:k]]


def nearest(vectors: DataFrame, query_every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = 0.97) -> DataFrame:
    """Find the ``k`` nearest vectors, by inner product, of every vector whose id is divisible by ``query_every``.

    Codes are learned from ``TRAINING_VECTORS`` vectors; all vectors are
    indexed.  Blocks of vectors meet blocks of queries.  In each, a code is
    split into substrings with an index each: codes within the radius agree
    with the query's in one substring up to the radius' share, so probing
    those finds them all.  The vectors found are ranked by exact products.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``; ties
    go to the smaller id.  Vectors that are null, zero, of an unusual length
    or hold null or non-finite numbers take no part.  Rows that repeat an id
    count each.  Other columns are ignored.
    """
    rows, length = usable_vectors(vectors, id_col, vector_col)
    rows = saved(rows, "vectors")
    total = rows.count()
    schema = f"query_id long, `{id_col}` long, score double"
    if total:
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).toArrow()
        codes = learn_codes(matrix(sample["vector"], length), k, recall)
    else:
        codes = None

    def run(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            found = list(_neighbours(codes, k, block["id"].to_numpy(), matrix(block["vector"], length), asked["id"].to_numpy(), matrix(asked["vector"], length)))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3)]
        return pa.table([pa.array(columns[0].astype("i8")), pa.array(columns[1].astype("i8")), pa.array(columns[2])], ["query_id", id_col, "score"])

    queries = rows.where(F.col("id") % query_every == 0)
    n_blocks, n_asked = -(-total // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    place = F.xxhash64("id")
    left = rows.select("id", "vector", F.pmod(place, F.lit(n_blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))).alias("asked"))
    right = queries.select("id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"), F.pmod(place, F.lit(n_asked)).cast("int").alias("asked"))
    found = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInArrow(run, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
