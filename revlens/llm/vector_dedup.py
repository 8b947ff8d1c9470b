"""Near copies among embeddings, found between neighbours in sorted passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from revlens.llm.tables import components, saved
from revlens.llm.vectors import matrix, usable_vectors

#: Signs of random projections that make up a vector's place in the order of a pass.
SIGNS = 48
#: Vectors that share a run of the order on average, at most, and the neighbours before it that each vector is compared with.
RUN, WINDOW = 256, 512
#: How likely a similar pair may share no run in any pass.
MISSED = 1e-6
_ROWS = 512
#: Vectors of one group that a task compares at a time.
BLOCK = 4096


def _passes_needed(bits: int, least: float) -> int:
    """Passes after which vectors of cosine ``least`` have shared a run of ``bits`` equal signs, but for ``MISSED``."""
    together = (1 - np.arccos(np.clip(least, -1, 1)) / np.pi) ** bits
    return 1 if together == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))


def _unit(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    vectors = matrix(column, length)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _in_passes(rows: DataFrame, length: int, least: float) -> DataFrame:
    """One row per vector and pass: its place in the order (``signs``) and its ``run``, the first of these signs.

    Labels with more vectors use more signs for a run, and more passes.
    """
    bits = F.least(F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / RUN))), F.lit(SIGNS)).cast("int")
    sizes = saved(rows.groupBy("label").agg(bits.alias("bits")), "labels")
    most = sizes.agg(F.max("bits")).first()[0] or 0
    needed = np.array([_passes_needed(b, least) for b in range(most + 1)])
    directions = rows.sparkSession.sparkContext.broadcast(np.random.default_rng(0).normal(size=(needed.max(), length, SIGNS)))
    values = 1 << np.arange(SIGNS, dtype=np.int64)[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, passes = matrix(batch["vector"], length), needed[batch["bits"].to_numpy()]
            signs = np.stack([(vectors @ random > 0) @ values for random in directions.value], axis=1)
            own = signs[np.arange(len(needed) and needed.max()) < passes[:, None]]
            offsets = pa.array(np.concatenate([[0], np.cumsum(passes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(own, pa.int64()))],
                                             [*batch.schema.names, "places"])

    rows = rows.join(sizes, "label").select("id", "label", "vector", "bits")
    types = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = saved(rows.mapInArrow(run, f"{types}, places array<long>"), "places")
    return (placed.select("id", "label", "vector", "bits", F.posexplode("places").alias("pass", "signs"))
            .withColumn("run", F.expr(f"shiftright(signs, {SIGNS} - bits)")).drop("bits"))


def _sorted_links(rows: DataFrame, length: int, least: float) -> DataFrame:
    """Links (a, b) that connect all similar vectors which share a run in any pass.

    Each pass sorts the vectors by label and signs and compares every vector
    with the ``WINDOW`` ones before it.  A run never spans two partitions, so
    no partition needs the end of another.  Runs longer than the window are
    compared in pairs of blocks instead.
    """
    placed = _in_passes(rows, length, least)
    order = ["pass", "label", "run"]
    long_runs = saved(_parts(placed, *order, above=WINDOW), "runs")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, unit = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, length))
        for batch in batches:
            before = min(len(ids), WINDOW)
            ids, labels, unit = (np.concatenate([old[len(old) - before:], new]) for old, new in (
                (ids, batch["id"].to_numpy()), (labels, batch["label"].to_numpy()), (unit, _unit(batch["vector"], length))))
            root = np.arange(len(ids))
            for start in range(before, len(ids), _ROWS):
                first = max(0, start - WINDOW)
                x, y = np.nonzero(unit[start:start + _ROWS] @ unit[first:start + _ROWS].T >= least)
                x, y = x + start, y + first
                root = _joined(root, x, y, labels[x] == labels[y])
            yield pa.RecordBatch.from_pydict(_links(ids, root))

    def blocks(table: pa.Table) -> pa.Table:
        ids, part, unit = table["id"].to_numpy(), table["part"].to_numpy(), _unit(table["vector"], length)
        a, b = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
        root = np.arange(len(ids))
        for start in range(0, len(a), _ROWS):
            x, y = np.nonzero(unit[a[start:start + _ROWS]] @ unit[b].T >= least)
            root = _joined(root, a[start + x], b[y])
        return pa.table(_links(ids, root))

    near = (placed.join(long_runs, order, "left_anti").repartitionByRange(*order).sortWithinPartitions("pass", "label", "signs")
            .select("id", "label", "vector").mapInArrow(neighbours, "a long, b long"))
    far = _block_pairs(placed.drop("signs").join(long_runs, order), *order).applyInArrow(blocks, "a long, b long")
    return near.unionByName(far).distinct()


def _parts(members: DataFrame, *group: str, above: int = 0) -> DataFrame:
    """Into how many parts to cut each group of more than ``above`` members."""
    return members.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > above).select(*group, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))


def _block_pairs(members: DataFrame, *group: str) -> GroupedData:
    """Cut groups into their ``parts``, and bring every two parts of a group together."""
    placed = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return placed.groupBy(*group, F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray, valid: np.ndarray | bool = True) -> np.ndarray:
    """The roots after rows ``a`` and ``b`` are linked too."""
    valid = valid & (a != b)
    if not valid.any():
        return root
    return _roots(len(root), np.stack([np.concatenate([a[valid], np.arange(len(root))]), np.concatenate([b[valid], root])]))


def _links(ids: np.ndarray, root: np.ndarray) -> dict[str, np.ndarray]:
    linked = np.flatnonzero(root != np.arange(len(root)))
    return {"a": ids[linked], "b": ids[root[linked]]}


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest row each of ``n`` rows is connected to by ``pairs``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[pairs[0]], root[pairs[1]])
        new = root.copy()
        np.minimum.at(new, root[pairs[0]], low)
        np.minimum.at(new, root[pairs[1]], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_counts(members: DataFrame, length: int, least: float) -> DataFrame:
    """How many other vectors of its group each vector is similar to, copies counted."""
    def run(table: pa.Table) -> pa.Table:
        unit = _unit(table["vector"], length)
        part, ids, copies = (table[name].to_numpy() for name in ("part", "id", "copies"))
        a, b = part == part.min(), part == part.max()
        close = unit[a] @ unit[b].T >= least
        if part.min() == part.max():
            return pa.table({"id": ids, "n": close @ copies - 1})
        return pa.table({"id": np.concatenate([ids[a], ids[b]]), "n": np.concatenate([close @ copies[b], copies[a] @ close])})

    large = _parts(members, "root", above=BLOCK)
    members = members.join(large, "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return _block_pairs(members, "root").applyInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                least: float = 0.98) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``least``.

    Equal vectors of a label are compared as one.  Every pass sorts the
    different vectors of a label by the signs of random projections and
    compares neighbours.  Links found in any pass are followed to groups; the
    links within each group are then counted exactly.

    Returns the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (the
    row is its group's smallest id), one row per input row.  Vectors without a
    label, and those that are null, zero, of an unusual length or hold null or
    non-finite numbers, link with nothing.  Ids are expected to be unique;
    rows that repeat an id share one result.  Other columns are ignored.
    """
    labelled = vectors.select(id_col, vector_col, F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label")).where("label IS NOT NULL")
    rows, length = usable_vectors(labelled, id_col, vector_col, "label")
    rows = saved(rows.dropDuplicates(["id"]), "vectors")
    different = saved(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    groups = saved(components(saved(_sorted_links(different, length, least), "links")), "groups")
    linked = different.join(groups, F.col("id") == F.col("node"))
    counts = _link_counts(linked.select("id", "root", "vector", "copies"), length, least)
    repeated = different.where("copies > 1")
    alone = repeated.join(groups, F.col("id") == F.col("node"), "left_anti").select("id", F.col("id").alias("root"), (F.col("copies") - 1).alias("n_links"))
    firsts = saved(counts.join(groups, F.col("id") == F.col("node")).select("id", "root", "n_links").unionByName(alone), "groups")
    others = (rows.join(repeated.select("label", "vector", F.col("id").alias("first")), ["label", "vector"]).where("id <> first")
              .select(F.col("id").alias("node"), "first"))
    found = firsts.withColumnRenamed("id", "node").unionByName(
        others.join(firsts, F.col("first") == F.col("id")).select("node", "root", "n_links"))
    component = F.coalesce("root", id_col)
    return (vectors.select(F.col(id_col).cast("long").alias(id_col)).join(found, F.col(id_col) == F.col("node"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col(id_col), F.lit(True)).alias("kept")))
