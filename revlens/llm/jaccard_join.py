"""Groups of documents whose word shingles overlap, by a prefix-tree join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.shingles import shingle_sets, signatures
from revlens.llm.tables import components, saved

#: Sets of similarity 0.75 miss each other in all bands with probability (1 - 0.75 ** 4) ** 48, about 1e-8.
BANDS, ROWS = 48, 4
#: Shingles that one task joins at a time; larger groups are joined in pairs of parts.
GROUP_SHINGLES = 4_000_000
_TEXTS = 256


class PrefixTree:
    """A tree of ordered sets that share their beginnings.

    A node holds a run of elements that all sets below it have in common, the
    size of the smallest full set and the most elements of a set below it.
    """

    __slots__ = ("run", "below", "smallest", "deepest", "size", "name")

    def __init__(self, run: np.ndarray, smallest: int, deepest: int, size: int | None = None, name: int = -1):
        self.run, self.smallest, self.deepest, self.size, self.name = run, smallest, deepest, size, name
        self.below: dict[int, PrefixTree] = {}

    def add(self, elements: np.ndarray, size: int, name: int) -> None:
        node = self
        while True:
            node.smallest, node.deepest = min(node.smallest, size), max(node.deepest, len(elements))
            if not len(elements):
                if node.size is None or size < node.size:  # of sets that end here, the smallest is the easiest to match
                    node.size, node.name = size, name
                return
            child = node.below.get(int(elements[0]))
            if child is None:
                node.below[int(elements[0])] = PrefixTree(elements, size, 0, size, name)
                return
            n = min(len(elements), len(child.run))
            differs = np.flatnonzero(child.run[:n] != elements[:n])
            shared = int(differs[0]) if len(differs) else n
            if shared < len(child.run):  # cut the child in two
                upper = PrefixTree(child.run[:shared], child.smallest, child.deepest + len(child.run) - shared)
                child.run = child.run[shared:]
                upper.below[int(child.run[0])] = child
                node.below[int(elements[0])] = child = upper
            node, elements = child, elements[shared:]

    def similar(self, member: np.ndarray, upto: np.ndarray, size: int, percent: int) -> int | None:
        """The name of a set with at least ``percent`` similarity, or None.

        ``member`` tells which elements the probe has and ``upto`` how many of
        them come before each element.  The overlap of a shared beginning is
        counted once; a branch is left when even an overlap in all that
        remains would be too small.
        """
        has = int(upto[-1])
        open_nodes = [(self, 0)]
        while open_nodes:
            node, overlap = open_nodes.pop()
            if node.size is not None and (100 + percent) * overlap >= percent * (size + node.size):
                return node.name
            for child in node.below.values():
                now = overlap + int(np.count_nonzero(member[child.run]))
                most = now + min(child.deepest, has - int(upto[child.run[-1] + 1]))
                if (100 + percent) * most >= percent * (size + child.smallest):
                    open_nodes.append((child, now))
        return None


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of one set of its group: groups are linked through similar pairs."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets) if len(sets) else [], return_inverse=True, return_counts=True)
    kept = np.ones(len(element), bool)
    while True:  # an element of one set alone links nothing; a set without enough other elements neither
        kept &= count[element] > 1
        shared = np.bincount(owner[kept], minlength=len(sets))
        able = 100 * shared >= percent * sizes
        if able[owner[kept]].all():
            break
        kept &= able[owner]
        count = np.bincount(element[kept], minlength=len(count))
    order = np.empty(len(count), np.int64)
    order[np.argsort(count, kind="stable")] = np.arange(len(count))  # rare elements first
    element = order[element]
    group = np.arange(len(sets))
    trees: dict[int, list[tuple[PrefixTree, list[int]]]] = {}
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    member = np.zeros(len(count) + 1, bool)
    for i in np.flatnonzero(able & (sizes > 0)):
        mine = slice(bounds[i], bounds[i + 1])
        elements = np.sort(element[mine][kept[mine]])
        member[elements] = True
        upto = np.concatenate([[0], np.cumsum(member)])
        hits = [key for key, forest in trees.items()
                if any(tree.similar(member, upto, sizes[i], percent) is not None for tree, _ in forest)]
        member[elements] = False
        if not hits:
            trees[i] = [(PrefixTree(elements[:0], sizes[i], 0), [])]
            hits = [i]
        home = trees[hits[0]]
        for other in hits[1:]:
            home += trees.pop(other)
        home[0][0].add(elements, sizes[i], i)
        home[0][1].append(i)
    for key, forest in trees.items():
        for _, names in forest:
            group[names] = key
    return group


def _described(docs: DataFrame, width: int) -> DataFrame:
    """Per row: id, number of shingles, a fingerprint of the set and its signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                sets = shingle_sets(part.column(1), width)
                prints = [(int(np.bitwise_xor.reduce(s).view(np.int64)), int(s.sum(dtype=np.uint64).view(np.int64))) if len(s) else (None, None) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                     pa.array([p[1] for p in prints], pa.int64()),
                     pa.array([signatures(s, BANDS, ROWS) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "print1", "print2", "keys"])

    return docs.mapInArrow(run, "id long, n_shingles long, print1 long, print2 long, keys array<long>")


def _tree_join(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) within each (cell, part_a, part_b) of ``members``, enough to connect its groups."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = shingle_sets(table.column("text").combine_chunks(), width)
        group = linked_groups([sets[i] for i in order], percent)
        ids = ids[order]
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return members.groupBy("cell", "part_a", "part_b").applyInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` % of their word shingles.

    Equal sets are joined once.  Signatures bring every set together with
    those it may resemble; each such cell is joined exactly in a prefix tree,
    large cells part by part.  Links are then followed through all documents.

    Returns the id column, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links, one row per input row.  Texts without words are
    linked with nothing.  Rows that share an id count as one document; a row
    without an id keeps a null component.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(_described(rows, width), "shingles")
    sets = (described.where("print1 IS NOT NULL AND id IS NOT NULL").groupBy("print1", "print2", "n_shingles")
            .agg(F.min("id").alias("first_id"), F.first("keys").alias("keys")))
    sets = saved(sets, "shingle-sets")

    met = sets.select("first_id", F.explode("keys").alias("key"))
    heads = met.groupBy("key").agg(F.min("first_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    cells = components(met.join(heads, "key").where("first_id <> head").select(F.col("first_id").alias("a"), F.col("head").alias("b")))

    in_cell = cells.join(sets.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    parts = in_cell.groupBy("root").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    placed = (in_cell.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.col("root").alias("cell"), F.col("node").alias("id"), F.least("part", "other").alias("part_a"),
                      F.greatest("part", "other").alias("part_b")))
    links = saved(_tree_join(rows.join(placed, "id"), percent, width), "links")

    same = described.join(sets.drop("keys"), ["print1", "print2", "n_shingles"]).select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    grouped = components(links.unionByName(same.where("a <> b")))
    return (described.join(grouped, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id")))
