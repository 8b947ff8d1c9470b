"""The vector operators against all pairs, on small made-up vectors with odd cases."""

import numpy as np
import pytest

from revlens.llm import vector_dedup, vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part string"


def _vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    rows = [(c + rng.normal(size=32) * 0.03 * rng.integers(0, 4)).astype("f4").tolist() for c in centres for _ in range(5)]
    rows += [rows[0], rows[0], None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5]
    return [(i, v, None if i % 41 == 40 else i % 2, "x", "y") for i, v in enumerate(rows)]


def _usable():
    rows = [r for r in _vectors() if r[1] and len(r[1]) == 32 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), [r[2] for r in rows]


def test_nearest_vectors_are_those_of_all_pairs(spark):
    ids, vectors, _ = _usable()
    got = {}
    for r in vector_search.nearest(spark.createDataFrame(_vectors(), SCHEMA), query_every=10, k=8).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == {int(i) for i in ids if i % 10 == 0}
    found = 0
    for query, ranked in got.items():
        scores = vectors @ vectors[ids == query][0]
        others = ids != query
        best = np.lexsort((ids[others], -scores[others]))[:8]
        found += len({v for v, _ in ranked.values()} & set(ids[others][best].tolist()))
        assert sorted(ranked) == list(range(1, 9))
        assert all(score == pytest.approx(scores[ids == v][0]) for v, score in ranked.values())
    assert found >= 0.9 * 8 * len(got)


def test_few_vectors_are_all_returned(spark):
    rows = [(i, [1.0, float(i)], 0, "x", "y") for i in range(4)]
    got = vector_search.nearest(spark.createDataFrame(rows, SCHEMA), query_every=3, k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(0, 1), (0, 2), (0, 3), (3, 0), (3, 1), (3, 2)]


@pytest.mark.parametrize(("run", "window", "block"), [(256, 512, 4096), (256, 4, 3), (4, 8, 4096), (4, 2, 3)])
def test_near_copies_equal_those_of_all_pairs(spark, monkeypatch, run, window, block):
    for name, value in (("RUN", run), ("WINDOW", window), ("BLOCK", block)):
        monkeypatch.setattr(vector_dedup, name, value)
    ids, vectors, labels = _usable()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    same = np.array([[a == b and a is not None for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(ids), dtype=bool)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root[None, :], ids.max()).min(axis=1))
    expected = {r[0]: (0, r[0]) for r in _vectors()} | {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
    got = vector_dedup.near_copies(spark.createDataFrame(_vectors(), SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and linked.any()


def test_twins_in_a_large_family_are_linked(spark):
    rng = np.random.default_rng(4)

    def beside(vectors, cosine):
        noise = rng.normal(size=vectors.shape)
        noise -= (noise * vectors).sum(axis=1)[:, None] * vectors
        return cosine * vectors + (1 - cosine ** 2) ** 0.5 * noise / np.linalg.norm(noise, axis=1)[:, None]

    family = beside(np.repeat(np.eye(64)[:1], 5000, axis=0), 0.96 ** 0.5)
    vectors = np.concatenate([family, beside(family[:500], 0.981)]).astype("f4")
    unit = vectors / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = [(i, v, 0, "x", "y") for i, v in enumerate(vectors.tolist())]
    got = {r.vec_id: r.n_links for r in vector_dedup.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(rows))] == expected.tolist() and expected[5000:].all()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(none).count() == 0 and vector_dedup.near_copies(none).count() == 0


def test_equal_vectors_link_with_each_other_and_with_near_ones(spark):
    same, near, far = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 0.0, 1.0]
    rows = [(i, v, 0, "x", "y") for i, v in enumerate([far] * 3 + [same] * 200 + [near])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (2, 0, i == 0) if i < 3 else (200, 3, i == 3) for i in range(204)}


def test_whitened_vectors_equal_those_of_one_matrix(spark):
    rows = [r for r in _vectors() if r[1] and len(r[1]) == 32 and all(x is not None and np.isfinite(x) for x in r[1])]
    grid = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    n, sums = len(rows), grid.sum(axis=0)
    centred = grid - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :10] / np.sqrt(variances[::-1][:10])
    deviations = ((n * grid - sums) ** 2).sum(axis=1)
    got = whitening.whiten(spark.createDataFrame(_vectors(), SCHEMA).repartition(20), components=10).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == np.repeat([r[0] for r in rows], 10).tolist() and set(got.n) == {n}
    found = got.whitened.to_numpy().reshape(-1, 10)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert got.deviation.tolist() == np.repeat(deviations, 10).tolist()
    assert np.allclose(got.explained[:10], variances[::-1][:10] / variances.sum()) and got.identity_error.max() < 1e-9


def test_adding_rows_one_by_one_keeps_the_decomposition():
    rng = np.random.default_rng(4)
    values, vectors, total = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for k in range(200):  # whole numbers, unit rows and repeats give equal and untouched directions
        row = np.eye(12)[k % 5] if k % 2 else rng.integers(-1, 2, 12) * (np.arange(12) < k / 8)
        total += np.outer(row, row)
        values, vectors = whitening.add_rank_one(values, vectors, row.astype(float))
        assert np.allclose(vectors * values @ vectors.T, total, atol=1e-9 * max(1, k)) and np.allclose(vectors.T @ vectors, np.eye(12))


def test_vectors_without_variance_and_huge_deviations(spark):
    same = spark.createDataFrame([(i, [1.0, float(i % 2)], 0, "x", "y") for i in range(6)], SCHEMA)
    assert {(r.component, r.whitened is None) for r in whitening.whiten(same).collect()} == {(1, False), (2, True)}
    far = spark.createDataFrame([(i, [float(i) * 2**30, 0.0], 0, "x", "y") for i in range(3)], SCHEMA)
    assert {r.deviation for r in whitening.whiten(far).where("component = 1").collect()} == {None, 0}
    assert whitening.whiten(same.limit(0)).count() == 0
