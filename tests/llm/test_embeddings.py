"""Neighbour search and whitening of embeddings against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from storelens.llm import neighbour_search, whitening
from storelens.llm.vectors import usable_vectors

# Columns named like those the operators make themselves.
SCHEMA = "vec_id bigint, embedding array<float>, label int, bucket string, slot string, `odd.name` string"


def vectors(seed: int, rows: int, width: int = 24) -> np.ndarray:
    """A third of the rows lie close together."""
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(rows, width))
    made[::3] = made[0] + 0.05 * made[::3]
    return (made / np.linalg.norm(made, axis=1, keepdims=True)).astype(np.float32)


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 1, "b", "s", "o") for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    made = vectors(1, 900)
    made[5] = made[10] = made[11]
    rows = list(enumerate(made.tolist()))
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None), (1001, []), (1002, [nan] * 24), (1003, [None] * 24), (1004, [inf] + [0.0] * 23), (1005, [0.0] * 24), (1006, [1.0] * 3)]
    return table(spark, rows + [rows[40]])


def brute_force(rows: list[tuple[int, np.ndarray]], chosen: set[int], count: int) -> dict[int, list[tuple[float, int]]]:
    out = {}
    for q, query in rows:
        if q in chosen:
            out[q] = sorted({(-float((query * v).sum()), i) for i, v in rows if i != q})[:count]
    return out


def test_nearest_vectors_are_found_and_ranked(odd):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in usable_vectors(odd).collect() if any(r.embedding)]
    assert len(rows) == 901
    got = defaultdict(list)
    for r in neighbour_search.nearest(odd, odd.where("vec_id % 9 = 5"), neighbours=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
        assert len(got[r.query_id]) == r.rank
    want = brute_force(rows, {i for i, _ in rows if i % 9 == 5}, 10)
    assert got.keys() == want.keys() and all(len(near) == 10 and near == sorted(near) for near in got.values())
    exact = {(q, i): s for q, near in brute_force(rows, set(want), 1000).items() for s, i in near}
    assert all(s == pytest.approx(exact[q, i], abs=1e-12) for q, near in got.items() for s, i in near)
    assert np.mean([i in {j for _, j in got[q]} for q, near in want.items() for _, i in near]) > 0.9
    # Equal vectors are equally near, so the smaller id comes first.
    assert [i for _, i in got[5][:2]] == [10, 11]


def test_small_and_empty_tables_find_all_there_is(spark, odd):
    few = table(spark, list(enumerate(vectors(2, 6).tolist())))
    found = neighbour_search.nearest(few, few.where("vec_id < 2")).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(q, i) for q in (0, 1) for i in range(6) if i != q]
    assert neighbour_search.nearest(few, few.limit(0)).count() == neighbour_search.nearest(odd.limit(0), odd.limit(0)).count() == 0
    assert neighbour_search.nearest(few.limit(1), few.limit(1)).count() == 0


def test_large_slots_and_deep_tables_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(neighbour_search, "BLOCK_ROWS", 8)
    many = table(spark, list(enumerate(vectors(3, 1500, 4).tolist())))
    found = {(r.query_id, r.vec_id) for r in neighbour_search.nearest(many, many.where("vec_id % 100 = 0"), neighbours=5).collect()}
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in many.collect()]
    want = {(q, i) for q, near in brute_force(rows, set(range(0, 1500, 100)), 5).items() for _, i in near}
    assert len(found) == len(want) and len(found & want) > 0.85 * len(want)


def test_rotation_keeps_lengths_and_angles():
    made = vectors(4, 20, 13).astype(float)
    turned = neighbour_search.rotate(made, np.random.default_rng(1).choice([-1.0, 1.0], (3, 16)))
    assert np.allclose(turned @ turned.T, made @ made.T)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(6)
    for low, high, rows in ((0, 1, 1), (-5, 9, 130), (-(2**40), 2**40, 77), (99_000, 101_000, 1000)):
        grid = rng.integers(low, high, (rows, 7))
        grid[:, 3] = 7
        exact = grid.astype(object)
        assert (whitening.cross_products(grid) == exact.T @ exact).all()


def test_whitened_vectors_match_plain_arithmetic(odd):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in usable_vectors(odd).collect()]
    x = np.floor(1024 * np.stack([v for _, v in rows])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = {i: c @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]) for (i, _), c in zip(rows, centred)}
    got = whitening.whitened(odd).collect()
    assert len(got) == 8 * n
    for r in got:
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id][r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    deviations = dict(zip([i for i, _ in rows], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    assert {r.vec_id: r.deviation for r in got} == deviations and {r.n for r in got} == {n}


def test_whitening_without_spread_or_rows(spark, odd):
    same = whitening.whitened(table(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert [(r.component, r.deviation, r.whitened, r.identity_error) for r in same] == [(1, 0, None, 0.0), (2, 0, None, 0.0)] * 2
    flat = whitening.whitened(table(spark, [(i, [i / 8, 0.5, i / 4]) for i in range(5)])).collect()
    assert {r.component for r in flat if r.whitened is not None} == {1}
    assert whitening.whitened(odd.limit(0)).count() == 0
    model = whitening.Whitening(4, [4 << 40, 0], np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(np.array([[0, 0], [1 << 40, 3]])) == [None, 144]
