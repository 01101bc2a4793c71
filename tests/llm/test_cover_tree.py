"""Embedding links against all cosines."""

from __future__ import annotations

import numpy as np

from blotter.llm import cover_tree, queries


def all_links(rows, threshold: float) -> dict[int, tuple[int, int]]:
    good = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding
            and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    x = np.array([r.embedding for r in good], "f8")
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= threshold) & (np.array([r.label for r in good])[:, None] == np.array([r.label for r in good]))
    np.fill_diagonal(near, False)
    ids = np.array([r.vec_id for r in good])
    lowest = ids.copy()
    for _ in good:
        new = np.minimum(lowest, np.where(near, lowest, 2**60).min(axis=1))
        if (new == lowest).all():
            break
        lowest = new
    out = {r.vec_id: (0, r.vec_id) for r in rows}
    return out | {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), lowest)}


def test_odd_table_equals_all_cosines(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").dropDuplicates(["vec_id"]).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in queries.near_duplicate_embeddings(spark, odd_dir).collect()}
    assert got == all_links(rows, 0.98)


def test_many_blocks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = np.concatenate([centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * s for s in (0.02, 0.1, 0.5)])
    rows = [(k, p.tolist(), 1 if k % 3 else 2, 0) for k, p in enumerate(points)]
    rows += [(5000, None, 1, 0), (5001, [0.0] * 16, 1, 0), (5002, [float("nan")] * 16, 1, 0), (5003, points[0].tolist(), None, 0),
             (5004, [None] + [1.0] * 15, 1, 0), (5005, [], 1, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, low int")
    monkeypatch.setattr(cover_tree, "BLOCK", 100)
    got = {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.linked_vectors(vectors, 0.95).collect()}
    assert got == all_links(vectors.collect(), 0.95)
    assert cover_tree.linked_vectors(vectors.limit(0)).count() == 0


def test_mostly_zero_and_equal_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = [p.tolist() for p in rng.normal(size=(30, 8))]
    rows = [(k, [0.0] * 8, 1) for k in range(300)] + [(1000 + k, p, 1) for k, p in enumerate(points)]
    rows += [(2000 + k, points[0], 1 + k % 2) for k in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(cover_tree, "BLOCK", 40)
    got = {r.vec_id: (r.n_links, r.component_id) for r in cover_tree.linked_vectors(vectors).collect()}
    assert got == all_links(vectors.collect(), 0.98) and got[2000] == (200, 1000) and got[5] == (0, 5)
