"""Near-duplicate vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from meterline.llm import near_vectors

ODD = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0] * 5]


def clustered(seed: int) -> list[list[float]]:
    """Groups whose members lie on both sides of the threshold, with copies and extreme lengths."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, 12))
    vectors = centres[draw.integers(0, 8, 300)] + draw.normal(size=(300, 12)) * draw.choice([0.1, 0.28, 0.4], (300, 1))
    vectors[:40] = vectors[0]
    vectors[40:60] *= 1e30
    vectors[60:80] *= 1e-30
    return vectors.astype(np.float32).tolist()


@pytest.mark.parametrize("block_values", [12 * 40, 1 << 20])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(near_vectors, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(near_vectors, "TILE", 64)
    vectors = clustered(3) + ODD * 2
    labels = [None if i % 50 == 7 else i % 3 // 2 for i in range(len(vectors))]
    ids = [i if i % 90 else 45 for i in range(len(vectors))]
    rows = spark.createDataFrame(list(zip(ids, vectors, labels, labels)), "vec_id long, embedding array<float>, label int, links int")

    usable = [v is not None and len(v) == 12 and None not in v and bool(np.isfinite(v).all() and np.any(v)) for v in vectors]
    units = np.array([v if ok else [0.0] * 12 for v, ok in zip(vectors, usable)])
    units /= np.maximum(np.abs(units).max(axis=1, keepdims=True), 1e-300)
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    own = np.array([-1 - i if label is None else label for i, label in enumerate(labels)])
    linked = (units @ units.T >= 0.93) & (own[:, None] == own)
    short = [i for i, v in enumerate(vectors) if v == [1.0] * 5]  # equal to each other, but not of one length with the rest
    for i in short:
        for j in short:
            linked[i, j] = own[i] == own[j]
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        lower = np.minimum(component, np.where(linked, component, 1 << 60).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    got = near_vectors.near_duplicate_vectors(rows).collect()
    want = zip(ids, linked.sum(axis=1).tolist(), component.tolist())
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == sorted(want)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_rounding_errors_stay_within_their_bounds():
    vectors = np.array(clustered(5))
    row = {"nodes": np.arange(300).tobytes(), "copies": np.ones(300, dtype=np.int64).tobytes(), "vectors": vectors.tobytes()}
    block = near_vectors.Block(row, np.float64)
    rounded = block.whole * block.scale[:, None]
    off = np.abs(block.units @ block.units.T - rounded @ rounded.T)
    assert (off <= block.error + block.error[:, None] * (1 + block.error) + 1e-12).all()


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label string")
    assert near_vectors.near_duplicate_vectors(empty).collect() == []
