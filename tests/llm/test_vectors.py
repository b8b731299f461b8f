"""Groups and links of vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from pyrolake.llm import vectors


def test_groups_and_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for size in [1] * 300 + [2] * 60 + [9] * 10 + [150]:
        center = rng.normal(size=32)
        for _ in range(size):
            rows.append((center + rng.normal(size=32) * 0.15).astype(np.float32).tolist())
    rows += [rows[5]] * 40 + [rows[-1]] * 3
    odd = [None, [], [0.0] * 32, [1.0] * 31 + [None], [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    data = [(i + 3, v, 1) for i, v in enumerate(rows + odd)]
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 64)
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, copies int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(frame).collect()}

    unit = np.array(rows, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    while (new := np.where(near, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = new
    wanted = {i + 3: (int(near[i].sum()) - 1, int(group[i]) + 3, bool(group[i] == i)) for i in range(len(rows))}
    first = len(rows) + 3
    wanted |= {first + k: (0, first + k, True) for k in range(6)}
    wanted |= {first + 6: (1, first + 6, True), first + 7: (1, first + 6, False)}
    assert got == wanted


def dense_region():
    """Unit vectors, many about 0.8 alike, and which of them are linked."""
    rng = np.random.default_rng(6)
    center = rng.normal(size=64)
    dense = center + rng.normal(size=(9_000, 64)) * 0.5
    rows = np.concatenate([dense, rng.normal(size=(3_000, 64))])
    pairs = rows[::20] + rng.normal(size=(600, 64)) * 0.3
    unit = np.concatenate([rows, pairs])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit, unit @ unit.T >= 0.9


@pytest.mark.parametrize("most_cells", [3, vectors.MAX_CELLS])
def test_pairs_inside_a_dense_region(spark, monkeypatch, most_cells):
    monkeypatch.setattr(vectors, "MAX_CELLS", most_cells)
    unit, near = dense_region()
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(unit.tolist())], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(frame.repartition(4)).collect()}
    wanted = near.sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(unit))])
    assert (found <= wanted).all()
    assert found.sum() >= 0.995 * wanted.sum() > 1_000


def test_large_cells_are_dealt_again(monkeypatch):
    unit, near = dense_region()

    def groups(whole):
        monkeypatch.setattr(vectors, "WHOLE_CELL_VECTORS", whole)
        group = np.arange(len(unit))
        for a, b in zip(*vectors.linked_pairs(unit, 0.9)):
            group[group == group[a]] = group[b]
        return group

    whole, dealt = groups(len(unit)), groups(2_000)
    src, dst = np.nonzero(np.triu(near, 1))
    assert (whole[src] == whole[dst]).all()
    assert (dealt[src] == dealt[dst]).mean() > 0.995
    apart = whole[1:] != whole[:-1]
    assert (dealt[1:] != dealt[:-1])[apart].all()


def test_no_vectors(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
