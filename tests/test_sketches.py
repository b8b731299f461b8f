"""Approximate analyses checked against exact answers within their stated error laws."""

from __future__ import annotations

import pytest

from pyrolake.plans import activity, feeds, sql
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_distinct_cells_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    got = {r.acq_date: r.est_cells for r in activity.distinct_cells_approx(spark, base).collect()}
    _, exact = duckdb_rows(base, f"""
        SELECT acq_date, count(DISTINCT ({sql.cell('latitude')}, {sql.cell('longitude')}))
        FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS} GROUP BY acq_date""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_frp_quantiles_within_rank_error(spark, dataset):
    base = data_dir(dataset)
    got = {(r.acq_date, r.feed): r for r in activity.frp_quantiles_approx(spark, base).collect()}
    _, rows = duckdb_rows(base, f"""
        SELECT acq_date, feed, list_sort(list(frp)) FROM ({sql.DETECTIONS}) d
        WHERE frp IS NOT NULL GROUP BY acq_date, feed""")
    assert set(got) == {(d, f) for d, f, _ in rows}
    for day, feed, values in rows:
        n = len(values)
        r = got[(day, feed)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a returned quantile must be one of the group's values"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in range(ranks[0], ranks[-1] + 1))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_heavy_hitter_cells(spark, dataset):
    base = data_dir(dataset)
    got = {(r.cell_lat, r.cell_lon): r.est_count
           for r in activity.heavy_hitter_cells_approx(spark, base).collect()}
    _, exact = duckdb_rows(base, f"""
        SELECT {sql.cell('latitude')}, {sql.cell('longitude')}, count(*)
        FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS} GROUP BY ALL""")
    total = sum(c for _, _, c in exact)
    true = {(a, b): c for a, b, c in exact}
    for cell, c in true.items():
        if c >= 0.005 * total:
            assert cell in got
    for cell, est in got.items():
        assert true[cell] >= 0.0025 * total
        assert true[cell] <= est <= true[cell] + 0.0025 * total


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_map_sample_is_a_reproducible_sub_multiset(spark, dataset):
    base = data_dir(dataset)
    a = [tuple(r) for r in feeds.map_thinning_sample(spark, base).collect()]
    b = [tuple(r) for r in feeds.map_thinning_sample(spark, base).collect()]
    assert sorted(map(str, a)) == sorted(map(str, b))
    population = {}
    for r in feeds.harmonized_rows(spark, base).collect():
        population[tuple(r)] = population.get(tuple(r), 0) + 1
    for r in a:
        population[r] -= 1
        assert population[r] >= 0
