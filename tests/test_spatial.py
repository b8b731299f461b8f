"""Proximity jobs checked against brute-force computations over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pyrolake.operators.components import connected_components, shortcut_edges
from pyrolake.operators.proximity import cell_degrees, point_key, proximity_join, with_reach_keys
from pyrolake.plans import activity, spatial
from pyrolake.schemas import MODIS, VIIRS
from pyrolake.tables import detections
from tests.conftest import data_dir


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def brute_events(nodes):
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(nodes)):
        for j in range(i + 1, len(nodes)):
            (la, lo, d), (lb, lob, e) = nodes[i], nodes[j]
            if abs((d - e).days) <= 1 and abs(la - lb) < 0.02 and hav(la, lo, lb, lob) <= 1.5:
                parent[find(i)] = find(j)
    groups = {}
    for i, n in enumerate(nodes):
        groups.setdefault(find(i), []).append(n)
    return {min(g, key=lambda n: (n[2], n[0], n[1])): g for g in groups.values()}


@pytest.fixture(scope="module")
def events(spark):
    """Nodes of each event of the smallest data set, by the event's first node."""
    det = spark.read.parquet(*(f"{data_dir('sf0.001')}/{t}_detections.parquet" for t in ("viirs", "modis"))) \
        .select("latitude", "longitude", "acq_date").dropna().distinct().collect()
    return brute_events(sorted((r.latitude, r.longitude, r.acq_date) for r in det))


def test_fire_events_match_brute_force(spark, events):
    got = {(r.event_lat, r.event_lon, r.event_date): (r.n_nodes, r.first_day, r.last_day)
           for r in spatial.fire_event_clusters(spark, data_dir("sf0.001")).collect()}
    assert got == {k: (len(g), min(n[2] for n in g), max(n[2] for n in g)) for k, g in events.items()}


def test_daily_growth_matches_brute_force(spark, events):
    got = {(r.event_lat, r.event_lon, r.event_date, r.day): r
           for r in spatial.event_daily_growth(spark, data_dir("sf0.001")).collect()}
    wanted = {(*k, day): [n for n in g if n[2] == day] for k, g in events.items() for day in {n[2] for n in g}}
    assert set(got) == set(wanted)
    for key, nodes in wanted.items():
        row = got[key]
        assert (row.n_nodes, row.cum_nodes) == (len(nodes), sum(n[2] <= key[3] for n in events[key[:3]]))
        assert row.centroid_lat == pytest.approx(sum(n[0] for n in nodes) / len(nodes))
        assert row.centroid_lon == pytest.approx(sum(n[1] for n in nodes) / len(nodes))


def test_both_outputs_of_the_source_mask_hold_every_row_once(spark, tmp_dir):
    base = data_dir("sf0.01")
    kept = spatial.static_source_mask(spark, base, f"{tmp_dir}/masked")
    masked = spark.read.parquet(f"{tmp_dir}/masked")
    assert masked.count() > 50 and masked.where("source_id is null or distance_km is null").count() == 0
    rows = spatial.harmonized_with_day(spark, base).select(*kept.columns)
    both = kept.unionByName(masked.select(*kept.columns))
    assert both.count() == rows.count() and both.exceptAll(rows).count() == 0


def test_both_outputs_of_validation_hold_every_row_once(spark, tmp_dir):
    base = data_dir("sf0.01")
    counts = activity.validate_detections(spark, base, f"{tmp_dir}/checked").collect()
    passing, failing = (spark.read.parquet(f"{tmp_dir}/checked/passes={p}") for p in ("true", "false"))
    rows = detections(spark, base)
    both = passing.unionByName(failing).select(*rows.columns)
    assert both.count() == rows.count() and both.exceptAll(rows).count() == 0
    assert passing.where(F.size("violations") > 0).count() == 0
    assert failing.select(F.sum(F.size("violations"))).first()[0] == sum(r.violations for r in counts) > 100


def test_events_chain_across_days_cells_and_antimeridian(spark):
    d0 = dt.date(2024, 6, 1)
    rows = [
        # a chain: each step 1.2 km east, one day apart or same day
        (10.0, 20.0, d0), (10.0, 20.011, d0 + dt.timedelta(days=1)),
        (10.0, 20.022, d0 + dt.timedelta(days=2)), (10.0, 20.033, d0 + dt.timedelta(days=2)),
        # two days apart: separate event
        (10.0, 20.044, d0 + dt.timedelta(days=4)),
        # across the antimeridian, 1.1 km apart
        (0.0, 179.995, d0), (0.0, -179.995, d0),
        # near the pole, far apart in longitude degrees but close on the ground
        (89.999, 0.0, d0), (89.999, 90.0, d0),
    ]
    nodes = spark.createDataFrame(rows, "latitude double, longitude double, acq_date date")
    probe = nodes.select(F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                         F.unix_date("acq_date").cast("long").alias("p_t"),
                         F.monotonically_increasing_id().alias("p_id"))
    pairs = proximity_join(probe, probe.select(F.col("p_lat").alias("b_lat"), F.col("p_lon").alias("b_lon"),
                                               F.col("p_t").alias("b_t"), F.col("p_id").alias("b_id")),
                           1.5, time_tolerance=1.0, condition=F.col("p_id") < F.col("b_id"))
    got = {(r.p_lat, r.p_lon, r.b_lat, r.b_lon) for r in pairs.collect()}
    expected = set()
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and abs((a[2] - b[2]).days) <= 1 and hav(a[0], a[1], b[0], b[1]) <= 1.5:
                expected.add((a[0], a[1], b[0], b[1]))
    # each unordered pair appears once, in one of its two orientations
    assert {frozenset([(p[0], p[1]), (p[2], p[3])]) for p in got} == \
        {frozenset([(p[0], p[1]), (p[2], p[3])]) for p in expected}
    assert len(got) == len(expected) // 2


def test_connected_components_long_chain(spark):
    n = 300
    vertices = spark.range(n).withColumnRenamed("id", "id")
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 149], "src long, dst long")
    labels = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert all(labels[i] == 0 for i in range(150))
    assert all(labels[i] == 150 for i in range(150, n))


def test_connected_components_long_chain_with_shuffled_ids(spark):
    ids = random.Random(5).sample(range(10_000), 3_000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*ids, 20_000]], "id long")
    labels = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert labels.pop(20_000) == 20_000
    assert set(labels.values()) == {min(ids)} and len(labels) == len(ids)


def test_nearest_static_source_against_brute_force(spark):
    base = data_dir("sf0.001")
    got = sorted(tuple(r) for r in spatial.nearest_static_source(spark, base).collect())
    src = pd.read_parquet(f"{base}/static_sources.parquet")
    expected = []
    for feed, table in (("VIIRS", "viirs_detections"), ("MODIS", "modis_detections")):
        det = pd.read_parquet(f"{base}/{table}.parquet")
        for r in det.itertuples():
            if pd.isna(r.latitude) or pd.isna(r.longitude):
                continue
            best = None
            for s in src.itertuples():
                if abs(s.latitude - r.latitude) > 0.2:
                    continue
                dist = hav(r.latitude, r.longitude, s.latitude, s.longitude)
                if dist <= 10.0 and (best is None or (dist, s.source_id) < best):
                    best = (dist, s.source_id)
            if best:
                expected.append((feed, r.latitude, r.longitude, r.acq_date, r.acq_time, r.satellite,
                                 r.frp, best[1], best[0]))
    assert len(got) == len(expected)
    key = lambda t: tuple(str(x) for x in t[:8])
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert a[7] == b[7]
        assert a[8] == pytest.approx(b[8], rel=1e-9)


def test_shortcuts_keep_components(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(0, 900) if i % 60] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300))
                                                           for _ in range(250)] + [(7, 7), (None, 3), (3, None)]
    rng.shuffle(edges)
    frame = spark.createDataFrame(edges, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(2300)], "id long")
    wanted = {tuple(r) for r in connected_components(vertices, frame).collect()}
    for near in (F.col("src") % 3, F.floor(F.col("src") / 100), F.lit(1)):
        shorter = shortcut_edges(frame, near)
        assert {tuple(r) for r in connected_components(vertices, shorter).collect()} == wanted
        assert shorter.where("src <= dst").count() == 0
    assert shortcut_edges(frame, F.lit(1)).count() == sum(i != c for i, c in wanted)
    assert shortcut_edges(frame.limit(0), F.lit(1)).count() == 0


def test_cells_in_reach_are_listed_once(spark):
    """Also where a circle crosses the antimeridian or holds a pole; every point of its rim is in one of them."""
    places = [(0.01, 0.01), (61.3, 179.99), (-45.0, -180.0), (89.99, 10.0), (-90.0, 0.0)]
    cell = cell_degrees(20.0)
    reach = with_reach_keys(spark.createDataFrame(places, "p_lat double, p_lon double"), 20.0, cell).collect()
    keys = {(r.p_lat, r.p_lon, r._kl, r._ko) for r in reach}
    assert len(keys) == len(reach)
    rim = [(lat, lon, lat + 0.17 * math.cos(a), lon + 0.17 * math.sin(a) / math.cos(math.radians(lat)))
           for lat, lon in places[:3] for a in range(6)]
    lat_cell, lon_cell = point_key(F.col("lat"), F.col("lon"), cell)
    found = spark.createDataFrame(rim, "p_lat double, p_lon double, lat double, lon double").select(
        "p_lat", "p_lon", lat_cell, lon_cell).collect()
    assert {tuple(r) for r in found} <= keys


def test_blocks_are_found_in_one_pass_over_the_nodes(spark, tmp_dir, monkeypatch):
    """Several nodes of a cell on one day share its block, and a day without nodes ends it."""
    days = [1, 1, 2, 2, 4]
    rows = [(10.001 + n / 10_000, 20.001, dt.date(2024, 6, day), 1.0) for n, day in enumerate(days)]
    made = spark.createDataFrame(rows, "latitude double, longitude double, acq_date date, frp double")
    written = []
    monkeypatch.setattr(spatial, "detections", lambda *_: made)
    monkeypatch.setattr(spatial, "stored", lambda df, label: written.append(label) or df)
    blocks = [r.block for r in spatial.event_nodes(spark, tmp_dir).orderBy("latitude").collect()]
    assert len(written) == 1
    assert len(set(blocks[:4])) == 1 and blocks[4] != blocks[0]


def write_feeds(spark, folder, viirs, modis):
    """Both feeds' tables with detections made up for the test: (latitude, longitude, HHMM time)."""
    for spec, label, points in ((VIIRS, "nominal", viirs), (MODIS, 50, modis)):
        rows = [(lat, lon, 300.0, 1.0, 1.0, dt.date(2024, 6, 1), time, "N", label, "2.0", 290.0, 1.0, "D")
                for lat, lon, time in points]
        spark.createDataFrame(rows, spec.raw_schema).write.parquet(f"{folder}/{spec.name.lower()}_detections.parquet")


def minutes(time):
    return time // 100 * 60 + time % 100


def test_coincidences_match_brute_force(spark, tmp_dir):
    """Also at the poles, across the antimeridian, and with repeated rows and NULLs."""
    rng = random.Random(5)
    places = [(0.0, 0.0), (60.0, -180.0), (-45.3, 180.0), (89.995, 10.0), (-89.995, 0.0), (35.97, 71.95)]

    def points(n):
        for _ in range(n):
            lat, lon = rng.choice(places)
            lon += rng.uniform(-180, 180) if abs(lat) > 89 else rng.uniform(-0.03, 0.03)
            yield lat + rng.uniform(-0.005, 0.005), (lon + 180) % 360 - 180, rng.choice([0, 29, 30, 31, 159, 200, 229, 2330, 2400])

    viirs, modis = list(points(300)), list(points(200))
    gaps = [(None, 0.0, 0), (0.0, None, 0), (0.0, 0.0, None)]
    write_feeds(spark, tmp_dir, [*viirs, *viirs[:20], *gaps], [*modis, *modis[:20], *gaps])
    expected = sorted((*v[:2], *m[:2], abs(minutes(v[2]) - minutes(m[2])))
                      for v in viirs + viirs[:20] for m in modis + modis[:20]
                      if abs(minutes(v[2]) - minutes(m[2])) <= 30 and hav(*v[:2], *m[:2]) <= 1.0)
    pairs = spatial.sensor_coincidence(spark, tmp_dir).collect()
    assert len(expected) > 500
    assert sorted((r.v_latitude, r.v_longitude, r.m_latitude, r.m_longitude, r.minutes_apart) for r in pairs) == expected
    shares = spatial.cross_sensor_agreement(spark, tmp_dir).collect()
    assert [tuple(r) for r in shares] == [("nominal", "nominal", len(expected), 1.0)]


def rows_joined(df):
    """Rows that the join at the end of ``df`` reads from its shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    return sum(leaves.apply(i).plan().metrics().apply("shuffleRecordsWritten").value() for i in range(leaves.size()))


def test_coincidences_shuffle_few_copies(spark, tmp_dir):
    rng = random.Random(6)
    points = [(rng.uniform(-50, 50), rng.uniform(-180, 180), rng.randrange(24) * 100 + rng.randrange(60)) for _ in range(500)]
    write_feeds(spark, tmp_dir, points[:1], points)
    assert len(points) < rows_joined(spatial.coincident_pairs(spark, tmp_dir)) < 5 * len(points)
