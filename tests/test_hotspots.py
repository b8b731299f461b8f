"""Hot spots and zones against their definitions, and a model against always guessing the same."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from pyrolake.plans import confidence_model, hotspots
from pyrolake.tables import detections
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SCHEMA = "latitude double, longitude double, acq_date string"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_significance_of_given_detections(spark, dataset):
    got = hotspots.fire_hotspot_significance(spark, data_dir(dataset))
    columns, wanted = duckdb_rows(data_dir(dataset), hotspots.FIRE_HOTSPOT_SIGNIFICANCE_SQL)
    assert got.columns == columns
    assert_same_rows([tuple(r) for r in got.collect()], wanted)


def test_significance_cell_by_cell_around_the_antimeridian(spark):
    rng = random.Random(3)
    rows = [(rng.uniform(-2, 2), rng.choice([rng.uniform(178, 180), rng.uniform(-180, -178), 180.0]), f"day {rng.randrange(9)}")
            for _ in range(150)] + [(90.0, 0.0, "day 1"), (None, 3.0, "day 1"), (95.0, 3.0, "day 1")]
    days = defaultdict(set)
    for lat, lon, day in rows:
        if lat is not None and lat <= 90:
            days[math.floor(2 * lat), math.floor(2 * (lon if lon < 180 else -180))].add(day)
    counts = np.array([len(d) for d in days.values()])
    n, mean, spread = len(days), counts.mean(), counts.std()
    got = {(r.cell_lat, r.cell_lon): r for r in hotspots.hotspot_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(days)
    for (lat, lon), row in got.items():
        near = [len(d) for (a, b), d in days.items() if abs(a - lat) <= 1 and min((b - lon) % 720, (lon - b) % 720) <= 1]
        k = len(near)
        assert (row.n_days, row.area_days) == (len(days[lat, lon]), sum(near))
        assert math.isclose(row.z_score, (sum(near) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1))),
                            rel_tol=1e-9, abs_tol=1e-9)
    alone = hotspots.hotspot_scores(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [r.z_score for r in alone] == [None]
    assert hotspots.hotspot_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def check_zones(points: np.ndarray, zones: list) -> None:
    centres = np.array([(z.center_lat, z.center_lon) for z in zones])
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert [z.zone_id for z in zones] == list(range(len(zones)))
    assert np.bincount(nearest, minlength=len(zones)).tolist() == [z.n_points for z in zones]
    for k, centre in enumerate(centres):
        assert np.abs(points[nearest == k].mean(axis=0) - centre).max() < 1e-6


def test_zones_have_settled(spark):
    rows = detections(spark, data_dir("sf0.01"))
    points = np.array([(r.latitude, r.longitude) for r in rows.where(
        "latitude between -90 and 90 and longitude between -180 and 180").select("latitude", "longitude").collect()])
    zones = sorted(hotspots.kmeans_fire_zones(spark, data_dir("sf0.01")).collect())
    assert len(zones) == 50 and sum(z.n_points for z in zones) == len(points)
    check_zones(points, zones)


@pytest.mark.parametrize("places", [0, 3, 4, 5, 9])
def test_few_places(spark, places):
    rows = [(float(k % places), 0.0, "day") for k in range(places * 7)]
    zones = sorted(hotspots.fire_zones(spark.createDataFrame(rows, SCHEMA), zones=4).collect())
    assert len(zones) == min(4, places)
    if places:
        check_zones(np.array([r[:2] for r in rows]), zones)


def test_many_places_are_dealt_to_many_tasks(spark):
    places = spark.range(0, 1000, 1, 1).selectExpr("id / 10 AS latitude", "-id / 10 AS longitude", "id AS n")
    vectors = hotspots.place_vectors(places, 100)
    assert [len(part) for part in vectors.rdd.glom().collect()] == [100] * 10
    assert sorted((*r.features, r.n) for r in vectors.collect()) == [(i / 10, -i / 10, i) for i in range(1000)]


def test_predicted_levels_beat_the_most_frequent_one(spark, tmp_dir):
    train, test = confidence_model.labelled_detections(spark, data_dir("sf0.01"))
    confidence_model.train_confidence_model(train, f"{tmp_dir}/model")
    predicted = confidence_model.predict_confidence(test, f"{tmp_dir}/model").cache()
    assert predicted.columns == [*test.columns, "predicted"] and predicted.count() == test.count()
    report = confidence_model.accuracy_report(predicted, "nominal")
    assert report["accuracy"] >= report["baseline"] + 0.015
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} <= set(confidence_model.LEVELS)
