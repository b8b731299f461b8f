"""Covered ground against a fine raster, and forecasts against repeating the last week."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrolake.functions.geo import KM_PER_DEGREE
from pyrolake.plans import outlook
from pyrolake.plans.regions import regional_detections
from tests.conftest import data_dir

SCHEMA = "region_id long, latitude double, longitude double, scan double, track double"


def raster_km2(rows, step=0.02) -> float:
    """Covered ground from cells of 20 m around latitude 0, longitudes counted from the antimeridian."""
    side = np.arange(-8, 8, step) + step / 2
    covered = np.zeros((len(side), len(side)), dtype=bool)
    for _, lat, lon, scan, track in rows:
        north, east = lat * KM_PER_DEGREE, ((lon + 360) % 360 - 180) * KM_PER_DEGREE
        covered |= (np.abs(side - north) <= track / 2)[:, None] & (np.abs(side - east) <= scan / 2)
    return covered.sum() * step * step


def test_overlaps_count_once_also_across_the_antimeridian(spark):
    rng = random.Random(8)
    rows = [(region, rng.uniform(-0.03, 0.03), rng.choice([180 - rng.uniform(0, 0.03), -180 + rng.uniform(0, 0.03)]),
             rng.uniform(0.4, 3), rng.uniform(0.4, 1.5)) for region in (1, 2) for _ in range(15 * region)]
    odd = [(1, None, 0.0, 1.0, 1.0), (1, 0.0, 0.0, None, 1.0), (1, 0.0, 0.0, -1.0, 1.0), (3, 60.0, 10.0, 2.0, 1.0)]
    got = {r.region_id: r for r in outlook.covered_area(spark.createDataFrame(rows * 2 + odd, SCHEMA)).collect()}
    for region in (1, 2):
        own = [r for r in rows if r[0] == region]
        assert got[region].n_footprints == len(own)
        assert got[region].footprint_km2 == pytest.approx(sum(r[3] * r[4] for r in own))
        assert got[region].burned_km2 == pytest.approx(raster_km2(own), rel=0.02)
        assert got[region].burned_km2 < 0.95 * got[region].footprint_km2
    assert got[3].burned_km2 == pytest.approx(2.0, rel=0.03)


def test_given_regions(spark):
    found = outlook.burned_area_union(spark, data_dir("sf0.01")).collect()
    # a pixel is at least 0.3 km high and its height is off by a strip of 50 m at most
    assert len(found) > 50 and all(0 < r.burned_km2 <= (1 + 0.05 / 0.3) * r.footprint_km2 for r in found)
    assert sum(r.burned_km2 for r in found) < sum(r.footprint_km2 for r in found)


def test_forecast_beats_repeating_the_last_week(spark):
    daily = regional_detections(spark, data_dir("sf0.1")).groupBy("region_id", "acq_date").agg(
        F.count(F.lit(1)).alias("n")).cache()
    weeks = [dt.date(2024, 7, 5) + dt.timedelta(weeks=k) for k in range(5)]
    errors = outlook.forecast_errors(daily, weeks)
    assert errors["forecast"] < 0.95 * errors["last_week"]


def test_forecast_of_a_steady_region(spark):
    first = dt.date(2024, 1, 1)
    rows = [(1, first + dt.timedelta(days=k), 5) for k in range(70)] + [(2, first, 7)]
    daily = spark.createDataFrame(rows, "region_id long, acq_date date, n long")
    found = outlook.forecast_daily(daily, first + dt.timedelta(days=69)).collect()
    assert len(found) == 14 and {r.day for r in found} == {first + dt.timedelta(days=k) for k in range(70, 77)}
    assert all(r.expected == pytest.approx(5 if r.region_id == 1 else 0, abs=0.01) for r in found)
    assert outlook.forecast_daily(daily.limit(0), first).count() == 0
