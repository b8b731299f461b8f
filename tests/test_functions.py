"""Scalar column functions on rows built by the tests, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pyrolake.functions import (
    acquisition_datetime, canonical_viirs_label, date_to_epoch, epoch_to_string, grid_cell,
    haversine_km, hhmm_split, in_box, modis_confidence_level, time_offset,
)

DAY = dt.date(2023, 3, 15)

TIME_CASES = [
    (0, dt.datetime(2023, 3, 15, 0, 0)),
    (5, dt.datetime(2023, 3, 15, 0, 5)),
    (100, dt.datetime(2023, 3, 15, 1, 0)),
    (1234, dt.datetime(2023, 3, 15, 12, 34)),
    (2359, dt.datetime(2023, 3, 15, 23, 59)),
    (75, dt.datetime(2023, 3, 15, 1, 15)),
    (2400, dt.datetime(2023, 3, 16, 0, 0)),
    (9999, dt.datetime(2023, 3, 19, 4, 39)),
    (-5, dt.datetime(2023, 3, 14, 23, 55)),
    (-130, dt.datetime(2023, 3, 14, 22, 30)),
    (None, None),
]


def test_acquisition_datetime_rolls_over(spark):
    df = spark.createDataFrame([(DAY, t) for t, _ in TIME_CASES], "d date, t int")
    got = [r[0] for r in df.select(acquisition_datetime("d", "t")).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_acquisition_datetime_null_date(spark):
    df = spark.createDataFrame([(None, 5)], "d date, t int")
    assert df.select(acquisition_datetime("d", "t")).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "America/Bogota"])
def test_acquisition_datetime_ignores_session_zone(spark, zone):
    # 2023-03-12 is a daylight-saving change in New York.
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.date(2023, 3, 12), 230)], "d date, t int")
        assert df.select(acquisition_datetime("d", "t")).first()[0] == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_acquisition_datetime_from_timestamp_input(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 15), 5)], "d timestamp_ntz, t int")
    assert df.select(acquisition_datetime("d", "t")).first()[0] == dt.datetime(2023, 3, 15, 0, 5)


def test_hhmm_split_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-130,), (2359,), (75,)], "t int")
    h, m = hhmm_split("t")
    assert [tuple(r) for r in df.select(h, m).collect()] == [(-1, -30), (23, 59), (0, 75)]


def test_epoch_helpers_round_trip(spark):
    df = spark.createDataFrame([(DAY, 12, 34)], "d date, h int, m int")
    out = df.select(epoch_to_string(time_offset(date_to_epoch("d"), F.col("h"), F.col("m"))))
    assert out.first()[0] == "2023-03-15 12:34:00"


@pytest.mark.parametrize("conf,level", [
    (-1, "low"), (0, "low"), (40, "low"), (41, "nominal"), (99, "nominal"), (100, "high"),
    (101, "high"), (255, "high"), (None, "high")])
def test_modis_confidence_level(spark, conf, level):
    df = spark.createDataFrame([(conf,)], "c int")
    assert df.select(modis_confidence_level("c")).first()[0] == level


def test_confidence_level_parameters(spark):
    df = spark.createDataFrame([(50,), (None,)], "c int")
    got = [r[0] for r in df.select(modis_confidence_level("c", 50, 60, "unknown")).collect()]
    assert got == ["low", "unknown"]


@pytest.mark.parametrize("raw,canonical", [
    ("nominal", "nominal"), ("NOMINAL", "nominal"), (" nominal", "nominal"), ("low ", "low"),
    ("l", "low"), ("n", "nominal"), ("h", "high"), ("High", "high"), (" high　", "high"),
    ("unknown", None), ("no minal", None), (None, None), ("", None)])
def test_canonical_viirs_label(spark, raw, canonical):
    df = spark.createDataFrame([(raw,)], "c string")
    assert df.select(canonical_viirs_label("c")).first()[0] == canonical


@pytest.mark.parametrize("coord,cell", [(-11.83, -119), (0.05, 0), (0.0, 0), (-0.00001, -1),
                                        (179.99999, 1799), (-180.0, -1800), (12.34567, 123)])
def test_grid_cell(spark, coord, cell):
    df = spark.createDataFrame([(coord,)], "x double")
    assert df.select(grid_cell("x")).first()[0] == cell


def test_in_box_antimeridian_and_empty_boxes(spark):
    rows = [
        (10.0, 179.5, 5.0, 15.0, 170.0, -170.0, True),
        (10.0, -175.0, 5.0, 15.0, 170.0, -170.0, True),
        (10.0, 0.0, 5.0, 15.0, 170.0, -170.0, False),
        (10.0, 10.0, 15.0, 5.0, 0.0, 20.0, False),
        (5.0, 20.0, 5.0, 15.0, 0.0, 20.0, True),
        (None, 20.0, 5.0, 15.0, 0.0, 20.0, False),
    ]
    df = spark.createDataFrame(rows, "la double, lo double, a double, b double, c double, d double, e boolean")
    got = df.select(in_box("la", "lo", "a", "b", "c", "d").alias("x"), "e").collect()
    assert all(r.x == r.e for r in got)


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 111.19492664455873) < 1e-9
    assert got[1] == 0.0
