"""Jobs that read, write and publish, on small made-up files with expected rows written out."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from pyrolake.functions.time import timestamp_text
from pyrolake.operators.normalize import normalize_modis, normalize_viirs
from pyrolake.operators.regions import region_roots
from pyrolake.plans import feed_text, feeds
from pyrolake.schemas import MODIS, VIIRS
from tests.conftest import data_dir

DAY = dt.date(2023, 3, 15)
VIIRS_ROWS = [(6.60031, 11.09895, 297.75, 0.44, 0.39, DAY, 35, "N", "nominal", "2.0NRT", 286.45, 0.23, "N"),
              (5.93611, 13.53046, 295.41, 0.38, 0.36, DAY, 35, "N", None, "2.0NRT", 276.39, None, "N")]
MODIS_ROWS = [(-20.10942, 148.14326, 314.39, 1.0, 1.0, DAY, 5, "T", 20, "6.1NRT", 296.82, 8.8, "D"),
              (-23.21878, 148.91298, 314.08, 1.04, 1.02, DAY, 5, "T", 58, "6.1NRT", 298.73, 7.4, "D"),
              (-26.7598, 147.14514, 361.54, 1.0, 1.0, DAY, 5, "T", 100, "6.1NRT", 306.81, 79.4, "D")]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def raw(spark, spec, rows):
    return spark.createDataFrame(rows, spec.raw_schema)


def test_text_layout_of_both_feeds(spark, zone):
    modis = normalize_modis(raw(spark, MODIS, MODIS_ROWS), typed=False)
    assert modis.columns == ["latitude", "longitude", "brightness", "scan", "track", "satellite", "version",
                             "bright_t31", "frp", "daynight", "acq_datetime", "confidence_level",
                             "bright_ti4", "bright_ti5"]
    assert [(r.acq_datetime, r.confidence_level, r.bright_ti4) for r in modis.collect()] == [
        ("2023-03-15 00:05:00", level, None) for level in ("low", "nominal", "high")]
    viirs = normalize_viirs(raw(spark, VIIRS, VIIRS_ROWS), typed=False)
    assert viirs.columns == ["latitude", "longitude", "bright_ti4", "scan", "track", "satellite",
                             "confidence_level", "version", "bright_ti5", "frp", "daynight", "acq_datetime",
                             "brightness", "bright_t31"]
    assert [(r.acq_datetime, r.confidence_level) for r in viirs.collect()] == [
        ("2023-03-15 00:35:00", "nominal"), ("2023-03-15 00:35:00", None)]
    assert dict(viirs.dtypes)["brightness"] == dict(modis.dtypes)["acq_datetime"] == "string"


def test_text_of_a_time_that_the_session_zone_skips(spark, zone):
    skipped = spark.sql("select timestamp_ntz'2023-03-12 02:30:00' as t")
    assert skipped.select(timestamp_text("t")).first()[0] == "2023-03-12 02:30:00"


def test_landed_lines(spark, tmp_dir):
    long = "x" * 1_000_000
    header = ",".join(VIIRS.raw_columns)
    rest = "2024-08-20,0005,N,low,2.0NRT,1.5,2.5"
    texts = ["﻿" + header + "\r", f",11.5,3.5,4,5,{rest},D\r", f"1,2,3,4,5,{rest},", f'1,2,3,4,5,{rest},"D,""N"""',
             f'1,2,3,4,5,{rest},"{long}"', "1,2,3,4,5,2024-08-20,99999999999,N,low,2.0NRT,1.5,2.5,D",
             "1,2,3", "", header, f"1,2,n/a,4,5,{rest},D", "1,2,3,4,5,20-08-2024,5,N,low,2,1,2,D"]
    (spark.createDataFrame([(k, 7, "f.csv", k, t) for k, t in enumerate(texts)],
                           "line_id long, fetch_id long, file_name string, line_no int, text string")
     .write.parquet(f"{tmp_dir}/feed_lines.parquet"))
    (spark.createDataFrame([(7, "VIIRS")], "fetch_id long, feed string")
     .write.parquet(f"{tmp_dir}/feed_fetches.parquet"))
    parsed = feed_text.parse_viirs_lines(spark, tmp_dir)
    assert {r.line_no: (r.latitude, r.acq_time, r.daynight) for r in parsed.collect()} == {
        1: (None, 5, "D"), 2: (1.0, 5, None), 3: (1.0, 5, 'D,"N"'), 4: (1.0, 5, long)}
    assert {r.line_no: r.reason for r in feed_text.quarantine_bad_lines(spark, tmp_dir).collect()} == {
        5: "bad_number", 6: "field_count", 9: "bad_number", 10: "bad_date"}
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    landed = feed_text.land_feed_files(spark, tmp_dir).first()
    content = "".join(t + "\n" for t in texts).encode()
    assert tuple(landed) == (7, "VIIRS", "f.csv", len(texts), len(content))
    root = spark.conf.get("spark.checkpoint.dir")
    files = [open(f, "rb").read() for f in glob.glob(f"{root}/raw-zone-*/fetch_id=7/part-*")]
    assert content in files


def test_roots_of_a_deep_hierarchy(spark):
    chain = [(k, k - 1 if k else None) for k in range(100)] + [(500, 499)]
    roots = region_roots(spark.createDataFrame(chain, "region_id long, parent_id long"))
    assert {r.region_id: r.root_id for r in roots.collect()} == {**dict.fromkeys(range(100), 0), 500: 500}
    with pytest.raises(ValueError):
        region_roots(spark.createDataFrame([(1, 2), (2, 1), (3, None)], "region_id long, parent_id long"))


def test_sample_does_not_depend_on_file_splits(spark):
    whole = sorted(map(str, feeds.map_thinning_sample(spark, data_dir("sf0.01")).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(map(str, feeds.map_thinning_sample(spark, data_dir("sf0.01")).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
