"""Streams that are stopped and started again write each result once."""

from __future__ import annotations

import datetime as dt

import pytest

from pyrolake.schemas import MODIS, VIIRS
from pyrolake.streaming.fetches import FETCH_LOG_SCHEMA, run_late_feed_alerts

DAY = dt.date(2024, 6, 1)


def row(spec, day=0, time=30, latitude=10.05, frp=1.0):
    date = DAY + dt.timedelta(days=day)
    label = 50 if spec is MODIS else "low"
    return (latitude, -0.05, 300.0, 0.4, 0.4, date, time, None, label, "2.0", 290.0, frp, "D")


def test_late_and_missing_feed_days(spark, tmp_dir):
    def fetch(feed, day, hours, status):
        date = DAY + dt.timedelta(days=day)
        return feed, date, dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=hours), status

    job = (spark, f"{tmp_dir}/log", f"{tmp_dir}/out", f"{tmp_dir}/state", 1)
    batches = [[fetch("VIIRS", 0, 5, 200), fetch("MODIS", 0, 5, 500), fetch("MODIS", 0, 24, 200), fetch("VIIRS", 1, 5, None)],
               [fetch("MODIS", 1, 5, 404), fetch("VIIRS", 1, 50, 200), fetch("VIIRS", 1, 51, 200), fetch("MODIS", 1, 70, 503)],
               [fetch("VIIRS", 20, 5, 200)], [fetch("VIIRS", 40, 5, 200)]]
    for rows in batches:
        spark.createDataFrame(rows, FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/log")
        found = run_late_feed_alerts(*job)
    second = DAY + dt.timedelta(days=1)
    assert sorted(map(tuple, found.collect())) == [
        ("MODIS", second, "missing", None, 2), ("VIIRS", second, "late", dt.datetime(2024, 6, 4, 2), 3)]
    assert run_late_feed_alerts(*job).count() == 2
