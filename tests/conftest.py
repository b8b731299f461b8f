from __future__ import annotations

import math
import os
import tempfile

import pytest

from pyrolake.session import build_session

TABLES = ["viirs_detections", "modis_detections", "lake_detections", "feed_lines",
          "feed_fetches", "regions", "static_sources"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pyrolake-tests-")
    session = build_session("pyrolake-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="pyrolake-case-")


def duckdb_rows(base_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(statement)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, expected, rel=1e-9):
    """Multiset equality of row tuples, doubles compared with a relative tolerance."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x)) + 1e-6, (ra, rb)
            else:
                assert x == y, (ra, rb)
