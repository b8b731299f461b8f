"""Distance (and time) joins between point sets without comparing all pairs.

Spark has no spatial join, so both sides are keyed by grid cells whose size
is at least the search radius.  The *build* side gets the one cell holding
each point; the *probe* side is expanded to every cell its search circle can
touch (longitude reach widens toward the poles and wraps at the
antimeridian).  An equi-join on the cell key then yields candidates that are
checked exactly with the great-circle distance.  An optional time key works
the same way with buckets of time.  Each qualifying pair is
produced exactly once, because a build point sits in exactly one key and the
probe expansion lists each key once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolake.functions.geo import KM_PER_DEGREE, haversine_km


def cell_degrees(radius_km: float) -> float:
    """A cell size of at least the radius that divides 360 evenly."""
    wanted = max(radius_km / KM_PER_DEGREE, 1e-4)
    return 360.0 / max(1, math.floor(360.0 / wanted))


def _wrap_lon_cell(idx: Column, per_circle: int) -> Column:
    half = per_circle // 2
    return (F.pmod(idx + F.lit(half), F.lit(per_circle)) - F.lit(half)).cast("int")


def point_key(lat: Column, lon: Column, cell: float) -> tuple[Column, Column]:
    """The (lat cell, lon cell) holding a point."""
    per_circle = round(360.0 / cell)
    return (F.floor(lat / F.lit(cell)).cast("int"),
            _wrap_lon_cell(F.floor(lon / F.lit(cell)), per_circle))


def with_reach_keys(probe: DataFrame, radius_km: Column | float, cell: float) -> DataFrame:
    """``probe`` with a row for each cell (``_kl``, ``_ko``) that a circle of ``radius_km`` around it can touch."""
    per_circle = round(360.0 / cell)
    lat, lon = F.col("p_lat"), F.col("p_lon")
    r = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    dlat = r / F.lit(KM_PER_DEGREE)
    # a circle over a pole touches every longitude; a latitude beyond 90 counts as it does
    # in the distance formula, like one as far on this side of the pole
    pole = (F.floor((lat - dlat + 90) / 180) != F.floor((lat + dlat + 90) / 180))
    narrow = F.least(F.abs(F.cos(F.radians(lat - dlat))), F.abs(F.cos(F.radians(lat + dlat))))
    dlon = r / (F.lit(KM_PER_DEGREE) * F.greatest(narrow, F.lit(1e-9)))
    full = pole | (dlon >= F.lit(180.0))
    first = F.when(full, F.lit(-per_circle // 2)).otherwise(F.floor((lon - dlon) / F.lit(cell)).cast("int"))
    last = F.when(full, F.lit(per_circle // 2 - 1)).otherwise(F.floor((lon + dlon) / F.lit(cell)).cast("int"))
    # no more cells than the circle has, so that none comes twice after wrapping
    return (probe.withColumns({"_first": first, "_last": last})
            .withColumn("_kl", F.explode(F.sequence(F.floor((lat - dlat) / F.lit(cell)).cast("int"),
                                                    F.floor((lat + dlat) / F.lit(cell)).cast("int"))))
            .withColumn("_ko", F.explode(F.sequence("_first", F.least(F.col("_last"), F.col("_first") + (per_circle - 1)))))
            .withColumn("_ko", _wrap_lon_cell(F.col("_ko"), per_circle)).drop("_first", "_last"))


def _time_bucket(t: Column, length: float) -> Column:
    return F.floor(t / F.lit(length)).cast("long")


def proximity_join(probe: DataFrame, build: DataFrame, radius_km, *,
                   cell: float | None = None, max_radius_km: float | None = None,
                   time_tolerance: float | None = None, time_bucket: float | None = None,
                   later: bool = False, how: str = "inner", condition: Column | None = None,
                   reference: bool = False) -> DataFrame:
    """Pairs of probe and build rows within ``radius_km`` (and time tolerance).

    Columns: the probe side's columns prefixed ``p_`` are expected to be
    present already as ``p_lat``, ``p_lon`` (and ``p_t``); the build side
    provides ``b_lat``, ``b_lon`` (and ``b_t``).  ``radius_km`` is a number or
    a probe-side Column (a per-row radius); ``max_radius_km`` bounds it for
    the cell size.  Times are numbers (minutes or days); ``time_tolerance`` is
    the largest allowed absolute difference.  Rows are keyed by time in steps of ``time_bucket``, by
    default the tolerance; longer steps copy a probe row less often and test more pairs.  With
    ``later``, build rows may not be earlier than the probe row, so a set joined with itself looks
    each pair up from one side only unless both times are equal.  Rows with NULL coordinates (or
    time) match nothing.  ``how`` is ``inner``, ``left`` (which also keeps build rows without
    a partner), ``left_semi`` or ``left_anti`` (build rows with or without a partner).

    ``condition`` adds a test over columns of both sides.

    ``reference`` marks a small probe table, for which Spark may pick any join
    by its size statistics.  By default both sides are shuffled on the cell key.
    """
    r_max = max_radius_km if max_radius_km is not None else float(radius_km)
    c = cell or cell_degrees(r_max)
    probe_ok = F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()
    build_ok = F.col("b_lat").isNotNull() & F.col("b_lon").isNotNull()
    timed = time_tolerance is not None
    if timed:
        probe_ok = probe_ok & F.col("p_t").isNotNull()
        build_ok = build_ok & F.col("b_t").isNotNull()
    expanded = with_reach_keys(probe.where(probe_ok), radius_km, c)
    bl, bo = point_key(F.col("b_lat"), F.col("b_lon"), c)
    # these joins must keep build rows that cannot match (NULL keys never do)
    keyed_build = (build if how in ("left", "left_anti") else build.where(build_ok)) \
        .withColumns({"_kl": bl, "_ko": bo})
    keys = ["_kl", "_ko"]
    if timed:
        length = time_bucket or time_tolerance
        first = F.col("p_t") if later else F.col("p_t") - F.lit(time_tolerance)
        expanded = expanded.withColumn("_kt", F.explode(F.sequence(
            _time_bucket(first, length), _time_bucket(F.col("p_t") + F.lit(time_tolerance), length))))
        keyed_build = keyed_build.withColumn("_kt", _time_bucket(F.col("b_t"), length))
        keys.append("_kt")
    # Data-sized sides are sort-merge joined: a hot cell's rows are streamed and
    # spilled rather than built into one in-memory hash table, and adaptive
    # execution splits skewed key partitions across tasks.
    right = expanded if reference else expanded.hint("merge")
    r = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    cond = [keyed_build[k] == right[k] for k in keys]
    dist = haversine_km(keyed_build["b_lat"], keyed_build["b_lon"], right["p_lat"], right["p_lon"])
    # the distance comes last: it costs most, and the other tests spare many rows it
    tests = [] if condition is None else [condition]
    if timed:
        apart = keyed_build["b_t"] - right["p_t"]
        tests.append(apart.between(F.lit(0.0 if later else -time_tolerance), F.lit(time_tolerance)))
    joined = keyed_build.join(right, [*cond, *tests, dist <= r], how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(*keys)
    return joined.drop(*[keyed_build[k] for k in keys]).drop(*[right[k] for k in keys]) \
        .withColumn("distance_km", haversine_km("b_lat", "b_lon", "p_lat", "p_lon"))
