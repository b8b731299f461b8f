"""What burnt in each region and what to expect next: ground covered by fire pixels, and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.functions.geo import KM_PER_DEGREE
from pyrolake.plans.regions import regional_detections

# Footprints are cut into strips of this height, about 50 m.
STRIP_DEGREES = 0.05 / KM_PER_DEGREE

# Days after which a day's weight for a region's level has fallen to 1/e, and how many average
# days count as much as a weekday's own history.
LEVEL_DAYS = 6.0
WEEKDAY_PRIOR = 8.0
FORECAST_DAYS = 7


def burned_area_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ground covered by fire pixels per region (km2), overlaps counted once, beside the plain sum."""
    return covered_area(regional_detections(spark, base_dir))


def _piece(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def covered_area(rows: DataFrame) -> DataFrame:
    """(region_id, n_footprints, footprint_km2, burned_km2) of rows with position, scan and track.

    A footprint reaches half of ``scan`` east and west and half of ``track`` north and south.
    Each is cut into strips along its latitude.  In a strip of a region a sweep from west to east adds what
    reaches beyond all footprints before it.  So no task holds more than a strip, and rows without
    a position or size are left out.
    """
    half_lat = F.col("track") / (2 * KM_PER_DEGREE)
    half_lon = F.col("scan") / (2 * KM_PER_DEGREE * F.greatest(F.cos(F.radians("latitude")), F.lit(1e-3)))
    # a strip belongs to a footprint if its middle lies inside
    first, last = (F.ceil((F.col("latitude") + side) / STRIP_DEGREES - 0.5).cast("long") for side in (-half_lat, half_lat))
    pixels = (rows.where("scan > 0 and track > 0 and latitude between -90 and 90 and longitude between -180 and 180")
              .groupBy("region_id", "latitude", "longitude", "scan", "track").agg(F.count(F.lit(1)).alias("copies")))
    west, east = F.col("longitude") - half_lon, F.col("longitude") + half_lon
    inner = _piece(F.greatest(west, F.lit(-180.0)), F.least(east, F.lit(180.0)))
    pieces = (F.when(east > 180, F.array(inner, _piece(F.lit(-180.0), east - 360)))
              .when(west < -180, F.array(inner, _piece(west + 360, F.lit(180.0)))).otherwise(F.array(inner)))
    strips = (pixels.where(last > first).select("region_id", F.explode(F.sequence(first, last - 1)).alias("strip"), pieces.alias("p"))
              .select("region_id", "strip", F.inline("p")))
    before = Window.partitionBy("region_id", "strip").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0.0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(-1e9))))
    width = F.cos(F.radians((F.col("strip") + 0.5) * STRIP_DEGREES)) * KM_PER_DEGREE
    burned = (strips.withColumn("new", new).groupBy("region_id")
              .agg((F.sum(F.col("new") * width) * STRIP_DEGREES * KM_PER_DEGREE).alias("burned_km2")))
    return (pixels.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_footprints"), F.sum(F.col("scan") * F.col("track"))
                                            .alias("footprint_km2"))
            .join(burned, "region_id", "left").fillna(0.0, ["burned_km2"]))


def region_activity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected detections of each region on each of the next seven days after the newest detection."""
    daily = regional_detections(spark, base_dir).groupBy("region_id", "acq_date").agg(F.count(F.lit(1)).alias("n"))
    last = daily.agg(F.max("acq_date")).first()[0]
    return forecast_daily(daily, last or dt.date.today())


def forecast_daily(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """(region_id, day, expected) for the week after ``last_day``, from counts (region_id, acq_date, n) up to then.

    A region's level is its mean count a day, in which recent days weigh most; days without a
    row count as zero.  Each weekday scales it by how busy that weekday has been, drawn towards one
    while there is little history.
    """
    known = daily.where(F.col("acq_date") <= F.lit(last_day))
    first = known.agg(F.min("acq_date")).first()[0]
    if first is None:
        return daily.sparkSession.createDataFrame([], "region_id long, day date, expected double")
    days = (last_day - first).days + 1
    weight = F.exp(-F.date_diff(F.lit(last_day), F.col("acq_date")) / LEVEL_DAYS)
    all_weights = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), F.lit(0.0), lambda a, k: a + F.exp(-k / LEVEL_DAYS))
    levels = known.groupBy("region_id").agg((F.sum(weight * F.col("n")) / F.first(all_weights)).alias("level"),
                                            (F.sum("n") / days).alias("mean"))
    of_weekday = (known.groupBy("region_id", F.weekday("acq_date").alias("weekday")).agg(F.sum("n").alias("total")))
    ahead = F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=FORECAST_DAYS))))
    times = days / 7  # how often each weekday has occurred
    factor = (F.coalesce("total", F.lit(0)) / F.col("mean") + WEEKDAY_PRIOR) / (times + WEEKDAY_PRIOR)
    return (levels.select("*", ahead.alias("day")).withColumn("weekday", F.weekday("day"))
            .join(of_weekday, ["region_id", "weekday"], "left")
            .select("region_id", "day", (F.col("level") * factor).alias("expected")))


def forecast_errors(daily: DataFrame, last_days: list[dt.date]) -> dict[str, float]:
    """Mean absolute error a region and day over the weeks after ``last_days``, and that of repeating the week before."""
    sums = {"forecast": 0.0, "last_week": 0.0, "n": 0}
    for last_day in last_days:
        ahead = forecast_daily(daily, last_day)
        actual = daily.withColumnRenamed("acq_date", "day")
        repeated = actual.select("region_id", F.date_add("day", 7).alias("day"), F.col("n").alias("before"))
        found = (ahead.join(actual, ["region_id", "day"], "left").join(repeated, ["region_id", "day"], "left")
                 .fillna(0, ["n", "before"]).agg(F.sum(F.abs(F.col("expected") - F.col("n"))),
                                                 F.sum(F.abs(F.col("before") - F.col("n"))), F.count(F.lit(1))).first())
        for key, value in zip(sums, found):
            sums[key] += value or 0
    return {key: sums[key] / max(sums["n"], 1) for key in ("forecast", "last_week")}
