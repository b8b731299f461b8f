"""Regional activity: detections attributed to named areas for risk reporting.

A detection counts in every region whose box holds it (boxes overlap and
nest).  Attribution is a tiled join (see
:mod:`pyrolake.operators.regions`); everything after it aggregates
(region, day) partials, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.operators.regions import attribute_to_areas, attribute_to_regions, region_roots
from pyrolake.plans import sql
from pyrolake.tables import detections, read_table


def regional_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every detection row of both feeds paired with each region holding it."""
    rows = detections(spark, base_dir).select(
        "feed", "latitude", "longitude", "acq_date", "frp", "daynight", "scan", "track")
    return attribute_to_regions(rows, read_table(spark, base_dir, "regions"))


REGIONAL = f"""
SELECT r.region_id, d.* FROM ({sql.DETECTIONS}) d JOIN regions r ON {sql.IN_BOX}
"""


def region_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections, per-feed counts and total frp per region and day."""
    return (regional_detections(spark, base_dir)
            .groupBy("region_id", "acq_date")
            .agg(F.count(F.lit(1)).alias("n_detections"),
                 F.count(F.when(F.col("feed") == "VIIRS", 1)).alias("n_viirs"),
                 F.count(F.when(F.col("feed") == "MODIS", 1)).alias("n_modis"),
                 F.sum("frp").alias("total_frp")))


REGION_DAILY_ACTIVITY_SQL = f"""
SELECT region_id, acq_date, count(*) AS n_detections,
  count(*) FILTER (WHERE feed = 'VIIRS') AS n_viirs, count(*) FILTER (WHERE feed = 'MODIS') AS n_modis,
  sum(frp) AS total_frp
FROM ({REGIONAL}) x GROUP BY region_id, acq_date
"""


def _rank_order() -> tuple:
    return ((F.col("n_detections") > 0).desc(), F.col("total_frp").desc(),
            F.col("region_id").asc())


def region_risk_ranking(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` regions by total frp over the whole period.

    Regions without detections rank below all others with total_frp 0; ties
    go to the smaller region_id.
    """
    # An exact decimal sum makes the ranking independent of summation order.
    exact_frp = F.sum(F.col("frp").cast("decimal(38,10)")).cast("double")
    totals = (regional_detections(spark, base_dir)
              .groupBy("region_id")
              .agg(exact_frp.alias("total_frp"), F.count(F.lit(1)).alias("n_detections"),
                   F.countDistinct("acq_date").alias("active_days")))
    ranked = (read_table(spark, base_dir, "regions").select("region_id", "name")
              .join(totals, "region_id", "left")
              .select("region_id", "name",
                      F.coalesce("total_frp", F.lit(0.0)).alias("total_frp"),
                      F.coalesce("n_detections", F.lit(0)).alias("n_detections"),
                      F.coalesce("active_days", F.lit(0)).alias("active_days"))
              .orderBy(*_rank_order())
              .limit(top))
    order = Window.orderBy(*_rank_order())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "region_id",
                         "name", "total_frp", "n_detections", "active_days")


REGION_RISK_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_detections > 0 DESC, total_frp DESC, region_id) AS INTEGER)
  AS rank, region_id, name, total_frp, n_detections, active_days
FROM (
  SELECT r.region_id, r.name,
    coalesce(CAST(sum(CAST(x.frp AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_frp, count(x.region_id) AS n_detections,
    count(DISTINCT x.acq_date) AS active_days
  FROM regions r LEFT JOIN ({REGIONAL}) x ON x.region_id = r.region_id
  GROUP BY r.region_id, r.name) t
ORDER BY rank LIMIT 20
"""


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return (regional_detections(spark, base_dir)
            .groupBy("region_id", "acq_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("frp")))


def rolling_region_activity_7d(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day detection count and frp per region and day.

    Each (region, day) partial is spread over the ``days`` windows that
    contain it and summed again, so days without detections inside a window
    are covered without a dense calendar.
    """
    daily = _daily(spark, base_dir)
    last_day = detections(spark, base_dir).agg(F.max("acq_date")).scalar()
    spread = daily.select("region_id", "n", "frp",
                          F.explode(F.sequence(F.col("acq_date"),
                                               F.date_add("acq_date", days - 1))).alias("day"))
    return (spread.where(F.col("day") <= last_day)
            .groupBy("region_id", "day")
            .agg(F.sum("n").alias("n_7d"), F.sum("frp").alias("frp_7d")))


ROLLING_REGION_ACTIVITY_7D_SQL = f"""
WITH daily AS (SELECT region_id, acq_date, count(*) AS n, sum(frp) AS frp FROM ({REGIONAL}) x
               GROUP BY ALL),
bounds AS (SELECT min(acq_date) AS lo, max(acq_date) AS hi FROM ({sql.DETECTIONS}) d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT region_id, day, sum(n) AS n_7d, sum(frp) AS frp_7d
FROM days JOIN daily ON daily.acq_date BETWEEN day - 6 AND day
GROUP BY region_id, day
"""


def day_night_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, night and unknown passes per region, with the night share."""
    counts = (regional_detections(spark, base_dir)
              .groupBy("region_id")
              .agg(F.count(F.when(F.col("daynight") == "D", 1)).alias("n_day"),
                   F.count(F.when(F.col("daynight") == "N", 1)).alias("n_night"),
                   F.count(F.when(~F.coalesce(F.col("daynight").isin("D", "N"), F.lit(False)), 1))
                   .alias("n_unknown")))
    both = F.col("n_day") + F.col("n_night")
    return counts.withColumn("night_share",
                             F.when(both > 0, F.col("n_night") / both).cast("double"))


DAY_NIGHT_SPLIT_SQL = f"""
SELECT region_id, n_day, n_night, n_unknown,
  CASE WHEN n_day + n_night > 0 THEN n_night / (n_day + n_night) END AS night_share
FROM (SELECT region_id, count(*) FILTER (WHERE daynight = 'D') AS n_day,
  count(*) FILTER (WHERE daynight = 'N') AS n_night,
  count(*) FILTER (WHERE daynight IS NULL OR daynight NOT IN ('D', 'N')) AS n_unknown
  FROM ({REGIONAL}) x GROUP BY region_id) t
"""


def region_activity_anomaly(spark: SparkSession, base_dir: str, history: int = 28,
                            min_count: int = 10, z_min: float = 3.0) -> DataFrame:
    """Region-days far above the region's recent normal.

    Mean and population standard deviation of the daily count over the
    previous ``history`` days (days without detections count as 0) come from
    the window sums S = sum(n) and Q = sum(n^2) over the region's sparse daily
    rows; ``history * Q - S^2`` is exact integer arithmetic, so a flat
    history gives a standard deviation of exactly 0.
    """
    daily = _daily(spark, base_dir).withColumn("ord", F.unix_date("acq_date"))
    first_day = detections(spark, base_dir).agg(F.min("acq_date")).scalar()
    w = Window.partitionBy("region_id").orderBy("ord").rangeBetween(-history, -1)
    exact = F.col("n").cast("decimal(18,0)")  # squares of large counts exceed a long
    s = F.coalesce(F.sum(exact).over(w), F.lit(0)).cast("decimal(18,0)")
    q = F.coalesce(F.sum(exact * exact).over(w), F.lit(0)).cast("decimal(36,0)")
    stats = (daily.withColumns({"s": s, "q": q})
             .where(F.col("ord") - history >= F.unix_date(first_day))
             .where(F.col("n") >= min_count))
    mean = F.col("s").cast("double") / F.lit(float(history))
    stddev = F.sqrt((F.lit(history) * F.col("q") - F.col("s") * F.col("s")).cast("double")) \
        / F.lit(float(history))
    out = stats.select("region_id", F.col("acq_date").alias("day"), "n",
                       mean.alias("mean"), stddev.alias("stddev"))
    z = F.when(F.col("stddev") > 0, (F.col("n") - F.col("mean")) / F.col("stddev"))
    return (out.withColumn("z", z)
            .where((F.col("z") >= z_min) | ((F.col("stddev") == 0) & (F.col("n") > F.col("mean")))))


REGION_ACTIVITY_ANOMALY_SQL = f"""
WITH daily AS (SELECT region_id, acq_date, count(*) AS n FROM ({REGIONAL}) x GROUP BY ALL),
bounds AS (SELECT min(acq_date) AS lo, max(acq_date) AS hi FROM ({sql.DETECTIONS}) d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
grid AS (SELECT r.region_id, days.day, coalesce(daily.n, 0) AS n
         FROM regions r CROSS JOIN days LEFT JOIN daily
         ON daily.region_id = r.region_id AND daily.acq_date = days.day),
stats AS (SELECT region_id, day, n,
  avg(n) OVER w AS mean, stddev_pop(n) OVER w AS stddev, count(*) OVER w AS k
  FROM grid WINDOW w AS (PARTITION BY region_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT region_id, day, n, mean, stddev,
  CASE WHEN stddev > 0 THEN (n - mean) / stddev END AS z
FROM stats WHERE k = 28 AND n >= 10
  AND ((stddev > 0 AND (n - mean) / stddev >= 3) OR (stddev = 0 AND n > mean))
"""


def pixel_footprint_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed pixel footprints (scan x track km^2) per region and day, an upper bound."""
    return (regional_detections(spark, base_dir)
            .groupBy("region_id", "acq_date")
            .agg(F.sum(F.col("scan") * F.col("track")).alias("footprint_km2"),
                 F.count(F.lit(1)).alias("n_detections")))


PIXEL_FOOTPRINT_AREA_SQL = f"""
SELECT region_id, acq_date, sum(scan * track) AS footprint_km2, count(*) AS n_detections
FROM ({REGIONAL}) x GROUP BY region_id, acq_date
"""


def region_first_fire(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day with detections per region, and the first day's count."""
    return (_daily(spark, base_dir)
            .groupBy("region_id")
            .agg(F.min("acq_date").alias("first_day"),
                 F.min_by("n", "acq_date").alias("n_first_day"),
                 F.max("acq_date").alias("last_day")))


REGION_FIRST_FIRE_SQL = f"""
WITH daily AS (SELECT region_id, acq_date, count(*) AS n FROM ({REGIONAL}) x GROUP BY ALL)
SELECT region_id, min(acq_date) AS first_day, arg_min(n, acq_date) AS n_first_day,
  max(acq_date) AS last_day
FROM daily GROUP BY region_id
"""


def region_hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per top-level region, counting its own box and every descendant's.

    A row inside several boxes of one hierarchy counts once for its root: the
    boxes are grouped by root before the tiled join.
    """
    regions = read_table(spark, base_dir, "regions")
    roots = region_roots(regions)
    boxes = (regions.join(roots, "region_id")
             .select("root_id", "min_lat", "max_lat", "min_lon", "max_lon"))
    rows = detections(spark, base_dir).select("latitude", "longitude")
    counts = (attribute_to_areas(rows, boxes, "root_id")
              .groupBy("root_id").agg(F.count(F.lit(1)).alias("n_detections")))
    members = roots.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_regions"))
    return (members.join(counts, "root_id", "left")
            .select("root_id", "n_regions",
                    F.coalesce("n_detections", F.lit(0)).alias("n_detections")))


REGION_HIERARCHY_ROLLUP_SQL = f"""
WITH RECURSIVE walk(region_id, node, depth) AS (
  SELECT region_id, region_id, 0 FROM regions
  UNION ALL
  SELECT w.region_id, p.region_id, w.depth + 1
  FROM walk w JOIN regions c ON c.region_id = w.node JOIN regions p ON p.region_id = c.parent_id
  WHERE w.depth < 64),
roots AS (SELECT region_id, arg_max(node, depth) AS root_id FROM walk GROUP BY region_id),
d AS (SELECT row_number() OVER () AS rid, latitude, longitude FROM ({sql.DETECTIONS}) x),
hits AS (SELECT DISTINCT ro.root_id, d.rid FROM d JOIN regions r ON {sql.IN_BOX}
         JOIN roots ro ON ro.region_id = r.region_id)
SELECT t.root_id, t.n_regions, coalesce(h.n, 0) AS n_detections
FROM (SELECT root_id, count(*) AS n_regions FROM roots GROUP BY root_id) t
LEFT JOIN (SELECT root_id, count(*) AS n FROM hits GROUP BY root_id) h ON h.root_id = t.root_id
"""
