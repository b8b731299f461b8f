"""Detection activity analyses over both feeds: daily counts, grid cells, quality.

All of them start from :func:`pyrolake.tables.detections` (every raw row of
both feeds, repeats included) and are plain aggregations, so Spark combines
partial aggregates inside each scan task before shuffling; a hot day, cell or
repeated detection never travels as raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolake.functions.confidence import LABEL_SPELLINGS, unicode_trim
from pyrolake.functions.geo import grid_cell, valid_coordinates
from pyrolake.plans import sql
from pyrolake.session import work_dir
from pyrolake.tables import FEED_TABLES, detections


def placed_cells(df: DataFrame) -> DataFrame:
    """Rows with valid coordinates, tagged with their 0.1-degree cell."""
    return (df.where(valid_coordinates())
            .withColumns({"cell_lat": grid_cell("latitude"), "cell_lon": grid_cell("longitude")}))


def daily_detection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections and fire radiative power per acquisition day, feed and day/night flag."""
    return (detections(spark, base_dir)
            .groupBy("acq_date", "feed", "daynight")
            .agg(F.count(F.lit(1)).alias("n_detections"),
                 F.sum("frp").alias("total_frp"), F.max("frp").alias("max_frp")))


DAILY_DETECTION_COUNTS_SQL = f"""
SELECT acq_date, feed, daynight, count(*) AS n_detections, sum(frp) AS total_frp,
  max(frp) AS max_frp
FROM ({sql.DETECTIONS}) d GROUP BY acq_date, feed, daynight
"""


def grid_hotspots_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per day on the 0.1-degree grid, with high-confidence counts."""
    return (placed_cells(detections(spark, base_dir))
            .groupBy("acq_date", "cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("n_detections"),
                 F.count(F.when(F.col("level") == "high", 1)).alias("n_high"),
                 F.sum("frp").alias("total_frp"), F.max("frp").alias("max_frp")))


GRID_HOTSPOTS_DAILY_SQL = f"""
SELECT acq_date, {sql.cell('latitude')} AS cell_lat, {sql.cell('longitude')} AS cell_lon,
  count(*) AS n_detections, count(*) FILTER (WHERE level = 'high') AS n_high,
  sum(frp) AS total_frp, max(frp) AS max_frp
FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS}
GROUP BY ALL
"""


def top_frp_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most intense detections of each day and feed.

    Ordered by frp descending, then latitude, longitude and acq_time
    ascending with NULLs last (satellite breaks any remaining tie).  The
    ``row_number() <= k`` filter lets Spark keep only ``k`` rows per group in
    each task before the shuffle.
    """
    order = Window.partitionBy("acq_date", "feed").orderBy(
        F.col("frp").desc(), F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(), F.col("acq_time").asc_nulls_last(),
        F.col("satellite").asc_nulls_last())
    return (detections(spark, base_dir).where(F.col("frp").isNotNull())
            .select("acq_date", "feed", "latitude", "longitude", "acq_time", "satellite", "frp")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("acq_date", "feed", "rank", "latitude", "longitude", "acq_time",
                    "satellite", "frp"))


TOP_FRP_PER_DAY_SQL = f"""
SELECT acq_date, feed, rank, latitude, longitude, acq_time, satellite, frp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY acq_date, feed ORDER BY frp DESC,
    latitude ASC NULLS LAST, longitude ASC NULLS LAST, acq_time ASC NULLS LAST,
    satellite ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({sql.DETECTIONS}) d WHERE frp IS NOT NULL) t
WHERE rank <= 10
"""


def confidence_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each confidence level per day and feed, on the common scale."""
    per_level = (detections(spark, base_dir)
                 .groupBy("acq_date", "feed", "level")
                 .agg(F.count(F.lit(1)).alias("n_detections")))
    day_total = F.sum("n_detections").over(Window.partitionBy("acq_date", "feed"))
    return per_level.withColumn("share", F.col("n_detections") / day_total)


CONFIDENCE_MIX_DAILY_SQL = f"""
SELECT acq_date, feed, level, n_detections,
  n_detections / sum(n_detections) OVER (PARTITION BY acq_date, feed) AS share
FROM (SELECT acq_date, feed, level, count(*) AS n_detections FROM ({sql.DETECTIONS}) d
      GROUP BY ALL) t
"""


def persistent_hotspot_cells(spark: SparkSession, base_dir: str, min_days: int = 10) -> DataFrame:
    """Grid cells detected on at least ``min_days`` distinct days."""
    per_day = (placed_cells(detections(spark, base_dir))
               .groupBy("cell_lat", "cell_lon", "acq_date")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_detections"),
                 F.min("acq_date").alias("first_day"), F.max("acq_date").alias("last_day"))
            .where(F.col("n_days") >= min_days))


PERSISTENT_HOTSPOT_CELLS_SQL = f"""
SELECT {sql.cell('latitude')} AS cell_lat, {sql.cell('longitude')} AS cell_lon,
  count(DISTINCT acq_date) AS n_days, count(*) AS n_detections,
  min(acq_date) AS first_day, max(acq_date) AS last_day
FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS}
GROUP BY ALL HAVING count(DISTINCT acq_date) >= 10
"""


def cell_fire_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive burning days per grid cell.

    Rows are first reduced to one row per (cell, day); the window then only
    orders a cell's days, so its size is bounded by the number of days.
    """
    per_day = (placed_cells(detections(spark, base_dir))
               .groupBy("cell_lat", "cell_lon", "acq_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("frp")))
    seq = F.row_number().over(Window.partitionBy("cell_lat", "cell_lon").orderBy("acq_date"))
    islands = per_day.withColumn("island", F.date_sub("acq_date", seq))
    return (islands.groupBy("cell_lat", "cell_lon", "island")
            .agg(F.min("acq_date").alias("episode_start"), F.max("acq_date").alias("episode_end"),
                 F.sum("n").alias("n_detections"), F.sum("frp").alias("total_frp"))
            .select("cell_lat", "cell_lon", "episode_start", "episode_end",
                    (F.datediff("episode_end", "episode_start") + 1).cast("int").alias("n_days"),
                    "n_detections", "total_frp"))


CELL_FIRE_EPISODES_SQL = f"""
WITH per_day AS (
  SELECT {sql.cell('latitude')} AS cell_lat, {sql.cell('longitude')} AS cell_lon, acq_date,
    count(*) AS n, sum(frp) AS frp
  FROM ({sql.DETECTIONS}) d WHERE {sql.VALID_COORDS} GROUP BY ALL),
islands AS (
  SELECT *, acq_date - CAST(row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY acq_date)
    AS INTEGER) AS island FROM per_day)
SELECT cell_lat, cell_lon, min(acq_date) AS episode_start, max(acq_date) AS episode_end,
  CAST(max(acq_date) - min(acq_date) + 1 AS INTEGER) AS n_days, sum(n) AS n_detections,
  sum(frp) AS total_frp
FROM islands GROUP BY cell_lat, cell_lon, island
"""


def frp_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of frp per day and feed.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    work is partial-aggregated per task; its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("frp", [0.5, 0.9, 0.99], accuracy)
    return (detections(spark, base_dir).where(F.col("frp").isNotNull())
            .groupBy("acq_date", "feed")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("acq_date", "feed", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def distinct_cells_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct burning 0.1-degree cells per day (HyperLogLog++)."""
    cell_key = F.concat_ws(":", "cell_lat", "cell_lon")
    return (placed_cells(detections(spark, base_dir))
            .groupBy("acq_date")
            .agg(F.approx_count_distinct(cell_key, rsd).cast("double").alias("est_cells")))


def heavy_hitter_cells_approx(spark: SparkSession, base_dir: str,
                              share: float = 0.005) -> DataFrame:
    """Grid cells holding at least ``share`` of all placed detections.

    The per-cell counts are exact: the grid has at most 3600 x 1801 cells, so
    each task's partial aggregate is bounded by the grid size, not by the
    data.  The total is a scalar subquery over the same aggregate.
    """
    counts = (placed_cells(detections(spark, base_dir))
              .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share))


def cross_file_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections delivered in more than one landed file."""
    ident = ["feed", "satellite", "latitude", "longitude", "acq_date", "acq_time"]
    per_file = (detections(spark, base_dir).groupBy(*ident, "source_file")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy(*ident)
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_rows"))
            .where(F.col("n_files") >= 2))


CROSS_FILE_REPEATS_SQL = f"""
SELECT feed, satellite, latitude, longitude, acq_date, acq_time,
  count(DISTINCT source_file) AS n_files, count(*) AS n_rows
FROM ({sql.DETECTIONS}) d GROUP BY ALL HAVING count(DISTINCT source_file) >= 2
"""

# Rule names in report order.
RULES = ("lat_range", "lon_range", "bad_time", "bad_confidence", "bad_daynight", "bad_frp",
         "missing_band")


def rule_checks(df: DataFrame) -> dict[str, F.Column]:
    """Boolean violation flag per rule for rows in the common long layout."""
    t = F.col("acq_time")
    modis_conf = F.col("confidence").cast("int")
    viirs_key = F.lower(unicode_trim("confidence"))
    return {
        "lat_range": F.coalesce(~F.col("latitude").between(-90.0, 90.0), F.lit(True)),
        "lon_range": F.coalesce(~F.col("longitude").between(-180.0, 180.0), F.lit(True)),
        "bad_time": F.coalesce((t < 0) | (t > 2359) | (t % 100 >= 60), F.lit(True)),
        "bad_confidence": F.when(
            F.col("feed") == "MODIS",
            F.coalesce(~modis_conf.between(0, 100), F.lit(True))).otherwise(
            F.coalesce(~viirs_key.isin(*LABEL_SPELLINGS), F.lit(True))),
        "bad_daynight": F.coalesce(~F.col("daynight").isin("D", "N"), F.lit(True)),
        "bad_frp": F.coalesce(F.col("frp") < 0, F.lit(True)),
        "missing_band": F.col("brightness_main").isNull() | F.col("brightness_second").isNull(),
    }


def flag_violations(df: DataFrame) -> DataFrame:
    """Adds ``violations``: the names of the rules a row breaks (empty when clean)."""
    checks = rule_checks(df)
    names = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]))
    return df.withColumn("violations", names)


def validate_detections(spark: SparkSession, base_dir: str, tables_path: str | None = None) -> DataFrame:
    """Rule violations per feed and rule, zero counts included.

    All rows are written below ``tables_path``, those that pass every rule to ``passes=true`` and
    the others, with the names of the rules they break, to ``passes=false``.  By default
    that is a new folder ``validated-detections-...`` below the session's checkpoint folder.
    """
    path = tables_path or work_dir(spark, "validated-detections")
    flagged = flag_violations(detections(spark, base_dir)).withColumn("passes", F.size("violations") == 0)
    flagged.write.partitionBy("passes").parquet(path)
    broken = [F.count(F.when(F.array_contains("violations", rule), 1)).alias(rule) for rule in RULES]
    counts = (spark.read.schema(flagged.schema).parquet(path).groupBy("feed")
              .agg(F.count(F.lit(1)).alias("total_rows"), *broken))
    found = spark.createDataFrame([(name,) for name in FEED_TABLES], "feed string").join(counts, "feed", "left").fillna(0)
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in RULES]))
    return found.select("feed", rules.alias("r"), "total_rows").select("feed", "r.rule", "r.violations", "total_rows")


VALIDATE_DETECTIONS_SQL = f"""
WITH d AS ({sql.DETECTIONS}),
flags AS (
  SELECT feed,
    coalesce(NOT latitude BETWEEN -90 AND 90, true) AS lat_range,
    coalesce(NOT longitude BETWEEN -180 AND 180, true) AS lon_range,
    coalesce(acq_time < 0 OR acq_time > 2359 OR acq_time % 100 >= 60, true) AS bad_time,
    CASE WHEN feed = 'MODIS' THEN coalesce(NOT CAST(confidence AS INTEGER) BETWEEN 0 AND 100, true)
      ELSE coalesce(NOT lower(regexp_replace(confidence,
        '^[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+|[\\x{{09}}-\\x{{0D}}\\x{{85}}\\p{{Z}}]+$', '', 'g'))
        IN ('low', 'nominal', 'high', 'l', 'n', 'h'), true) END AS bad_confidence,
    coalesce(NOT daynight IN ('D', 'N'), true) AS bad_daynight,
    coalesce(frp < 0, true) AS bad_frp,
    brightness_main IS NULL OR brightness_second IS NULL AS missing_band
  FROM d),
feeds AS (SELECT * FROM (VALUES ('VIIRS'), ('MODIS')) v(feed)),
rules AS (SELECT * FROM (VALUES ('lat_range'), ('lon_range'), ('bad_time'), ('bad_confidence'),
  ('bad_daynight'), ('bad_frp'), ('missing_band')) r(rule)),
long AS (
  UNPIVOT flags ON lat_range, lon_range, bad_time, bad_confidence, bad_daynight, bad_frp,
    missing_band INTO NAME rule VALUE broken)
SELECT f.feed, r.rule,
  (SELECT count(*) FROM long l WHERE l.feed = f.feed AND l.rule = r.rule AND l.broken) AS violations,
  (SELECT count(*) FROM d WHERE d.feed = f.feed) AS total_rows
FROM feeds f CROSS JOIN rules r
"""
