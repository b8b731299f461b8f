"""Download-log reports: gaps, daily fetch outcomes, landed-file manifests.

``feed_fetches`` has one row per download attempt.  File-level facts are
aggregated on each side before joining, so a fixed file name fetched on many
days or a file holding many rows costs one row per file in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.plans import sql
from pyrolake.tables import detections, read_table

OK = 200


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_fetches")


def fetch_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled downloads (feed, url, day) that never succeeded, with their attempts."""
    return (_fetches(spark, base_dir)
            .groupBy("feed", "url", "scheduled_date")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("http_status") == OK, 1)).alias("ok"),
                 F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
            .where(F.col("ok") == 0)
            .select("feed", "url", "scheduled_date", "attempts", "last_status"))


FETCH_GAP_REPORT_SQL = """
SELECT feed, url, scheduled_date, count(*) AS attempts,
  arg_max(http_status, fetched_at) AS last_status
FROM feed_fetches GROUP BY ALL HAVING count(*) FILTER (WHERE http_status = 200) = 0
"""


def fetch_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, failures and first arrival per feed and scheduled day."""
    ok = F.col("http_status") == OK
    per_day = (_fetches(spark, base_dir)
               .groupBy("feed", "scheduled_date")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.count(F.when(ok, 1)).alias("successes"),
                    F.min(F.when(ok, F.col("fetched_at"))).alias("first_success_at"),
                    F.sum(F.when(ok, F.col("bytes"))).alias("bytes")))
    return per_day.select(
        "feed", "scheduled_date", "attempts", "successes",
        (F.col("attempts") - F.col("successes")).alias("failures"),
        F.col("first_success_at").cast("timestamp_ntz").alias("first_success_at"),
        (F.to_date("first_success_at") > F.col("scheduled_date")).alias("late"),
        "bytes")


FETCH_RUN_SUMMARY_SQL = """
SELECT feed, scheduled_date, count(*) AS attempts,
  count(*) FILTER (WHERE http_status = 200) AS successes,
  count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
  min(fetched_at) FILTER (WHERE http_status = 200) AS first_success_at,
  CAST(min(fetched_at) FILTER (WHERE http_status = 200) AS DATE) > scheduled_date AS late,
  sum(bytes) FILTER (WHERE http_status = 200) AS bytes
FROM feed_fetches GROUP BY feed, scheduled_date
"""


def _file_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (feed, source_file): rows, acquisition range."""
    return (detections(spark, base_dir)
            .groupBy("feed", "source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("acq_date").alias("min_acq_date"),
                 F.max("acq_date").alias("max_acq_date")))


def _successful_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (feed, file_name) of successful fetches: first day and fetch count."""
    return (_fetches(spark, base_dir).where(F.col("http_status") == OK)
            .groupBy("feed", F.col("file_name").alias("source_file"))
            .agg(F.min("scheduled_date").alias("file_day"), F.count(F.lit(1)).alias("n_fetches")))


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows acquired before the file's fetch day minus one.

    Rows are counted per file and acquisition day first, so that the file's
    day is joined to a few rows per file, however many the file holds.
    """
    files = _successful_files(spark, base_dir).select("feed", "source_file", "file_day")
    rows = (detections(spark, base_dir).groupBy("feed", "source_file", "acq_date")
            .agg(F.count(F.lit(1)).alias("n")))
    joined = rows.join(files, ["feed", "source_file"], "left")
    late = F.col("acq_date") < F.date_sub("file_day", 1)
    return (joined.groupBy("feed", "source_file")
            .agg(F.first("file_day", ignorenulls=True).alias("file_day"),
                 F.sum("n").alias("n_rows"),
                 F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late"),
                 F.min("acq_date").alias("min_acq_date"), F.max("acq_date").alias("max_acq_date"))
            .withColumn("n_late", F.when(F.col("file_day").isNotNull(), F.col("n_late"))))


LATE_ROW_REPORT_SQL = f"""
WITH files AS (SELECT feed, file_name, min(scheduled_date) AS file_day FROM feed_fetches
               WHERE http_status = 200 GROUP BY ALL)
SELECT d.feed, d.source_file, f.file_day, count(*) AS n_rows,
  CASE WHEN f.file_day IS NOT NULL THEN count(*) FILTER (WHERE d.acq_date < f.file_day - 1) END AS n_late,
  min(d.acq_date) AS min_acq_date, max(d.acq_date) AS max_acq_date
FROM ({sql.DETECTIONS}) d LEFT JOIN files f ON f.feed = d.feed AND f.file_name = d.source_file
GROUP BY d.feed, d.source_file, f.file_day
"""


def landing_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, distinct rows, acquisition days and successful fetches."""
    raw = ["latitude", "longitude", "brightness_main", "scan", "track", "acq_date", "acq_time",
           "satellite", "confidence", "version", "brightness_second", "frp", "daynight"]
    distinct_rows = (detections(spark, base_dir)
                     .groupBy("feed", "source_file", *raw).agg(F.count(F.lit(1)).alias("c")))
    per_file = (distinct_rows.groupBy("feed", "source_file")
                .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                     F.count_distinct("acq_date").alias("acq_days")))
    fetched = _successful_files(spark, base_dir).select("feed", "source_file", "n_fetches")
    return (per_file.join(fetched, ["feed", "source_file"], "left")
            .select("feed", "source_file", "n_rows", "n_distinct", "acq_days",
                    F.coalesce("n_fetches", F.lit(0)).alias("n_fetches")))


LANDING_MANIFEST_SQL = f"""
WITH d AS ({sql.DETECTIONS}),
per_file AS (SELECT feed, source_file, count(*) AS n_rows, count(DISTINCT acq_date) AS acq_days
             FROM d GROUP BY ALL),
dist AS (SELECT feed, source_file, count(*) AS n_distinct FROM (
           SELECT DISTINCT feed, source_file, latitude, longitude, brightness_main, scan, track,
             acq_date, acq_time, satellite, confidence, version, brightness_second, frp, daynight
           FROM d) x GROUP BY ALL),
fetched AS (SELECT feed, file_name, count(*) AS n_fetches FROM feed_fetches
            WHERE http_status = 200 GROUP BY ALL)
SELECT p.feed, p.source_file, p.n_rows, q.n_distinct, p.acq_days, coalesce(f.n_fetches, 0) AS n_fetches
FROM per_file p JOIN dist q ON q.feed = p.feed AND q.source_file = p.source_file
LEFT JOIN fetched f ON f.feed = p.feed AND f.file_name = p.source_file
"""


def daily_run_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay of the daily schedule: a day publishes only when both feeds landed.

    A feed's files for a day are the file names of its successful fetches
    scheduled that day; each feed waits for its own files, and a day whose
    download failed publishes nothing rather than re-reading an older file.
    """
    fetches = _fetches(spark, base_dir)
    days = fetches.select("scheduled_date").distinct()
    landed = (fetches.where(F.col("http_status") == OK)
              .select("scheduled_date", "feed", F.col("file_name").alias("source_file"))
              .distinct())
    rows_per_file = _file_rows(spark, base_dir).select("feed", "source_file", "n_rows")
    per_feed = (landed.join(rows_per_file, ["feed", "source_file"], "left")
                .groupBy("scheduled_date")
                .agg(F.sum(F.when(F.col("feed") == "VIIRS", F.coalesce("n_rows", F.lit(0))))
                     .alias("viirs_rows"),
                     F.sum(F.when(F.col("feed") == "MODIS", F.coalesce("n_rows", F.lit(0))))
                     .alias("modis_rows"),
                     F.count(F.when(F.col("feed") == "VIIRS", 1)).alias("viirs_files"),
                     F.count(F.when(F.col("feed") == "MODIS", 1)).alias("modis_files")))
    out = days.join(per_feed, "scheduled_date", "left")
    published = (F.coalesce("viirs_files", F.lit(0)) > 0) & (F.coalesce("modis_files", F.lit(0)) > 0)
    v = F.coalesce("viirs_rows", F.lit(0)).cast("bigint")
    m = F.coalesce("modis_rows", F.lit(0)).cast("bigint")
    return out.select("scheduled_date", v.alias("viirs_rows"), m.alias("modis_rows"),
                      published.alias("published"),
                      F.when(published, v + m).otherwise(F.lit(0).cast("bigint"))
                      .alias("published_rows"))


DAILY_RUN_OUTCOME_SQL = f"""
WITH landed AS (SELECT DISTINCT scheduled_date, feed, file_name FROM feed_fetches WHERE http_status = 200),
rows AS (SELECT feed, source_file, count(*) AS n FROM ({sql.DETECTIONS}) d GROUP BY ALL),
per AS (SELECT l.scheduled_date,
  coalesce(sum(r.n) FILTER (WHERE l.feed = 'VIIRS'), 0) AS viirs_rows,
  coalesce(sum(r.n) FILTER (WHERE l.feed = 'MODIS'), 0) AS modis_rows,
  count(*) FILTER (WHERE l.feed = 'VIIRS') > 0 AND count(*) FILTER (WHERE l.feed = 'MODIS') > 0 AS published
  FROM landed l LEFT JOIN rows r ON r.feed = l.feed AND r.source_file = l.file_name
  GROUP BY l.scheduled_date),
days AS (SELECT DISTINCT scheduled_date FROM feed_fetches)
SELECT d.scheduled_date, CAST(coalesce(p.viirs_rows, 0) AS BIGINT) AS viirs_rows,
  CAST(coalesce(p.modis_rows, 0) AS BIGINT) AS modis_rows, coalesce(p.published, false) AS published,
  CAST(CASE WHEN p.published THEN p.viirs_rows + p.modis_rows ELSE 0 END AS BIGINT) AS published_rows
FROM days d LEFT JOIN per p ON p.scheduled_date = d.scheduled_date
"""
