"""Landed feed text: header checks, typed parsing and the quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.schemas import MODIS, VIIRS, FeedSpec
from pyrolake.session import stored, work_dir
from pyrolake.sources.feed_text import check_headers, classify_lines, quarantine, typed_rows
from pyrolake.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "feed_lines"), read_table(spark, base_dir, "feed_fetches")


def header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed file's header against its feed's expected columns."""
    return check_headers(*_inputs(spark, base_dir))


def _parse(spark: SparkSession, base_dir: str, spec: FeedSpec) -> DataFrame:
    lines, fetches = _inputs(spark, base_dir)
    return typed_rows(classify_lines(lines, fetches, spec), spec)


def parse_viirs_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed VIIRS rows from landed text, columns bound by header name."""
    return _parse(spark, base_dir, VIIRS)


def parse_modis_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed MODIS rows from landed text, columns bound by header name."""
    return _parse(spark, base_dir, MODIS)


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed data line of either feed that fails the declared schema, with the reason.

    The lines are written as a table of their own, which is read back.
    """
    lines, fetches = _inputs(spark, base_dir)
    return stored(quarantine(classify_lines(lines, fetches, VIIRS)).unionByName(
        quarantine(classify_lines(lines, fetches, MODIS))), "quarantine")


def land_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every fetched file in a new batch folder of the raw zone and describe what was landed.

    Executors write one file per fetch, below ``fetch_id=<id>``, so equal file
    names stay apart.  The counts come from the landed files themselves.
    """
    lines, fetches = _inputs(spark, base_dir)
    batch = work_dir(spark, "raw-zone")
    (lines.select("fetch_id", "line_no", "text").repartition("fetch_id")
     .sortWithinPartitions("fetch_id", "line_no").select("fetch_id", "text")
     .write.partitionBy("fetch_id").option("lineSep", "\n").text(batch))
    landed = (spark.read.schema("value string, fetch_id long").option("lineSep", "\n").text(batch)
              .groupBy("fetch_id")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.max("_metadata.file_size").alias("n_bytes")))
    names = lines.groupBy("fetch_id").agg(F.min("file_name").alias("file_name"))
    return (landed.join(names, "fetch_id").join(fetches.select("fetch_id", "feed"), "fetch_id", "left")
            .select("fetch_id", "feed", "file_name", "n_lines", "n_bytes"))


LAND_FEED_FILES_SQL = """
SELECT l.fetch_id, any_value(f.feed) AS feed, min(l.file_name) AS file_name, count(*) AS n_lines,
  CAST(sum(strlen(l.text) + 1) AS BIGINT) AS n_bytes
FROM feed_lines l LEFT JOIN feed_fetches f ON f.fetch_id = l.fetch_id GROUP BY l.fetch_id
"""


def _clean(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^\\x{{FEFF}}', ''), '\\r$', '')"


def _expected(spec: FeedSpec) -> str:
    return "[" + ", ".join(f"'{c}'" for c in spec.raw_columns) + "]"


HEADER_CHECK_SQL = f"""
WITH h AS (SELECT l.fetch_id, l.file_name, {_clean('l.text')} AS header, f.feed
           FROM feed_lines l LEFT JOIN feed_fetches f ON f.fetch_id = l.fetch_id
           WHERE l.line_no = 0),
e AS (SELECT 'VIIRS' AS feed, {_expected(VIIRS)} AS names
      UNION ALL SELECT 'MODIS', {_expected(MODIS)})
SELECT h.fetch_id, h.file_name, h.feed, h.header,
  CASE WHEN string_split(h.header, ',') = e.names THEN 'ok'
       WHEN list_sort(string_split(h.header, ',')) = list_sort(e.names) THEN 'reordered'
       ELSE 'mismatch' END AS status
FROM h LEFT JOIN e ON e.feed = h.feed
"""


def _classified_sql(spec: FeedSpec) -> str:
    """Statement of :func:`classify_lines` for one feed."""
    binds = ",\n  ".join(
        f"CASE WHEN list_position(names, '{c}') > 0 THEN fields[list_position(names, '{c}')] END AS v_{c}"
        for c in spec.raw_columns)
    number_checks = []
    for field in spec.raw_schema.fields:
        kind = field.dataType.simpleString()
        if kind == "double":
            number_checks.append(
                f"(v_{field.name} <> '' AND NOT regexp_full_match(v_{field.name}, "
                f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))")
        elif kind == "int":
            number_checks.append(
                f"(v_{field.name} <> '' AND (NOT regexp_full_match(v_{field.name}, '[+-]?[0-9]+') "
                f"OR TRY_CAST(v_{field.name} AS INTEGER) IS NULL))")
    return f"""
WITH hdr AS (SELECT l.fetch_id, {_clean('l.text')} AS header,
               string_split({_clean('l.text')}, ',') AS names, f.feed
             FROM feed_lines l JOIN feed_fetches f ON f.fetch_id = l.fetch_id WHERE l.line_no = 0),
d AS (SELECT l.fetch_id, l.file_name, l.line_no, l.text, {_clean('l.text')} AS line, h.names, h.header
      FROM feed_lines l JOIN hdr h ON h.fetch_id = l.fetch_id
      WHERE l.line_no > 0 AND h.feed = '{spec.name}'),
k AS (SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
             THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
      FROM d WHERE trim(line) <> '' AND line <> header),
b AS (SELECT *,
  {binds}
  FROM k)
SELECT *, CASE WHEN len(fields) <> {len(spec.raw_columns)} THEN 'field_count'
  WHEN v_acq_date IS NULL OR NOT regexp_full_match(v_acq_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    OR try_strptime(v_acq_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
  WHEN coalesce({' OR '.join(number_checks)}, false) THEN 'bad_number' END AS reason
FROM b
"""


def typed_sql(spec: FeedSpec) -> str:
    """Statement of one feed's good lines as typed rows."""
    cols = []
    for field in spec.raw_schema.fields:
        v = f"NULLIF(v_{field.name}, '')"
        kind = field.dataType.simpleString()
        sql_type = {"double": "DOUBLE", "int": "INTEGER", "date": "DATE"}.get(kind)
        cols.append(f"CAST({v} AS {sql_type}) AS {field.name}" if sql_type else f"{v} AS {field.name}")
    return (f"SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {', '.join(cols)} "
            f"FROM ({_classified_sql(spec)}) c WHERE reason IS NULL")


PARSE_VIIRS_LINES_SQL = typed_sql(VIIRS)
PARSE_MODIS_LINES_SQL = typed_sql(MODIS)
QUARANTINE_BAD_LINES_SQL = " UNION ALL ".join(
    f"SELECT fetch_id, file_name, CAST(line_no AS INTEGER) AS line_no, text, reason "
    f"FROM ({_classified_sql(spec)}) c WHERE reason IS NOT NULL" for spec in (VIIRS, MODIS))
