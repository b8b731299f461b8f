"""Feed normalization jobs: the harmonized table and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.functions.confidence import canonical_viirs_label, modis_confidence_level
from pyrolake.functions.text import decimal_text
from pyrolake.functions.time import acquisition_datetime, timestamp_text
from pyrolake.operators.normalize import (
    harmonize, normalize_modis, normalize_viirs, to_lake_layout, union_by_name,
)
from pyrolake.plans import sql
from pyrolake.schemas import BRIGHTNESS_COLUMNS, LAKE_COLUMNS, MODIS, VIIRS
from pyrolake.session import work_dir
from pyrolake.sources.lake import append_to_lake, read_lake
from pyrolake.tables import read_feed


def harmonized_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw feeds normalized and unioned by name, in lake order (lazy)."""
    return harmonize(read_feed(spark, base_dir, VIIRS).select(*VIIRS.raw_columns),
                     read_feed(spark, base_dir, MODIS).select(*MODIS.raw_columns))


def publish_harmonized(spark: SparkSession, base_dir: str, lake_path: str) -> DataFrame:
    """Append the harmonized rows of both feeds to the lake and read it back.

    Both feeds must be present; a missing feed raises before anything is
    written.  The lake stays typed: appends whose types differ are refused.
    """
    batch = harmonized_rows(spark, base_dir)
    append_to_lake(batch, lake_path)
    return read_lake(spark, lake_path)


def harmonize_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship job: both raw feeds to one typed analysis table in a new lake.

    The lake is created in a fresh folder below the shared checkpoint folder;
    use :func:`publish_harmonized` to append to a lake of your own.
    """
    return publish_harmonized(spark, base_dir, work_dir(spark, "lake"))


HARMONIZE_FEEDS_SQL = sql.HARMONIZED


def acquisition_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each detection's date, HHMM time and the acquisition instant built from them."""
    def part(spec):
        return read_feed(spark, base_dir, spec).select(
            F.lit(spec.name).alias("feed"), "acq_date", "acq_time",
            acquisition_datetime("acq_date", "acq_time").alias("acq_datetime"))
    return part(VIIRS).unionByName(part(MODIS))


ACQUISITION_TIMESTAMP_SQL = f"""
SELECT 'VIIRS' AS feed, acq_date, acq_time, {sql.ACQ_DATETIME} AS acq_datetime FROM viirs_detections
UNION ALL
SELECT 'MODIS', acq_date, acq_time, {sql.ACQ_DATETIME} FROM modis_detections
"""


def confidence_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """MODIS confidence percentages with their level on the VIIRS scale."""
    return read_feed(spark, base_dir, MODIS).select(
        "confidence", modis_confidence_level("confidence").alias("confidence_level"))


CONFIDENCE_LEVEL_SQL = f"SELECT confidence, {sql.MODIS_LEVEL} AS confidence_level FROM modis_detections"


def union_feeds_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized VIIRS rows (lake order) unioned with MODIS rows in their own order.

    Columns are matched by name, so the MODIS side's different order does not
    matter; the result takes the VIIRS order.
    """
    viirs = to_lake_layout(normalize_viirs(read_feed(spark, base_dir, VIIRS)))
    modis = normalize_modis(read_feed(spark, base_dir, MODIS))
    return union_by_name(viirs, modis)


UNION_BY_NAME_SQL = sql.HARMONIZED


def reference_text_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The harmonized rows in the older text-typed lake layout, for parity checks.

    ``acq_datetime`` becomes ``yyyy-MM-dd HH:mm:ss`` text and the four
    brightness bands shortest decimal text (``314.39``, ``300.0``).
    """
    rows = harmonized_rows(spark, base_dir)
    exprs = []
    for name in LAKE_COLUMNS:
        if name in BRIGHTNESS_COLUMNS:
            exprs.append(decimal_text(name).alias(name))
        elif name == "acq_datetime":
            exprs.append(timestamp_text(name).alias(name))
        else:
            exprs.append(F.col(name))
    return rows.select(*exprs)


def dedupe_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalized rows with the number of input rows behind each.

    Repeats come from files read twice and from overlapping 24-hour windows;
    ``source_file`` is not part of a row, so a detection landed in two files
    counts once.  The count is a partial aggregate, combined map-side before
    the shuffle.
    """
    return harmonized_rows(spark, base_dir).groupBy(*LAKE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))


DEDUPE_DETECTIONS_SQL = f"""
SELECT {', '.join(LAKE_COLUMNS)}, count(*) AS copies FROM ({sql.HARMONIZED}) h
GROUP BY ALL
"""


def viirs_label_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw VIIRS confidence spelling, its canonical level and its row count."""
    return (read_feed(spark, base_dir, VIIRS)
            .groupBy(F.col("confidence").alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_label", canonical_viirs_label("raw_label").alias("canonical"), "rows"))


VIIRS_LABEL_CANONICAL_SQL = f"""
SELECT confidence AS raw_label, {sql.VIIRS_LEVEL} AS canonical, count(*) AS rows
FROM viirs_detections GROUP BY confidence
"""


def map_thinning_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                        seed: int = 20240601) -> DataFrame:
    """A reproducible Bernoulli sample of the harmonized rows for map display.

    Each row is kept with probability ``fraction``, by a hash of the seed and
    its place in the input files: however Spark splits the files, the same seed
    gives the same sample.  Sampling runs inside the scan stage, with no shuffle.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    chosen = F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40))
    return harmonize(*(read_feed(spark, base_dir, spec).where(chosen).select(*spec.raw_columns)
                       for spec in (VIIRS, MODIS)))


def single_file_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the harmonized table as one header CSV file and describe what was written.

    Returns one row: data files written, header lines across them and data lines.
    """
    from pyrolake.sources.csv import describe_csv_folder, write_csv

    path = work_dir(spark, "single-file")
    write_csv(harmonized_rows(spark, base_dir), path, mode="errorifexists", single_file=True)
    return describe_csv_folder(spark, path, ",".join(LAKE_COLUMNS))


SINGLE_FILE_OUTPUT_SQL = f"""
SELECT CAST(1 AS BIGINT) AS part_files, CAST(1 AS BIGINT) AS header_lines, count(*) AS data_rows
FROM ({sql.HARMONIZED}) h
"""


REFERENCE_TEXT_LAYOUT_SQL = f"""
SELECT latitude, longitude, CAST(bright_ti4 AS VARCHAR) AS bright_ti4, scan, track, satellite,
  confidence_level, version, CAST(bright_ti5 AS VARCHAR) AS bright_ti5, frp, daynight,
  strftime(acq_datetime, '%Y-%m-%d %H:%M:%S') AS acq_datetime,
  CAST(brightness AS VARCHAR) AS brightness, CAST(bright_t31 AS VARCHAR) AS bright_t31
FROM ({sql.HARMONIZED}) h
"""
