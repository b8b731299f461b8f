"""Access to the input tables: one Parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyrolake.functions.confidence import canonical_viirs_label, modis_confidence_level
from pyrolake.schemas import MODIS, VIIRS, FeedSpec

FEED_TABLES = {"VIIRS": "viirs_detections", "MODIS": "modis_detections"}


class MissingTableError(FileNotFoundError):
    """A required input table is absent."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; a missing table raises :class:`MissingTableError`."""
    path = table_path(base_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(path) from exc
        raise


def read_feed(spark: SparkSession, base_dir: str, spec: FeedSpec) -> DataFrame:
    """Raw rows of one feed (13 raw columns plus ``source_file``)."""
    return read_table(spark, base_dir, FEED_TABLES[spec.name])


def feed_detections(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One feed's raw rows in the common long layout used by analyses.

    Columns: feed, latitude, longitude, brightness_main, brightness_second,
    scan, track, acq_date, acq_time, satellite, confidence (as text),
    level (common scale), version, frp, daynight, source_file.
    """
    level = (modis_confidence_level("confidence") if spec.confidence_is_percent
             else canonical_viirs_label("confidence"))
    return df.select(
        F.lit(spec.name).alias("feed"), "latitude", "longitude",
        F.col(spec.main_band).alias("brightness_main"),
        F.col(spec.second_band).alias("brightness_second"),
        "scan", "track", "acq_date", "acq_time", "satellite",
        F.col("confidence").cast("string").alias("confidence"), level.alias("level"),
        "version", "frp", "daynight", "source_file",
    )


def detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of both feeds, repeats included, in the common long layout."""
    return feed_detections(read_feed(spark, base_dir, VIIRS), VIIRS).unionByName(
        feed_detections(read_feed(spark, base_dir, MODIS), MODIS))
