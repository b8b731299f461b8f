"""Incremental ingest: landed CSV files of both feeds, normalized into a lake as they arrive.

Each feed's landing folder is a file stream with the feed's declared schema
(header checked, malformed values fail).  Both streams are normalized,
unioned by name and appended to a Parquet lake of their own; the checkpoint
records which files were read, so a restart resumes without repeats and a
late feed's files are picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrolake.operators.normalize import normalize, to_lake_layout, union_by_name
from pyrolake.schemas import LAKE_SCHEMA, MODIS, VIIRS
from pyrolake.sources.csv import stream_csv


def normalized_stream(spark: SparkSession, landing: dict[str, str],
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds' landing folders as one stream in the lake layout.

    ``landing`` maps feed name (VIIRS, MODIS) to its landing folder.
    """
    feeds = (normalize(stream_csv(spark, landing[spec.name], spec.raw_schema, max_files_per_trigger), spec)
             for spec in (VIIRS, MODIS))
    return union_by_name(*map(to_lake_layout, feeds))


def run_incremental_ingest(spark: SparkSession, landing: dict[str, str], lake_path: str,
                           checkpoint_path: str) -> DataFrame:
    """Process every file available now in both landing folders, then stop.

    The lake path must not be shared with batch appends: the file sink keeps its own
    commit log there.  Returns the lake as read back.
    """
    query = (normalized_stream(spark, landing).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start(lake_path))
    query.awaitTermination()
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path)
