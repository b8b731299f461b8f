"""Detections of both feeds as a stream: repeats dropped, and alerts for hot grid cells.

Feeds deliver rows up to eight days late.  Each feed has its own watermark, which lags nine
days behind its newest row, and the slower feed's counts.  So no late row is lost, and state
older than that is forgotten.  Results are appended to a Parquet folder once, also after a
restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.functions.geo import grid_cell, valid_coordinates
from pyrolake.functions.time import acquisition_datetime
from pyrolake.schemas import MODIS, VIIRS
from pyrolake.sources.csv import stream_csv
from pyrolake.tables import feed_detections

LATENESS = "9 days"
IDENTITY = ("feed", "satellite", "latitude", "longitude", "acq_date", "acq_time")
ALERT_DETECTIONS = 25


def detection_stream(spark: SparkSession, landing: dict[str, str], event_time: Column,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of both landing folders in the common long layout, with ``event_time`` and its watermark.

    ``landing`` maps feed name (VIIRS, MODIS) to its landing folder.
    """
    feeds = []
    for spec in (VIIRS, MODIS):
        rows = stream_csv(spark, landing[spec.name], spec.raw_schema, max_files_per_trigger)
        feeds.append(feed_detections(rows.withColumn("source_file", F.col("_metadata.file_path")), spec)
                     .withColumn("event_time", event_time.cast("timestamp")).withWatermark("event_time", LATENESS))
    return feeds[0].unionByName(feeds[1])


def _append(rows: DataFrame, path: str, checkpoint_path: str) -> DataFrame:
    """Run the stream over all files available now; returns what its folder then holds."""
    query = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(path))
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_deduplication(spark: SparkSession, landing: dict[str, str], path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one row of each new detection to ``path``, however often the feeds deliver it.

    A detection is told by feed, satellite, position, date and time (NULLs equal).  Of rows
    that differ otherwise, any one is kept.
    """
    rows = detection_stream(spark, landing, F.col("acq_date"), max_files_per_trigger)
    return _append(rows.dropDuplicatesWithinWatermark(list(IDENTITY)).select(
        *IDENTITY, "brightness_main", "brightness_second", "scan", "track", "confidence", "version", "frp",
        "daynight"), path, checkpoint_path)


def run_hot_cell_alerts(spark: SparkSession, landing: dict[str, str], path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for each 0.1-degree cell with 25 detections or more in six hours.

    Windows begin at 00, 06, 12 and 18 UTC, in a session that runs in UTC.  An alert is
    written once, when no more rows can come for its window, and so has the final count.
    Rows without a time or a valid position are left out.
    """
    rows = detection_stream(spark, landing, acquisition_datetime("acq_date", "acq_time"), max_files_per_trigger)
    counts = (rows.where(valid_coordinates() & F.col("event_time").isNotNull())
              .groupBy(F.window("event_time", "6 hours").alias("window"), grid_cell("latitude").alias("cell_lat"),
                       grid_cell("longitude").alias("cell_lon")).agg(F.count(F.lit(1)).alias("n_detections")))
    return _append(counts.where(F.col("n_detections") >= ALERT_DETECTIONS).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"), "cell_lat", "cell_lon", "n_detections"),
        path, checkpoint_path)
