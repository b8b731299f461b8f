"""The download log as a stream: alerts for feed days that arrive late or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("scheduled_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType())])
# How many days of later downloads are awaited before a day is judged.
GRACE = "7 days"


def run_late_feed_alerts(spark: SparkSession, log_path: str, path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert to ``path`` for each feed day without a download by the next midnight.

    (feed, scheduled_date, status, first_success_at, attempts): ``status`` is ``late``, or
    ``missing`` if no attempt succeeded.  A day is judged once, when the log has got a week
    further, so that late downloads and all attempts count.  What never arrives is noticed as
    later days do.  The session runs in UTC.
    """
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    days = (reader.parquet(log_path).withColumn("scheduled_at", F.col("scheduled_date").cast("timestamp"))
            .withWatermark("scheduled_at", GRACE).groupBy("feed", F.window("scheduled_at", "1 day").alias("day"))
            .agg(F.min(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("first_success_at"),
                 F.count(F.lit(1)).alias("attempts")))
    midnight = F.col("day.end").cast("timestamp_ntz")
    status = F.when(F.col("first_success_at").isNull(), "missing").when(F.col("first_success_at") > midnight, "late")
    alerts = days.select("feed", F.col("day.start").cast("date").alias("scheduled_date"), status.alias("status"),
                         "first_success_at", "attempts").where("status is not null")
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(path))
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(path)
