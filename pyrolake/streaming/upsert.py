"""Feed files merged into the lake as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrolake.plans.lake import upsert_into_lake
from pyrolake.sources.lake import read_lake
from pyrolake.streaming.ingest import normalized_stream


def run_lake_upsert(spark: SparkSession, landing: dict[str, str], lake_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every landed file that is new by detection key, then stop; returns the lake.

    Each micro-batch is one entry in the lake's log of versions, which also remembers the
    batch.  If the job fails after that entry and before its own checkpoint, the restart
    replays the batch and finds it merged already.  Batches rewrite only the days they touch.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_into_lake(batch.sparkSession, lake_path, batch, stream=checkpoint_path, batch_id=batch_id,
                         read_back=False)

    query = (normalized_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_lake(spark, lake_path)
