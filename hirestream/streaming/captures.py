"""Captures read as a stream.

A micro-batch writes only what its own captures say (see ``hirestream.published``).
Which captures were consumed lies in the stream's checkpoint, so a restart goes
on where the last micro-batch ended; one that failed half-way runs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS


def capture_stream(spark: SparkSession, capture_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured responses read as a stream of Parquet files from ``capture_dir``.

    Each capture run should be published as new files (written elsewhere,
    then moved in), so a run's listing and detail captures arrive together.
    """
    reader = spark.readStream.schema(SCHEMAS["fetches"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(capture_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available now through ``handler(batch, batch_id)`` and stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
