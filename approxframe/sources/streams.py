"""Streaming reads of landed Parquet files, always with a declared schema.

A file stream lists its folder, takes files in modification-time order and
feeds ``max_files_per_batch`` of them per micro-batch. The schemas below are
those of the measurement, event and item tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = ("reading_id BIGINT, category STRING, value STRING, site STRING, "
                   "recorded_at TIMESTAMP, ingested_at TIMESTAMP")
TALLY_EVENTS_SCHEMA = "event_id BIGINT, stream_key STRING, event_ts TIMESTAMP, arrival_ts TIMESTAMP, weight BIGINT"
ITEM_HITS_SCHEMA = "hit_id BIGINT, item STRING, weight BIGINT, source STRING, seen_at TIMESTAMP"


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing under ``path``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.parquet(path)
