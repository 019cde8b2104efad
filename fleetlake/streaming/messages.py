"""Telemetry messages as read from the ``telemetry`` topic.

A record carries ``key, value, topic, partition, offset, timestamp,
timestampType``; the value is one JSON frame.  Decoding reuses the dump
decoder: UTF-8 with U+FFFD for invalid bytes, the fixed frame schema, and a
record-level ``decodable`` flag.  The same functions serve a Kafka source, a
file source over landed records, and batch reads of the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from fleetlake.sources.dumps import parsed_frames, utf8_text
from fleetlake.sources.paths import is_file
from fleetlake.sources.tables import utc_timestamps

RECORD_KEYS = ["topic", "partition", "offset"]

# Layout of landed records (Parquet files written from the topic).
LANDED_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()), StructField("value", BinaryType()),
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampNTZType()),
    StructField("timestampType", IntegerType()),
])


# Default bounds on one micro-batch, so that a backlog is worked off in slices
# and no vehicle's share of a batch outgrows one task (also under availableNow).
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 5_000_000
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def message_stream(spark: SparkSession, source: str, path: str | None = None,
                   options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of records.

    ``source="kafka"`` reads the topic (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``; the Kafka connector must
    be on the classpath).  ``source="parquet"`` reads landed record files
    from ``path`` in arrival order.  Micro-batches are capped by default
    (records for Kafka, files for landed records); ``options`` override.
    """
    if source == "kafka":
        opts = {"maxOffsetsPerTrigger": str(DEFAULT_MAX_OFFSETS_PER_TRIGGER)}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(LANDED_RECORD_SCHEMA).options(**(options or {}))
    if path and not path.endswith("/") and is_file(spark, path):
        # A single landed file: stream it through a one-file glob under its folder.
        reader = reader.option("basePath", os.path.dirname(path))
        path = path[:-1] + "[" + path[-1] + "]"
    reader = reader.option("maxFilesPerTrigger",
                           str(max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER))
    return utc_timestamps(reader.parquet(path))


def decode_messages(records: DataFrame) -> DataFrame:
    """Records with ``text`` (decoded value), ``frame``, ``decodable`` and ``value_hash``."""
    text = F.when(F.col("value").isNotNull(), utf8_text(F.col("value")))
    return parsed_frames(records.select(*RECORD_KEYS, "timestamp", text.alias("text"), F.sha2("value", 256).alias("value_hash")))


def undecodable(decoded: DataFrame) -> DataFrame:
    """Records whose value is NULL, empty, not a JSON object, or of the wrong field types."""
    return (decoded.where(~F.col("decodable"))
            .select(*RECORD_KEYS, "timestamp", F.col("text").alias("value")))


def undecodable_messages(records: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset) that cannot be read as a frame."""
    return undecodable(decode_messages(records)).dropDuplicates(RECORD_KEYS)
