"""Time chunks for per-vehicle sequential work.

Journeys, fuel baselines and counter checks walk each vehicle's frames in
time order.  Partitioning those windows by vehicle alone would put the whole
history of the busiest vehicle into one task, so every sequential operator
here partitions by (vehicle, time chunk) instead and passes a small carry --
one summary row per chunk -- from each chunk to the next.  A chunk's task
then holds at most one chunk of one vehicle, whatever the skew, and only the
chunk summaries (a few rows per vehicle and chunk) are ever grouped by
vehicle alone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Default chunk length.  One hour keeps a chunk of even a very chatty vehicle
# far below task memory, while the per-vehicle carry (one row per chunk with
# data) stays tiny.
DEFAULT_CHUNK_SECONDS = 3600
MICROS = 1_000_000


# Session setting for the chunk length of every job, in seconds.
CHUNK_SECONDS_CONF = "fleetlake.chunkSeconds"


def session_chunk_seconds(spark: SparkSession, minimum: int = 60) -> int:
    """Chunk length for a job run in ``spark``: ``fleetlake.chunkSeconds``, by default one hour.

    A chunk's task holds (frames per second of the busiest vehicle) x (chunk
    length) rows, and the per-vehicle linking step holds (history span) /
    (chunk length) rows.  Results do not depend on the length.
    """
    return max(int(spark.conf.get(CHUNK_SECONDS_CONF, str(DEFAULT_CHUNK_SECONDS))), minimum)


def chunk_of(ts: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Number of the time chunk holding ``ts`` (floor of epoch time / length)."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * MICROS)).cast("long")


def chunk_start_micros(chunk: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    return chunk * F.lit(chunk_seconds * MICROS)
