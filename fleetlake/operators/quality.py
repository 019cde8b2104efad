"""Data-quality checks over raw telemetry.

* :func:`split_bad_frames` -- rows no job can place in time or attribute to a
  vehicle, with the reason, kept apart from the clean rows;
* :func:`late_frames` -- frames that reached the platform more than ten
  minutes after the device recorded them;
* :func:`counter_resets` -- frames where a vehicle's cumulative CAN odometer
  went backwards (the cause of negative journey distances).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS, chunk_of
from fleetlake.functions.parsing import device_id, device_time
from fleetlake.operators.frames import frame_columns, usable_frames

# A frame counts as late when it arrived more than this many seconds after
# its device time.
LATE_AFTER_SECONDS = 600


def bad_frame_reason(telemetry: DataFrame) -> DataFrame:
    """Every telemetry row with its parsed keys and, when unusable, the reason."""
    frames = frame_columns(telemetry, "device_text", "timestamp_text")
    reason = (F.when(F.col("device_id").isNull(), F.lit("bad device id"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp")))
    return frames.withColumn("reason", reason)


def quarantine_bad_frames(telemetry: DataFrame) -> DataFrame:
    """Rows (duplicates kept) whose vehicle id or device time is unusable.

    A bad vehicle id wins over a bad time.  A valid but old time such as
    1970-01-01T00:00:00Z is not bad.
    """
    return (bad_frame_reason(telemetry).where(F.col("reason").isNotNull())
            .select("id", "device_text", "timestamp_text", "reason"))


def split_bad_frames(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean telemetry rows, quarantined rows) -- the two outputs of validation."""
    usable = (device_id(F.col("attributes.deviceId")).isNotNull()
              & device_time(F.col("timestamp")).isNotNull())
    return telemetry.where(usable), quarantine_bad_frames(telemetry)


def late_frames(telemetry: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct (id, device_id, ts, received) that arrived too long after device time.

    ``delay_seconds`` is the delay in whole seconds, rounded down.  Frames
    received before their device time are not late.
    """
    delay_us = F.unix_micros("received") - F.unix_micros("ts")
    return (usable_frames(telemetry, "received")
            .where(F.col("received").isNotNull())
            .where(delay_us > F.lit(late_after_seconds * 1_000_000))
            .select("id", "device_id", "ts", "received")
            .distinct()
            .withColumn("delay_seconds",
                        F.floor((F.unix_micros("received") - F.unix_micros("ts")) / F.lit(1_000_000))
                        .cast("long")))


_ODO_ORDER = ["ts", "id", "odometer"]


def counter_resets(telemetry: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Frames whose CAN odometer is lower than the previous frame's.

    Frames of a vehicle with a vehicle id, a device time and an odometer are
    taken in (time, frame id) order.  Equal readings are not resets, so a
    repeated identical frame never reports twice.

    The previous frame is found per (vehicle, time chunk); the first frame of
    a chunk is compared with an anchor row -- the last frame of the previous
    non-empty chunk -- taken from a per-chunk summary.
    """
    frames = (usable_frames(telemetry, "odometer")
              .where(F.col("odometer").isNotNull())
              .withColumn("chunk", chunk_of(F.col("ts"), chunk_seconds)))
    key = F.struct(*_ODO_ORDER)
    last = frames.groupBy("device_id", "chunk").agg(F.max_by(key, key).alias("last"))
    anchors = (last
               .withColumn("a", F.lag("last").over(Window.partitionBy("device_id").orderBy("chunk")))
               .where(F.col("a").isNotNull())
               .select("device_id", "chunk", "a.ts", "a.id", "a.odometer", F.lit(True).alias("anchor")))
    rows = frames.withColumn("anchor", F.lit(False)).unionByName(anchors)
    w = Window.partitionBy("device_id", "chunk").orderBy(*_ODO_ORDER)
    return (rows.withColumn("previous_odometer", F.lag("odometer").over(w))
            .where(~F.col("anchor") & (F.col("odometer") < F.col("previous_odometer")))
            .select("device_id", "id", "ts", "previous_odometer", "odometer"))


def _reference_sql():
    from fleetlake.operators.frames import PARSED_FRAMES_SQL
    frames = f"({PARSED_FRAMES_SQL})"
    quarantine = f"""
SELECT id, device_text, timestamp_text,
  CASE WHEN device_id IS NULL THEN 'bad device id' ELSE 'bad timestamp' END AS reason
FROM {frames} f WHERE device_id IS NULL OR ts IS NULL
"""
    late = f"""
SELECT DISTINCT id, device_id, ts, received,
  CAST(floor((epoch_us(received) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM {frames} f
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND received IS NOT NULL
  AND epoch_us(received) - epoch_us(ts) > {LATE_AFTER_SECONDS} * 1000000
"""
    resets = f"""
SELECT device_id, id, ts, previous_odometer, odometer FROM (
  SELECT device_id, id, ts, odometer,
    lag(odometer) OVER (PARTITION BY device_id ORDER BY ts, id, odometer) AS previous_odometer
  FROM {frames} f
  WHERE device_id IS NOT NULL AND ts IS NOT NULL AND odometer IS NOT NULL
) x WHERE odometer < previous_odometer
"""
    return quarantine, late, resets


# Reference SQL: quarantined rows, late frames and odometer resets.
QUARANTINE_BAD_FRAMES_SQL, LATE_FRAMES_SQL, COUNTER_RESETS_SQL = _reference_sql()
