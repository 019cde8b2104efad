"""Stored alerts with what their vehicle last reported at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS, chunk_of

# What is taken from the frame, by name in the result.
FRAME_VALUES = ("ignition", "speed", "latitude", "longitude", "fuel_level")


def alerts_with_latest_frame(alerts: DataFrame, frames: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each alert with its vehicle's latest frame at or before ``created``.

    Of frames of one instant the greatest frame id counts, and of frames with
    one id each value is the greatest that is not NULL.  Alerts without an
    earlier frame keep NULLs; alerts with equal ids are copies.

    Frames and alerts meet in a window per vehicle and time chunk.  For alerts
    whose chunk holds no earlier frame, the latest frame of the chunks before is
    looked up among one row per vehicle and chunk, so that no task holds the
    history of a busy vehicle.
    """
    once = alerts.select("id", "device_id", "created", "type_id").dropDuplicates(["id"])
    # Structs compare field by field and NULL comes first, so the greatest struct has the value that counts.
    values = {name: F.struct("ts", F.col("id").alias("frame_id"), F.col(name).alias("value")) for name in FRAME_VALUES}
    seen = frames.select("device_id", "ts", *[column.alias(name) for name, column in values.items()]).withColumn(
        "chunk", chunk_of(F.col("ts"), chunk_seconds))
    asked = once.select("device_id", F.col("created").alias("ts"), F.struct("id", "created", "type_id").alias("alert"),
                        chunk_of(F.col("created"), chunk_seconds).alias("chunk"))

    upto = (Window.partitionBy("device_id", "chunk").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = (seen.unionByName(asked, allowMissingColumns=True)
              .withColumns({name: F.max(name).over(upto) for name in FRAME_VALUES}).where("alert is not null"))

    by_chunk = seen.groupBy("device_id", "chunk").agg(*[F.max(name).alias(name) for name in FRAME_VALUES])
    slots = by_chunk.unionByName(asked.select("device_id", "chunk").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("device_id").orderBy("chunk").rangeBetween(Window.unboundedPreceding, -1)
    earlier = slots.select("device_id", "chunk", *[F.max(name).over(before).alias(f"earlier_{name}") for name in FRAME_VALUES]).distinct()

    latest = {name: F.coalesce(name, f"earlier_{name}") for name in FRAME_VALUES}
    return within.join(earlier, ["device_id", "chunk"], "left").select(
        "alert.id", "device_id", "alert.created", "alert.type_id", latest["ignition"]["ts"].alias("frame_timestamp"),
        *[column["value"].alias(name) for name, column in latest.items()])


def _reference_sql() -> str:
    from fleetlake.operators.frames import PARSED_FRAMES_SQL
    values = ", ".join(f"max({name}) AS {name}" for name in FRAME_VALUES)
    return f"""
WITH f AS (
  SELECT device_id, ts, id, {values} FROM ({PARSED_FRAMES_SQL}) p
  WHERE device_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
a AS (SELECT DISTINCT id, device_id, created, type_id FROM event_records),
m AS (
  SELECT a.id AS alert, max(struct_pack(t := f.ts, i := f.id)) AS k
  FROM a JOIN f ON f.device_id = a.device_id AND f.ts <= a.created GROUP BY 1
)
SELECT a.*, f.ts AS frame_timestamp, {", ".join("f." + name for name in FRAME_VALUES)}
FROM a LEFT JOIN m ON m.alert = a.id LEFT JOIN f ON f.device_id = a.device_id AND f.ts = m.k.t AND f.id = m.k.i
"""


# Reference SQL: every alert joined with all earlier frames of its vehicle, of which the latest is kept.
ALERTS_WITH_LATEST_FRAME_SQL = _reference_sql()
