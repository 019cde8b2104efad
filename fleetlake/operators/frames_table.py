"""The flat frames serving table, filled from raw telemetry.

One stored row per distinct frame: ``created`` is device time, ``received``
server time, and the location columns come from the GNSS section only when a
coordinate is present (``location_valid``); otherwise they are NULL.
Coordinates are stored as decimal(11,7), rounded half-up.

Distinct frames are found without shuffling whole nested rows: each row is
reduced to its stored columns plus a 64-bit hash of the complete raw row,
and only those narrow rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.ids import row_fingerprint
from fleetlake.functions.parsing import device_id, device_time, server_time

FRAME_RECORD_COLUMNS = [
    "id", "device_id", "created", "received", "location_created", "location_address",
    "location_latitude", "location_longitude", "location_altitude", "location_speed",
    "location_valid", "location_course", "ignition",
]


def frame_records_with_keys(telemetry: DataFrame) -> DataFrame:
    """Stored frame columns for every raw row, plus ``row_hash`` of the raw row."""
    valid = F.col("gnss.coordinate").isNotNull()
    created = device_time(F.col("timestamp"))

    def located(c):
        return F.when(valid, c)

    return telemetry.select(
        F.col("id"),
        device_id(F.col("attributes.deviceId")).alias("device_id"),
        created.alias("created"),
        server_time(F.col("server.timestamp")).alias("received"),
        located(created).alias("location_created"),
        located(F.col("gnss.address")).alias("location_address"),
        located(F.col("gnss.coordinate.lat").cast("decimal(11,7)")).alias("location_latitude"),
        located(F.col("gnss.coordinate.lng").cast("decimal(11,7)")).alias("location_longitude"),
        located(F.col("gnss.altitude").cast("double")).alias("location_altitude"),
        located(F.col("gnss.speed").cast("float")).alias("location_speed"),
        valid.alias("location_valid"),
        located(F.col("gnss.course").cast("float")).alias("location_course"),
        F.col("ignition.status").alias("ignition"),
        row_fingerprint(*[F.col(c) for c in telemetry.columns]).alias("row_hash"),
    )


def load_frames(telemetry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows for the frames table, rejected raw rows missing vehicle, created or received)."""
    rows = frame_records_with_keys(telemetry)
    complete = (F.col("device_id").isNotNull() & F.col("created").isNotNull()
                & F.col("received").isNotNull())
    stored = rows.where(complete).dropDuplicates(FRAME_RECORD_COLUMNS + ["row_hash"])
    rejected = rows.where(~complete).select(*FRAME_RECORD_COLUMNS)
    return stored.select(*FRAME_RECORD_COLUMNS), rejected


def _reference_sql() -> str:
    from fleetlake.operators.frames import PARSED_FRAMES_SQL
    return f"""
SELECT id, device_id, ts AS created, received,
  CASE WHEN located THEN ts END AS location_created,
  CASE WHEN located THEN address END AS location_address,
  CASE WHEN located THEN CAST(latitude AS DECIMAL(11,7)) END AS location_latitude,
  CASE WHEN located THEN CAST(longitude AS DECIMAL(11,7)) END AS location_longitude,
  CASE WHEN located THEN CAST(altitude AS DOUBLE) END AS location_altitude,
  CASE WHEN located THEN CAST(speed AS FLOAT) END AS location_speed,
  located AS location_valid,
  CASE WHEN located THEN CAST(course AS FLOAT) END AS location_course,
  ignition
FROM ({PARSED_FRAMES_SQL.replace('FROM telemetry', 'FROM (SELECT DISTINCT * FROM telemetry) t')}) f
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND received IS NOT NULL
"""


# Reference SQL: rows of the frames table loaded from the telemetry table.
FRAMES_TABLE_LOAD_SQL = _reference_sql()
