"""Flat frame columns read from nested telemetry.

Every job starts from the same handful of leaves.  Selecting them in one
projection lets Parquet prune nested columns at the scan (the ``ReadSchema``
holds only these leaves) and gives the later shuffles narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.ids import row_fingerprint
from fleetlake.functions.parsing import device_id, device_time, server_time

def frame_columns(telemetry: DataFrame, *extra: str) -> DataFrame:
    """Parsed vehicle id and device time plus the leaves named in ``extra``.

    Known leaf names: ignition, located, latitude, longitude, address,
    odometer, fuel_used, fuel_level, throttle, received, tenant_id,
    device_text, timestamp_text, altitude, speed, course, fingerprint (of
    the whole frame).  Other names are columns that are kept as they are.
    """
    leaves = {
        "ignition": F.col("ignition.status"),
        "located": F.col("gnss.coordinate").isNotNull(),
        "latitude": F.col("gnss.coordinate.lat"),
        "longitude": F.col("gnss.coordinate.lng"),
        "address": F.col("gnss.address"),
        "altitude": F.col("gnss.altitude"),
        "speed": F.col("gnss.speed"),
        "course": F.col("gnss.course"),
        "odometer": F.col("can.vehicle.mileage.distance"),
        "fuel_used": F.col("can.fuel.consumed.volume"),
        "fuel_level": F.col("can.fuel.level"),
        "throttle": F.col("can.vehicle.pedals.throttle.level"),
        "received": server_time(F.col("server.timestamp")),
        "tenant_id": F.col("attributes.tenantId"),
        "device_text": F.col("attributes.deviceId"),
        "timestamp_text": F.col("timestamp"),
        "fingerprint": row_fingerprint(*[F.col(c) for c in telemetry.columns]),
    }
    cols = [
        F.col("id"),
        device_id(F.col("attributes.deviceId")).alias("device_id"),
        device_time(F.col("timestamp")).alias("ts"),
    ]
    cols += [leaves.get(name, F.col(name)).alias(name) for name in extra]
    return telemetry.select(*cols)


def usable_frames(telemetry: DataFrame, *extra: str) -> DataFrame:
    """Frames that can be placed in time and attributed to a vehicle."""
    return (frame_columns(telemetry, *extra)
            .where(F.col("device_id").isNotNull() & F.col("ts").isNotNull()))


# Reference SQL (DuckDB dialect) for the parsed frame columns, shared by the
# reference queries of the jobs that read telemetry.  Fractions are padded to
# microseconds by hand so that 1-7 digit fractions read exactly as in Spark.
PARSED_FRAMES_SQL = r"""
SELECT
  id,
  CASE WHEN regexp_full_match(trim(attributes.deviceId), '[0-9]+')
       THEN TRY_CAST(trim(attributes.deviceId) AS BIGINT) END AS device_id,
  CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z')
       THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')
            + to_microseconds(CAST(coalesce(nullif(rpad(regexp_extract("timestamp", '\.([0-9]+)Z', 1), 6, '0'), '000000'), '0') AS BIGINT))
  END AS ts,
  CASE WHEN regexp_full_match(server."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,7}Z')
       THEN try_strptime(substr(server."timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')
            + to_microseconds(CAST(left(rpad(regexp_extract(server."timestamp", '\.([0-9]+)Z', 1), 6, '0'), 6) AS BIGINT))
  END AS received,
  ignition.status AS ignition,
  gnss.coordinate IS NOT NULL AS located,
  gnss.coordinate.lat AS latitude,
  gnss.coordinate.lng AS longitude,
  gnss.address AS address,
  gnss.altitude AS altitude,
  gnss.speed AS speed,
  gnss.course AS course,
  can.vehicle.mileage.distance AS odometer,
  can.fuel.consumed.volume AS fuel_used,
  can.fuel.level AS fuel_level,
  can.vehicle.pedals.throttle.level AS throttle,
  attributes.tenantId AS tenant_id,
  attributes.deviceId AS device_text,
  "timestamp" AS timestamp_text
FROM telemetry
"""


def uuid_sql(*parts: str) -> str:
    """DuckDB expression equal to :func:`fleetlake.functions.ids.uuid_from`."""
    joined = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    h = f"md5(concat_ws('|', {joined}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


def _drop_field(struct_col: str, field: str, schema) -> "F.Column":
    """``struct_col`` without ``field``; NULL when nothing would remain."""
    names = [f.name for f in schema[struct_col].dataType.fields]
    if field not in names:
        return F.col(struct_col)
    if names == [field]:
        return F.lit(None)
    return F.col(struct_col).dropFields(field)


def flatten_telemetry(telemetry: DataFrame) -> DataFrame:
    """Nested telemetry with the identifying fields moved to the top level.

    ``timestamp`` becomes the parsed device time; ``device_id`` (bigint),
    ``location_address``, ``location_latitude`` and ``location_longitude`` are
    added, and those fields are removed from ``attributes`` and ``gnss`` (a
    struct left with no fields becomes NULL).  Everything else is kept.
    """
    schema = telemetry.schema
    gnss = telemetry.schema["gnss"].dataType
    coordinate = _drop_field("gnss", "address", schema)
    if "coordinate" in [f.name for f in gnss.fields]:
        coordinate = coordinate.dropFields("coordinate") if len(gnss.fields) > 2 else F.lit(None)
    return telemetry.withColumns({
        "timestamp": device_time(F.col("timestamp")),
        "device_id": device_id(F.col("attributes.deviceId")),
        "location_address": F.col("gnss.address"),
        "location_latitude": F.col("gnss.coordinate.lat"),
        "location_longitude": F.col("gnss.coordinate.lng"),
    }).withColumns({
        "attributes": _drop_field("attributes", "deviceId", schema),
        "gnss": coordinate,
    })


def flatten_ignition(telemetry: DataFrame) -> DataFrame:
    """:func:`flatten_telemetry` with the ``ignition`` struct replaced by its status."""
    return flatten_telemetry(telemetry).withColumn("ignition", F.col("ignition.status"))
