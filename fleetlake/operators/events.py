"""Alerts: excessive throttle (type 1) and suspected fuel theft (type 2).

Both produce rows of the events table: ``id, device_id, created, type_id,
location_address, location_latitude, location_longitude, value``.

Throttle is a per-frame filter.  Fuel theft compares each reading with a
*baseline*: the latest earlier reading of the same vehicle that is at least
five minutes older.  It fires when the level fell by five points or more
since the baseline, and each baseline serves once -- a reading only gets a
baseline that the previous reading could not use yet.  In closed form, for a
reading at ``t`` with baseline ``b`` and previous reading at ``t_prev``::

    level_b - level >= 5  and  t_b > t_prev - 5 minutes

which is exactly what a per-vehicle state machine (store readings, evict the
used baseline and everything older) computes for time-ordered input.

Plan for the fuel rule.  Readings are windowed per (vehicle, time chunk).  A
baseline may lie in an earlier chunk, so every chunk also receives (a) a
copy of the previous chunk's readings from its last five minutes (the halo)
and (b) one anchor row: the latest reading at least five minutes before the
chunk starts, found from a per-chunk summary.  With those rows in place the
baseline and the previous reading of every reading are inside its own
window partition, and no partition ever holds more than one chunk of one
vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.ids import event_id
from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS, MICROS
from fleetlake.operators.frames import usable_frames

EVENT_COLUMNS = ["id", "device_id", "created", "type_id", "location_address",
                 "location_latitude", "location_longitude", "value"]

THROTTLE_TYPE = 1
FUEL_THEFT_TYPE = 2
# Throttle pedal level (percent) from which a frame raises an alert.
THROTTLE_LIMIT = 20
# Fuel rule: a drop of at least this many level points ...
FUEL_DROP = 5
# ... since a reading at least this many seconds older.
FUEL_WINDOW_SECONDS = 300
# Text stored with every fuel-theft alert.
FUEL_THEFT_VALUE = "5% in less or 5 minutes"


def event_records(detections: DataFrame, type_id: int, value: Column, *keep: str) -> DataFrame:
    """Shape detections (id, device_id, ts, address, latitude, longitude) as event rows, with columns to ``keep``."""
    type_col = F.lit(type_id).cast("long")
    return detections.select(
        event_id(type_col, F.col("device_id"), F.col("ts"), F.col("id")).alias("id"),
        F.col("device_id"),
        F.col("ts").alias("created"),
        type_col.alias("type_id"),
        F.col("address").alias("location_address"),
        F.col("latitude").alias("location_latitude"),
        F.col("longitude").alias("location_longitude"),
        value.alias("value"),
        *keep,
    )


def throttle_detections(frames: DataFrame, limit: int = THROTTLE_LIMIT) -> DataFrame:
    """Frames (with a ``throttle`` column) whose throttle is at ``limit`` percent or more."""
    return frames.where(F.col("throttle") >= F.lit(limit))


def throttle_events_from_frames(frames: DataFrame, limit: int = THROTTLE_LIMIT) -> DataFrame:
    """Type-1 events with their frame's ``fingerprint``, which tells frames with one event id apart."""
    hits = throttle_detections(frames, limit)
    return event_records(hits, THROTTLE_TYPE,
                         F.concat(F.col("throttle").cast("string"), F.lit("%")), "fingerprint")


def throttle_events(telemetry: DataFrame, limit: int = THROTTLE_LIMIT) -> DataFrame:
    """One type-1 event per distinct frame with throttle at ``limit`` percent or more.

    Ignition and location are not checked and consecutive frames each fire.
    Identical repeated frames give one event.
    """
    frames = usable_frames(telemetry, "throttle", "address", "latitude", "longitude", "fingerprint")
    events = throttle_events_from_frames(frames, limit)
    return events.dropDuplicates(["id", "fingerprint"]).drop("fingerprint")


def fuel_readings(telemetry: DataFrame) -> DataFrame:
    """Readings the fuel rule uses: frames with vehicle, time and fuel level."""
    return (usable_frames(telemetry, "fuel_level", "address", "latitude", "longitude")
            .where(F.col("fuel_level").isNotNull()))


# Order of a vehicle's readings of one instant.
READING_TIES = ("id", "fuel_level", "address", "latitude", "longitude")


def fuel_theft_detections(readings: DataFrame, drop: int = FUEL_DROP,
                          window_seconds: int = FUEL_WINDOW_SECONDS,
                          chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                          ties: tuple[str, ...] = READING_TIES) -> DataFrame:
    """Readings that fire the fuel rule (columns of :func:`fuel_readings`).

    ``ties`` names the columns that order readings of one instant.
    """
    if chunk_seconds < window_seconds:
        raise ValueError("chunk_seconds must be at least window_seconds")
    span = F.lit(window_seconds * MICROS)
    chunk_len = F.lit(chunk_seconds * MICROS)

    r = (readings
         .withColumn("t", F.unix_micros("ts"))
         .withColumn("chunk", F.floor(F.col("t") / chunk_len).cast("long")))
    settled = F.col("t") <= (F.col("chunk") + 1) * chunk_len - span

    # Own rows (role 0), plus a halo copy (role 1) in the next chunk for
    # readings from the last five minutes of their chunk.
    roles = F.explode(F.when(settled, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    own_and_halo = (r.withColumn("role", roles)
                    .withColumn("chunk", F.col("chunk") + F.col("role")))

    # Anchor (role 2): the latest reading at least five minutes before the
    # chunk starts -- the previous chunk's latest settled reading if any,
    # else the latest reading of any chunk before that.
    names = list(dict.fromkeys(["t", *ties, "fuel_level"]))
    key = F.struct(*names)
    summary = r.groupBy("device_id", "chunk").agg(
        F.max_by(key, key).alias("last"),
        F.max_by(key, F.when(settled, key)).alias("settled"),
    )
    ws = Window.partitionBy("device_id").orderBy("chunk")
    anchor = F.coalesce(
        F.first("settled").over(ws.rangeBetween(-1, -1)),
        F.last("last", ignorenulls=True).over(ws.rangeBetween(Window.unboundedPreceding, -2)),
    )
    anchors = (summary.select("device_id", "chunk", anchor.alias("a"))
               .where(F.col("a").isNotNull())
               .select("device_id", "chunk", *[f"a.{name}" for name in names], F.lit(2).alias("role")))

    rows = own_and_halo.unionByName(anchors, allowMissingColumns=True)
    w = Window.partitionBy("device_id", "chunk").orderBy("t", *ties)
    by_time = (Window.partitionBy("device_id", "chunk").orderBy("t")
               .rangeBetween(Window.unboundedPreceding, -window_seconds * MICROS))
    judged = (rows
              .withColumn("t_prev", F.lag("t").over(w))
              .withColumn("base", F.max_by(F.struct("t", "fuel_level"), key).over(by_time)))
    fires = ((F.col("role") == 0) & F.col("base").isNotNull()
             & (F.col("base.fuel_level") - F.col("fuel_level") >= F.lit(drop))
             & (F.col("base.t") > F.col("t_prev") - span))
    return judged.where(fires).select(*readings.columns)


def fuel_theft_events_from_readings(readings: DataFrame, **rule) -> DataFrame:
    return event_records(fuel_theft_detections(readings, **rule), FUEL_THEFT_TYPE,
                         F.lit(FUEL_THEFT_VALUE))


def fuel_theft_events(telemetry: DataFrame, **rule) -> DataFrame:
    """Type-2 events: suspected fuel theft over a telemetry table.

    Identical repeated frames need no removal: a copy's previous reading has
    its own time, so the copy can never fire and never changes another
    reading's baseline.
    """
    return fuel_theft_events_from_readings(fuel_readings(telemetry), **rule)


def _event_sql_select(type_id: int, value_sql: str) -> str:
    from fleetlake.operators.frames import uuid_sql
    eid = uuid_sql("'event'", str(type_id), "device_id", "epoch_us(ts)", "id")
    return (f"{eid} AS id, device_id, ts AS created, CAST({type_id} AS BIGINT) AS type_id, "
            f"address AS location_address, latitude AS location_latitude, "
            f"longitude AS location_longitude, {value_sql} AS value")


def _reference_sql():
    from fleetlake.operators.frames import PARSED_FRAMES_SQL
    frames = f"(SELECT * FROM ({PARSED_FRAMES_SQL}) p WHERE device_id IS NOT NULL AND ts IS NOT NULL)"
    distinct = frames.replace("FROM telemetry", "FROM (SELECT DISTINCT * FROM telemetry) t")
    throttle = f"""
SELECT {_event_sql_select(THROTTLE_TYPE, "CAST(throttle AS VARCHAR) || '%'")}
FROM {distinct} f WHERE throttle >= {THROTTLE_LIMIT}
"""
    span = FUEL_WINDOW_SECONDS * MICROS
    order = "t, id, fuel_level, address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST"
    fuel = f"""
WITH r AS (
  SELECT DISTINCT device_id, id, ts, epoch_us(ts) AS t, fuel_level, address, latitude, longitude
  FROM {frames} f WHERE fuel_level IS NOT NULL
),
j AS (
  SELECT *,
    lag(t) OVER (PARTITION BY device_id ORDER BY {order}) AS t_prev,
    arg_max(struct_pack(bt := t, bl := fuel_level), struct_pack(a := t, b := id, c := fuel_level))
      OVER (PARTITION BY device_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND {span} PRECEDING) AS base
  FROM r
)
SELECT {_event_sql_select(FUEL_THEFT_TYPE, f"'{FUEL_THEFT_VALUE}'")}
FROM j
WHERE base IS NOT NULL AND base.bl - fuel_level >= {FUEL_DROP} AND base.bt > t_prev - {span}
"""
    return throttle, fuel


# Reference SQL: throttle alerts and fuel-theft alerts over the telemetry table.
THROTTLE_EVENTS_SQL, FUEL_THEFT_SQL = _reference_sql()
