"""Serving lookups over the stored journeys, events and frames tables.

Each lookup filters on the vehicle first, so Parquet (or a JDBC database)
receives the predicate and only that vehicle's rows are read; the view
rendering then runs on those rows only.  Lookups by id must find exactly one
row: none raises :class:`NotFound`, two or more (even identical copies)
raise :class:`Duplicate`.  That check runs a ``limit(2)`` count, so at most
two rows are ever brought back to decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.render import (blank_if_null, boolean_text, decimal_text,
                                        epoch_millis_text, integer_text, shortest_text)


class LookupFailure(Exception):
    """Base of the lookup failures."""


class NotFound(LookupFailure):
    """No stored row matches the lookup."""


class Duplicate(LookupFailure):
    """More than one stored row matches a lookup that must be unique."""


def journey_view(journeys: DataFrame) -> DataFrame:
    """Journeys rendered as text: epoch-ms times, float-narrowed coordinates, NULL as ''."""
    def coord(c: str):
        return blank_if_null(shortest_text(F.col(c), single=True))

    return journeys.select(
        blank_if_null(F.col("id")).alias("id"),
        blank_if_null(integer_text(F.col("device_id"))).alias("device_id"),
        blank_if_null(epoch_millis_text(F.col("start_timestamp"))).alias("start_timestamp"),
        blank_if_null(F.col("start_location_address")).alias("start_location_address"),
        coord("start_location_latitude").alias("start_location_latitude"),
        coord("start_location_longitude").alias("start_location_longitude"),
        blank_if_null(epoch_millis_text(F.col("end_timestamp"))).alias("end_timestamp"),
        blank_if_null(F.col("end_location_address")).alias("end_location_address"),
        coord("end_location_latitude").alias("end_location_latitude"),
        coord("end_location_longitude").alias("end_location_longitude"),
        blank_if_null(integer_text(F.col("distance"))).alias("distance"),
        blank_if_null(integer_text(F.col("consumption"))).alias("consumption"),
        blank_if_null(F.col("label")).alias("label"),
    )


def event_view(events: DataFrame) -> DataFrame:
    """Events rendered as text: epoch-ms time, coordinates with 7 fraction digits."""
    return events.select(
        blank_if_null(F.col("id")).alias("id"),
        blank_if_null(integer_text(F.col("device_id"))).alias("device_id"),
        blank_if_null(epoch_millis_text(F.col("created"))).alias("created"),
        blank_if_null(integer_text(F.col("type_id"))).alias("type_id"),
        blank_if_null(F.col("location_address")).alias("location_address"),
        blank_if_null(decimal_text(F.col("location_latitude"))).alias("location_latitude"),
        blank_if_null(decimal_text(F.col("location_longitude"))).alias("location_longitude"),
        blank_if_null(F.col("value")).alias("value"),
    )


def frame_view(frames: DataFrame) -> DataFrame:
    """Flat frames rendered as text with the location fields nested under ``location``."""
    location = F.struct(
        blank_if_null(epoch_millis_text(F.col("location_created"))).alias("created"),
        blank_if_null(F.col("location_address")).alias("address"),
        blank_if_null(decimal_text(F.col("location_latitude"))).alias("latitude"),
        blank_if_null(decimal_text(F.col("location_longitude"))).alias("longitude"),
        blank_if_null(shortest_text(F.col("location_altitude"), single=False)).alias("altitude"),
        blank_if_null(shortest_text(F.col("location_speed"), single=True)).alias("speed"),
        blank_if_null(boolean_text(F.col("location_valid"))).alias("valid"),
        blank_if_null(shortest_text(F.col("location_course"), single=True)).alias("course"),
    )
    return frames.select(
        blank_if_null(integer_text(F.col("id"))).alias("id"),
        blank_if_null(integer_text(F.col("device_id"))).alias("device_id"),
        blank_if_null(epoch_millis_text(F.col("created"))).alias("created"),
        blank_if_null(epoch_millis_text(F.col("received"))).alias("received"),
        location.alias("location"),
        blank_if_null(boolean_text(F.col("ignition"))).alias("ignition"),
    )


def _exactly_one(rows: DataFrame, what: str) -> DataFrame:
    found = rows.limit(2).count()
    if found == 0:
        raise NotFound(f"no {what}")
    if found > 1:
        raise Duplicate(f"more than one {what}")
    return rows


def journeys_by_device(journeys: DataFrame, device_id: int) -> DataFrame:
    """All stored journeys of a vehicle (duplicates kept), as the journey view."""
    return journey_view(journeys.where(F.col("device_id") == F.lit(device_id)))


def journeys_by_label(journeys: DataFrame, device_id: int, label: str) -> DataFrame:
    """Stored journeys of a vehicle whose label equals ``label`` exactly.

    Case and blanks matter; a NULL label never matches, not even ''.
    """
    return journey_view(journeys.where((F.col("device_id") == F.lit(device_id))
                                       & (F.col("label") == F.lit(label))))


def journey_by_id(journeys: DataFrame, device_id: int, journey_id: str) -> DataFrame:
    rows = journeys.where((F.col("device_id") == F.lit(device_id)) & (F.col("id") == F.lit(journey_id)))
    return journey_view(_exactly_one(rows, f"journey {journey_id} of vehicle {device_id}"))


def events_by_device(events: DataFrame, device_id: int) -> DataFrame:
    """All stored alerts of a vehicle, both types, as the event view."""
    return event_view(events.where(F.col("device_id") == F.lit(device_id)))


def event_by_id(events: DataFrame, device_id: int, event_id: str) -> DataFrame:
    rows = events.where((F.col("device_id") == F.lit(device_id)) & (F.col("id") == F.lit(event_id)))
    return event_view(_exactly_one(rows, f"event {event_id} of vehicle {device_id}"))


def frames_by_device(frames: DataFrame, device_id: int) -> DataFrame:
    """All stored frames of a vehicle, as the frame view."""
    return frame_view(frames.where(F.col("device_id") == F.lit(device_id)))


def frame_by_id(frames: DataFrame, device_id: int, frame_id: int) -> DataFrame:
    """One stored frame by (vehicle, frame id); frame ids alone are not unique."""
    rows = frames.where((F.col("device_id") == F.lit(device_id)) & (F.col("id") == F.lit(frame_id)))
    return frame_view(_exactly_one(rows, f"frame {frame_id} of vehicle {device_id}"))


# Reference SQL (DuckDB) for the views.  Float narrowing uses DuckDB's
# shortest float text.
_F = "CASE WHEN {c} IS NULL THEN '' ELSE CAST(CAST({c} AS FLOAT) AS VARCHAR) END"
_D = "CASE WHEN {c} IS NULL THEN '' ELSE CAST(CAST({c} AS DOUBLE) AS VARCHAR) END"
_MS = "coalesce(CAST(epoch_ms({c}) AS VARCHAR), '')"
_DEC = "coalesce(CAST(CAST({c} AS DECIMAL(18,7)) AS VARCHAR), '')"
_TXT = "coalesce(CAST({c} AS VARCHAR), '')"
_BOOL = "coalesce(CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END, '')"

JOURNEY_VIEW_SQL = ", ".join([
    _TXT.format(c="id") + " AS id", _TXT.format(c="device_id") + " AS device_id",
    _MS.format(c="start_timestamp") + " AS start_timestamp",
    _TXT.format(c="start_location_address") + " AS start_location_address",
    _F.format(c="start_location_latitude") + " AS start_location_latitude",
    _F.format(c="start_location_longitude") + " AS start_location_longitude",
    _MS.format(c="end_timestamp") + " AS end_timestamp",
    _TXT.format(c="end_location_address") + " AS end_location_address",
    _F.format(c="end_location_latitude") + " AS end_location_latitude",
    _F.format(c="end_location_longitude") + " AS end_location_longitude",
    _TXT.format(c="distance") + " AS distance", _TXT.format(c="consumption") + " AS consumption",
    _TXT.format(c="label") + " AS label",
])

EVENT_VIEW_SQL = ", ".join([
    _TXT.format(c="id") + " AS id", _TXT.format(c="device_id") + " AS device_id",
    _MS.format(c="created") + " AS created", _TXT.format(c="type_id") + " AS type_id",
    _TXT.format(c="location_address") + " AS location_address",
    _DEC.format(c="location_latitude") + " AS location_latitude",
    _DEC.format(c="location_longitude") + " AS location_longitude",
    _TXT.format(c="value") + " AS value",
])

FRAME_VIEW_SQL = ", ".join([
    _TXT.format(c="id") + " AS id", _TXT.format(c="device_id") + " AS device_id",
    _MS.format(c="created") + " AS created", _MS.format(c="received") + " AS received",
    "struct_pack(created := " + _MS.format(c="location_created")
    + ", address := " + _TXT.format(c="location_address")
    + ", latitude := " + _DEC.format(c="location_latitude")
    + ", longitude := " + _DEC.format(c="location_longitude")
    + ", altitude := " + _D.format(c="location_altitude")
    + ", speed := " + _F.format(c="location_speed")
    + ", valid := " + _BOOL.format(c="location_valid")
    + ", course := " + _F.format(c="location_course") + ") AS location",
    _BOOL.format(c="ignition") + " AS ignition",
])
