"""Deterministic, UUID-shaped ids.

Stored journeys and alerts need ids that are equal for the same natural key
and different otherwise, so that a rerun or a replayed micro-batch writes
nothing new.  The id is the MD5 of the key parts joined by '|', laid out as
8-4-4-4-12 hex digits.  A NULL part counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def row_fingerprint(*columns: Column) -> Column:
    """SHA-256 of the row as JSON: equal for identical rows only, whatever is NULL in them."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def journey_id(device: Column, start_ts: Column, start_frame: Column) -> Column:
    """A journey is identified by its vehicle and its first frame (time and id)."""
    return uuid_from(F.lit("journey"), device, F.unix_micros(start_ts), start_frame)


def event_id(type_id: Column, device: Column, created: Column, frame: Column) -> Column:
    """An alert is identified by its type, vehicle, time and the frame that raised it."""
    return uuid_from(F.lit("event"), type_id, device, F.unix_micros(created), frame)
