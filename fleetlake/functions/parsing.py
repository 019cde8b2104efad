"""Parsing of raw telemetry fields into typed columns.

All rules are pure Column expressions, so they stay inside whole-stage
codegen and behave the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device time: ISO 8601 in UTC with an optional 1-3 digit fraction and a
# literal Z.  Anything else (local formats, bare years, blanks) is unusable.
DEVICE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z$"
# Server time always carries a fraction, of 1 to 7 digits.
SERVER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,7}Z$"
# Device ids are decimal digits only (after trimming blanks).
DEVICE_ID_SHAPE = r"^[0-9]+$"

# 'X' reads the trailing Z as a zero offset, so the result is independent of
# the session time zone.  Up to nine S are accepted; digits beyond the
# microsecond are cut.
_DEVICE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]X"
_SERVER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSX"


def device_id(raw: Column) -> Column:
    """Vehicle id as bigint: the text trimmed, NULL unless it is all digits."""
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(DEVICE_ID_SHAPE), trimmed.try_cast("bigint"))


def device_time(raw: Column) -> Column:
    """Device timestamp (UTC) when shaped yyyy-MM-ddTHH:mm:ss[.f-fff]Z, else NULL."""
    parsed = F.try_to_timestamp(raw, F.lit(_DEVICE_TIME_FORMAT))
    return F.when(raw.rlike(DEVICE_TIME_SHAPE), parsed)


def server_time(raw: Column) -> Column:
    """Arrival timestamp (UTC) when shaped yyyy-MM-ddTHH:mm:ss.f{1,7}Z, cut to microseconds."""
    parsed = F.try_to_timestamp(raw, F.lit(_SERVER_TIME_FORMAT))
    return F.when(raw.rlike(SERVER_TIME_SHAPE), parsed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
