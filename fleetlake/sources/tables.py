"""Named Parquet tables under one folder.

Every batch job reads its inputs as ``<folder>/<name>.parquet``.  Reading
through ``spark.read.parquet`` keeps column pruning (including nested fields)
and filter pushdown in the hands of Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TELEMETRY = "telemetry"
TELEMETRY_LINES = "telemetry_lines"
TELEMETRY_MESSAGES = "telemetry_messages"
JOURNEY_RECORDS = "journey_records"
EVENT_RECORDS = "event_records"
FRAME_RECORDS = "frame_records"
ROUTE_EXAMPLES = "route_examples"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamp columns as UTC instants.

    Stored tables keep times without a zone (UTC by convention); jobs work
    on instants, so every ``timestamp_ntz`` column becomes a ``timestamp``
    with the same wall-clock time in UTC, whatever the session zone.
    """
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({
        c: F.to_utc_timestamp(F.col(c).cast("timestamp"), F.current_timezone()) for c in ntz
    })


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``tables_dir``, times as UTC instants."""
    return utc_timestamps(spark.read.parquet(table_path(tables_dir, name)))
