"""Maintenance of the stored journeys and events tables.

* :func:`upsert_journeys` merges freshly computed journeys into the stored
  journeys so that rerunning a load never duplicates a journey;
* :func:`dedup_events` removes alerts that at-least-once appends wrote twice;
* :func:`rebuild_events` replaces alerts by those of the full history.

All are idempotent: applying them twice gives the same table.  Writing the result atomically is the job of
:mod:`fleetlake.sources.versioned`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.journeys import JOURNEY_COLUMNS

EVENT_RECORD_COLUMNS = ["id", "device_id", "created", "type_id", "location_address",
                        "location_latitude", "location_longitude", "value"]


def upsert_journeys(new_journeys: DataFrame, stored: DataFrame) -> DataFrame:
    """Every new journey, plus every stored one whose (vehicle, start) no new journey has.

    Stored rows sharing an id are copies and are reduced to one; stored rows
    keep their id and values.  A stored journey whose (vehicle, start) pair
    matches a new journey is replaced by it, however many copies there are.
    """
    new = new_journeys.select(*JOURNEY_COLUMNS)
    kept = (stored.select(*JOURNEY_COLUMNS)
            .dropDuplicates(["id"])
            .join(new.select("device_id", "start_timestamp"),
                  ["device_id", "start_timestamp"], "left_anti"))
    return new.unionByName(kept.select(*JOURNEY_COLUMNS))


def dedup_events(event_records: DataFrame) -> DataFrame:
    """One stored row per distinct event id (rows sharing an id are identical)."""
    return event_records.select(*EVENT_RECORD_COLUMNS).dropDuplicates(["id"])


def rebuild_events(new_events: DataFrame, frames: DataFrame, stored: DataFrame) -> DataFrame:
    """All of ``new_events``, plus stored ones later than their vehicle's newest frame.

    ``frames`` (``device_id``, ``ts``) is the history that the new events were
    computed from.  Stored events of vehicles without frames stay as well.
    """
    new = new_events.select(*[F.col(c).cast(stored.schema[c].dataType) for c in EVENT_RECORD_COLUMNS])
    horizon = frames.groupBy("device_id").agg(F.max("ts").alias("horizon"))
    kept = dedup_events(stored).join(horizon, "device_id", "left").where(
        F.col("horizon").isNull() | (F.col("created") > F.col("horizon")))
    return new.unionByName(kept.drop("horizon"))


def _reference_sql():
    from fleetlake.operators.journeys import JOURNEYS_SQL
    cols = ", ".join(JOURNEY_COLUMNS)
    upsert = f"""
WITH n AS ({JOURNEYS_SQL}),
s AS (SELECT DISTINCT {cols} FROM journey_records)
SELECT {cols} FROM n
UNION ALL
SELECT {cols} FROM s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.device_id = s.device_id AND n.start_timestamp = s.start_timestamp)
"""
    dedup = f"SELECT DISTINCT {', '.join(EVENT_RECORD_COLUMNS)} FROM event_records"
    return upsert, dedup


# Reference SQL: the merged journeys table and the deduplicated events table.
JOURNEY_STORE_UPSERT_SQL, EVENT_STORE_DEDUP_SQL = _reference_sql()
