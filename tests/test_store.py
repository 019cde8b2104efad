import datetime as dt
import os

import pytest

from fleetlake.operators import store
from tests.frames import frame
from tests.test_serving import journeys


def test_upsert_is_idempotent_and_replaces_by_vehicle_and_start(spark):
    stored = journeys(spark)
    ts = dt.datetime(2023, 3, 1, 10, 0, 0)
    new = spark.createDataFrame([("n1", 1, ts, "x", 1.0, 2.0, ts, "x", 1.0, 2.0, 5, 1, "")],
                                stored.schema)
    once = store.upsert_journeys(new, stored)
    twice = store.upsert_journeys(new, once)
    assert sorted(r.id for r in once.collect()) == ["c", "n1"]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dedup_events_keeps_one_row_per_id(spark):
    rows = [("a", 1, dt.datetime(2023, 3, 1), 1, None, None, None, "20%")] * 2 + \
           [("b", 1, dt.datetime(2023, 3, 1), 1, None, None, None, "20%")]
    df = spark.createDataFrame(rows, "id string, device_id bigint, created timestamp, type_id bigint, "
                                     "location_address string, location_latitude decimal(11,7), "
                                     "location_longitude decimal(11,7), value string")
    assert sorted(r.id for r in store.dedup_events(df).collect()) == ["a", "b"]


def test_rebuilt_events_keep_only_newer_stored_ones(spark):
    def rows(*events):
        return spark.createDataFrame(
            [(i, device, dt.datetime(2023, 3, day), 1, None, None, None, "20%") for i, device, day in events],
            "id string, device_id bigint, created timestamp, type_id bigint, location_address string, "
            "location_latitude decimal(11,7), location_longitude decimal(11,7), value string")

    stored = rows(("old", 1, 1), ("at", 1, 5), ("newer", 1, 6), ("newer", 1, 6), ("other", 2, 1))
    frames = spark.createDataFrame([(1, dt.datetime(2023, 3, 5))], "device_id bigint, ts timestamp")
    once = store.rebuild_events(rows(("new", 1, 2)), frames, stored)
    assert sorted(r.id for r in once.collect()) == ["new", "newer", "other"]
    assert sorted(store.rebuild_events(rows(("new", 1, 2)), frames, once).collect()) == sorted(once.collect())


def two_day_frames():
    """Frames of one journey that reach the platform on two server days, and one that comes too late."""
    rows = []
    for i in range(6):
        stamp = f"2023-03-01T23:5{i}:00Z"
        server = stamp.replace("Z", ".100Z") if i < 3 else f"2023-03-02T00:0{i}:00.000Z"
        rows.append(frame(i + 1, 0, ts=stamp, server=server, odometer=100 + 10 * i))
    rows.append(frame(99, 0, ts="2023-03-01T23:49:00Z", server="2023-03-02T00:09:00.000Z"))
    return rows
