import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.render import shortest_text
from fleetlake.operators import serving


def test_shortest_text_of_floats_and_doubles(spark):
    values = [41.64881, -0.889902, 41.0, 0.0005, 1e-5, 27.0, 246.8, 0.1, 3.0000001, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(shortest_text(F.col("x"), single=True).alias("f"),
                    shortest_text(F.col("x"), single=False).alias("d")).collect()
    assert [r.f for r in out] == ["41.64881", "-0.889902", "41.0", "0.0005", "0.00001", "27.0",
                                  "246.8", "0.1", "3.0", None]
    assert [r.d for r in out][:9] == ["41.64881", "-0.889902", "41.0", "0.0005", "0.00001", "27.0",
                                      "246.8", "0.1", "3.0000001"]


def test_shortest_text_reads_back_as_the_same_float(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.uniform(-180, 180, 300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", shortest_text(F.col("x"), single=True).alias("f")).collect()
    for row in out:
        assert np.float32(float(row.f)) == np.float32(row.x)
        assert len(row.f.rstrip("0")) <= len(repr(np.float32(row.x))) + 2


def journeys(spark):
    ts = dt.datetime(2023, 3, 1, 10, 0, 0)
    rows = [
        ("a", 1, ts, "x", 40.5, -3.7, ts, None, None, None, 100, 5, "r1"),
        ("b", 1, ts, "y", 40.5, -3.7, None, None, None, None, None, None, None),
        ("b", 1, ts, "y", 40.5, -3.7, None, None, None, None, None, None, None),
        ("c", 2, ts, "z", 40.5, -3.7, ts, "w", 40.1, -3.9, -4, 0, ""),
    ]
    return spark.createDataFrame(rows, "id string, device_id bigint, start_timestamp timestamp, "
                                       "start_location_address string, start_location_latitude double, "
                                       "start_location_longitude double, end_timestamp timestamp, "
                                       "end_location_address string, end_location_latitude double, "
                                       "end_location_longitude double, distance bigint, "
                                       "consumption bigint, label string")


def test_journey_lookups(spark):
    j = journeys(spark)
    by_device = serving.journeys_by_device(j, 1).collect()
    assert len(by_device) == 3
    row = [r for r in by_device if r.id == "a"][0]
    assert row.start_timestamp == "1677664800000" and row.end_location_address == ""
    assert row.start_location_latitude == "40.5" and row.distance == "100"
    assert [r.id for r in serving.journeys_by_label(j, 1, "r1").collect()] == ["a"]
    assert serving.journeys_by_label(j, 1, "").count() == 0
    assert [r.label for r in serving.journeys_by_label(j, 2, "").collect()] == [""]
    assert serving.journey_by_id(j, 2, "c").first().distance == "-4"
    with pytest.raises(serving.NotFound):
        serving.journey_by_id(j, 2, "a")
    with pytest.raises(serving.Duplicate):
        serving.journey_by_id(j, 1, "b")


def test_event_and_frame_views(spark):
    ts = dt.datetime(2023, 3, 1, 10, 0, 0, 123000)
    events = spark.createDataFrame(
        [("e", 1, ts, 2, None, Decimal("41.6488100"), None, "5% in less or 5 minutes")],
        "id string, device_id bigint, created timestamp, type_id bigint, location_address string, "
        "location_latitude decimal(11,7), location_longitude decimal(11,7), value string")
    e = serving.event_by_id(events, 1, "e").first()
    assert e.created == "1677664800123" and e.location_latitude == "41.6488100"
    assert e.location_longitude == "" and e.type_id == "2"
    frames = spark.createDataFrame(
        [(7, 1, ts, ts, ts, "a", Decimal("1.5"), Decimal("-2.25"), 27.0, 3.5, True, 90.0, None)],
        "id bigint, device_id bigint, created timestamp, received timestamp, "
        "location_created timestamp, location_address string, location_latitude decimal(11,7), "
        "location_longitude decimal(11,7), location_altitude double, location_speed float, "
        "location_valid boolean, location_course float, ignition boolean")
    f = serving.frame_by_id(frames, 1, 7).first()
    assert f.location.altitude == "27.0" and f.location.latitude == "1.5000000"
    assert f.location.valid == "true" and f.ignition == "" and f.location.course == "90.0"
    with pytest.raises(serving.NotFound):
        serving.frame_by_id(frames, 2, 7)
