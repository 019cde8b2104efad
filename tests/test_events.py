import pytest

from fleetlake.operators import events as ev
from tests.frames import frame, telemetry


def throttle(spark, levels):
    rows = [frame(i + 1, i, throttle=v) for i, v in enumerate(levels)]
    return sorted(r.value for r in ev.throttle_events(telemetry(spark, rows)).collect())


def test_throttle_fires_from_twenty(spark):
    assert throttle(spark, [19, 20, 21, None]) == ["20%", "21%"]


def test_throttle_repeated_frame_gives_one_event_and_ids_are_stable(spark):
    rows = [frame(1, 0, throttle=25), frame(1, 0, throttle=25), frame(2, 1, throttle=30)]
    out = ev.throttle_events(telemetry(spark, rows)).collect()
    assert len(out) == 2 and len({r.id for r in out}) == 2
    again = ev.throttle_events(telemetry(spark, rows)).collect()
    assert sorted(r.id for r in out) == sorted(r.id for r in again)
    assert all(r.type_id == 1 for r in out)


def test_frames_that_differ_only_elsewhere_fire_each(spark):
    rows = [frame(1, 0, throttle=25, odometer=o) for o in (10, 10, None, 12)]
    assert ev.throttle_events(telemetry(spark, rows)).count() == 3


def readings(spec, device="1100000000000000001", start=0):
    """``spec`` is a list of (seconds, level)."""
    import datetime as dt
    origin = dt.datetime(2023, 3, 1, 10, 0, 0)
    rows = []
    for n, (sec, level) in enumerate(spec):
        stamp = (origin + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(frame(start + n + 1, 0, ts=stamp, device=device, fuel_level=level))
    return rows


def fuel_times(spark, rows, chunk_seconds=3600):
    out = ev.fuel_theft_events(telemetry(spark, rows), chunk_seconds=chunk_seconds).collect()
    return sorted(r.created.strftime("%H:%M:%S") for r in out)


CASES = [
    ([(0, 71), (310, 66)], ["10:05:10"]),
    ([(0, 71), (290, 50)], []),
    ([(0, 88), (150, 87), (420, 83)], ["10:07:00"]),
    ([(0, 47), (900, 43)], []),
    ([(0, 90), (310, 84), (640, 78)], ["10:05:10", "10:10:40"]),
    ([(0, 90), (310, 89), (700, 84)], ["10:11:40"]),
    ([(0, 30), (7200, 55), (7600, 50)], ["12:06:40"]),
]


@pytest.mark.parametrize("spec,expected", CASES)
@pytest.mark.parametrize("chunk_seconds", [300, 3600])
def test_fuel_rule(spark, spec, expected, chunk_seconds):
    assert fuel_times(spark, readings(spec), chunk_seconds) == expected


def test_fuel_order_of_input_does_not_matter(spark):
    rows = readings([(420, 83), (0, 88), (150, 87)])
    assert fuel_times(spark, rows) == ["10:07:00"]


def test_fuel_other_devices_do_not_interfere(spark):
    rows = (readings([(0, 88), (150, 87), (420, 83)])
            + readings([(10, 35), (500, 35)], device="2", start=10)
            + readings([(20, 97), (610, 94)], device="3", start=20))
    assert fuel_times(spark, rows) == ["10:07:00"]


def test_fuel_ignores_readings_without_level_and_allows_null_location(spark):
    rows = readings([(0, 71), (130, None), (310, 66)])
    rows[2]["gnss"] = None
    out = ev.fuel_theft_events(telemetry(spark, rows)).collect()
    assert len(out) == 1 and out[0].location_latitude is None
    assert out[0].value == "5% in less or 5 minutes"


def brute_force(spec):
    """Sequential model: store readings, evict the used baseline and older."""
    stored, fired = [], []
    for t, level in sorted(spec):
        base = [i for i, (tb, _) in enumerate(stored) if tb <= t - 300]
        if base:
            i = base[-1]
            if stored[i][1] - level >= 5:
                fired.append(t)
            stored = stored[i + 1:]
        stored.append((t, level))
    return fired


def test_fuel_matches_sequential_model_on_a_long_walk(spark):
    import random
    rng = random.Random(7)
    t, spec = 0, []
    for _ in range(300):
        t += rng.choice([30, 60, 90, 200, 400, 3700])
        spec.append((t, rng.randint(40, 60)))
    rows = readings(spec)
    got = ev.fuel_theft_events(telemetry(spark, rows), chunk_seconds=900).collect()
    start = min(r.created for r in got) if got else None
    want = brute_force(spec)
    assert len(got) == len(want)
    if got:
        base = start.timestamp() - want[0]
        assert sorted(r.created.timestamp() - base for r in got) == want
