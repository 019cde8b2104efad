"""Jobs compared with their reference SQL (DuckDB) on the sf0.01 tables."""

import pytest
from fleetlake.operators import events as ev
from fleetlake.operators.frames import usable_frames
from fleetlake.plans import jobs
from fleetlake.sources.tables import read_table
from tests.compare import diff, duck, rows_of_spark, rows_of_sql


def test_fuel_theft_at_the_largest_scale(spark, data_root):
    import os
    sf = os.path.join(data_root, "sf0.1")
    got = rows_of_spark(jobs.fuel_theft_batch(spark, sf))
    want = rows_of_sql(duck(sf), ev.FUEL_THEFT_SQL)
    assert got == want, diff(got, want)


def test_percentiles_are_within_one_percent_of_the_ranks(spark, sf001, scratch_dir):
    rows = jobs.delay_speed_percentiles(spark, sf001, output_dir=scratch_dir).collect()
    telemetry = read_table(spark, sf001, "telemetry")
    values = {}
    for r in usable_frames(telemetry, "tenant_id", "received", "speed").collect():
        for day in (r.ts.date(), None):
            delays, speeds, frames = values.setdefault((r.tenant_id, day), ([], [], []))
            frames.append(1)
            delays += [] if r.received is None else [(r.received - r.ts).total_seconds()]
            speeds += [] if r.speed is None else [r.speed]
    assert len(rows) == len(values)
    for r in rows:
        delays, speeds, frames = values[r.tenant_id, r.day]
        assert r.frames == len(frames)
        for own, share, value in ((delays, 0.5, r.delay_p50), (delays, 0.95, r.delay_p95), (speeds, 0.5, r.speed_p50), (speeds, 0.95, r.speed_p95)):
            assert (value is None) == (not own)
            if own:
                assert sum(v <= value for v in own) >= (share - 0.01) * len(own) - 1
                assert sum(v >= value for v in own) >= (0.99 - share) * len(own) - 1
