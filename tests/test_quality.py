import datetime as dt

from fleetlake.operators import quality
from tests.frames import frame, telemetry


def test_quarantine_reasons(spark):
    rows = [frame(1, 0, device="UNKNOWN", ts="2023"),          # both faults
            frame(2, 0, device="0x1F"),
            frame(3, 0, ts="05/03/2023 10:11"),
            frame(4, 0, ts="1970-01-01T00:00:00Z"),             # old but valid
            frame(5, 0, device=" 17", ts="2023-03-01T10:00:00.5Z"),
            frame(3, 0, ts="05/03/2023 10:11")]                 # repeated row stays
    out = sorted((r.id, r.reason) for r in quality.quarantine_bad_frames(telemetry(spark, rows)).collect())
    assert out == [(1, "bad device id"), (2, "bad device id"), (3, "bad timestamp"),
                   (3, "bad timestamp")]
    clean, bad = quality.split_bad_frames(telemetry(spark, rows))
    assert sorted(r.id for r in clean.collect()) == [4, 5]


def test_late_frames_delay_and_direction(spark):
    rows = [frame(1, 0, ts="2023-03-01T10:00:00Z", server="2023-03-01T10:10:00.0000001Z"),
            frame(2, 0, ts="2023-03-01T10:00:00Z", server="2023-03-01T10:10:01.9999999Z"),
            frame(3, 0, ts="2023-03-01T10:00:00Z", server="2023-03-01T09:00:00.000Z"),
            frame(4, 0, ts="2023-03-01T10:00:00Z", server="2023-03-02T16:00:00.5Z"),
            frame(4, 0, ts="2023-03-01T10:00:00Z", server="2023-03-02T16:00:00.5Z")]
    out = sorted((r.id, r.delay_seconds) for r in quality.late_frames(telemetry(spark, rows)).collect())
    # Frame 1's seventh fraction digit is cut, leaving exactly ten minutes:
    # not more than ten, so not late.  Frame 3 arrived early.
    assert out == [(2, 601), (4, 108000)]


def test_counter_resets_across_chunks(spark):
    rows = [frame(i + 1, i, odometer=o) for i, o in enumerate([100, 120, 120, 50, 60, None, 40])]
    out = quality.counter_resets(telemetry(spark, rows), chunk_seconds=60).collect()
    assert sorted((r.id, r.previous_odometer, r.odometer) for r in out) == [(4, 120, 50), (7, 60, 40)]


def test_command_line_writes_a_job_result(spark, sf001, scratch_dir):
    import os
    import subprocess
    import sys

    out = os.path.join(scratch_dir, "resets")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "fleetlake", "counter_resets", sf001, out,
                    "--master", "local[2]",
                    "--conf", f"spark.checkpoint.dir={os.path.join(scratch_dir, 'ckpt')}"],
                   check=True, env=env, cwd=root, timeout=600)
    from fleetlake.sources.tables import read_table
    expected = quality.counter_resets(read_table(spark, sf001, "telemetry")).count()
    assert spark.read.parquet(out).count() == expected


def test_fuel_and_reset_plans_stay_in_the_jvm_and_chunked(spark, sf001):
    from fleetlake.operators import events as ev
    from fleetlake.sources.tables import read_table
    telemetry = read_table(spark, sf001, "telemetry")
    for df in [ev.fuel_theft_events(telemetry), quality.counter_resets(telemetry)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "hashpartitioning(device_id" in plan and "chunk" in plan
