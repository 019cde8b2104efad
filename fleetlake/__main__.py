"""Command line: run one job over a folder of tables and write its result.

    python -m fleetlake JOB TABLES_DIR OUTPUT [--master local[8]] [--conf key=value ...]

The result is written as Parquet to OUTPUT, which must not exist yet.  Set
``spark.checkpoint.dir`` (with ``--conf`` or the cluster's defaults) to a
shared folder on a cluster: jobs keep their side outputs and stream
checkpoints there.
"""

from __future__ import annotations

import argparse
import sys

from fleetlake.plans import incremental, jobs, streams, text_jobs
from fleetlake.session import build_session

JOBS = {
    "journeys": jobs.journeys,
    "incomplete_journeys": jobs.incomplete_journeys,
    "labeled_journeys": jobs.labeled_journeys,
    "journeys_incremental": incremental.journeys_incremental,
    "journey_steps": jobs.journey_steps,
    "journey_tracks": jobs.journey_tracks,
    "event_store_rebuild": jobs.event_store_rebuild,
    "split_counts": jobs.split_counts,
    "recurring_vehicle_routes": jobs.recurring_vehicle_routes,
    "parking_places": jobs.parking_places,
    "vehicle_meetings": jobs.vehicle_meetings,
    "similar_tracks": jobs.similar_tracks,
    "alerts_with_latest_frame": jobs.alerts_with_latest_frame,
    "delay_speed_percentiles": jobs.delay_speed_percentiles,
    "stream_fleet_activity_job": streams.stream_fleet_activity_job,
    "stream_journeys_job": streams.stream_journeys_job,
    "throttle_events": jobs.throttle_events,
    "fuel_theft_batch": jobs.fuel_theft_batch,
    "quarantine_bad_frames": jobs.quarantine_bad_frames,
    "late_frames": jobs.late_frames,
    "counter_resets": jobs.counter_resets,
    "daily_device_report": jobs.daily_device_report,
    "journey_event_counts": jobs.journey_event_counts,
    "route_label_summary": jobs.route_label_summary,
    "approx_active_devices_daily": jobs.approx_active_devices_daily,
    "frames_table_load": jobs.frames_table_load,
    "journey_store_upsert": jobs.journey_store_upsert,
    "event_store_dedup": jobs.event_store_dedup,
    "route_model_training_job": jobs.route_model_training_job,
    "relabel_stored_journeys": jobs.relabel_stored_journeys,
    "route_coordinate_stats": jobs.route_coordinate_stats,
    "batch_load_job": text_jobs.batch_load_job,
    "repair_encoding": text_jobs.repair_encoding,
    "infer_json_schema": text_jobs.infer_json_schema,
    "stream_fuel_theft_job": streams.stream_fuel_theft_job,
    "stream_throttle_job": streams.stream_throttle_job,
    "stream_late_frames": streams.stream_late_frames,
    "stream_fleet_status_job": streams.stream_fleet_status_job,
    "undecodable_messages": streams.undecodable_messages,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"fleetlake-{args.job}", extra_conf=conf)
    try:
        JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
