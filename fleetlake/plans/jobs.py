"""Batch jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``telemetry.parquet``, ``journey_records.parquet``, ...) and returns the
job's result as a DataFrame.  Jobs that maintain a table also write it: the
output folder is a parameter, and by default a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so that a job
run on a cluster never writes to machine-local storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import events as ev
from fleetlake.operators import (alert_context, frames_table, meetings, percentiles, places, quality, reports, routes,
                                 store)
from fleetlake.operators import similar_tracks as tracks_alike
from fleetlake.operators import journeys as jr
from fleetlake.operators.chunks import session_chunk_seconds
from fleetlake.operators.journey_steps import frame_steps, journey_tracks as tracks
from fleetlake.operators.frames import usable_frames
from fleetlake.session import checkpoint_dir
from fleetlake.sources.paths import modification_time
from fleetlake.sources.tables import (EVENT_RECORDS, JOURNEY_RECORDS, ROUTE_EXAMPLES, TELEMETRY,
                                      read_table)
from fleetlake.sources.versioned import current_version_path, read_versioned, write_versioned


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """``output_dir`` if given, else a new folder for this run under the shared checkpoint folder."""
    if output_dir:
        return output_dir
    return os.path.join(checkpoint_dir(spark), "fleetlake-output", job, uuid.uuid4().hex)


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TELEMETRY)


def chunk_seconds_for(telemetry: DataFrame, minimum: int = 60) -> int:
    """Chunk length for per-vehicle windows over ``telemetry`` (see ``session_chunk_seconds``)."""
    return session_chunk_seconds(telemetry.sparkSession, minimum)


def fuel_chunk_seconds(telemetry: DataFrame, chunk: int | None = None) -> int:
    """Chunk length for the fuel rule, never shorter than its five-minute window."""
    if chunk is not None:
        return max(chunk, ev.FUEL_WINDOW_SECONDS)
    return chunk_seconds_for(telemetry, ev.FUEL_WINDOW_SECONDS)


def all_events(telemetry: DataFrame, chunk: int | None = None) -> DataFrame:
    """Throttle and fuel-theft alerts of a telemetry table."""
    return ev.throttle_events(telemetry).unionByName(
        ev.fuel_theft_events(telemetry, chunk_seconds=fuel_chunk_seconds(telemetry, chunk)))


def _journeys(telemetry: DataFrame, chunk: int | None = None) -> DataFrame:
    return jr.journeys(telemetry, chunk if chunk is not None else chunk_seconds_for(telemetry))


# -- journeys and alerts -----------------------------------------------------

def journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys of every vehicle in the telemetry table."""
    return _journeys(_telemetry(spark, tables_dir))


def incomplete_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys the journeys table would reject, with the reason."""
    return jr.incomplete_journeys(_journeys(_telemetry(spark, tables_dir)))


def throttle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.throttle_events(_telemetry(spark, tables_dir))


def fuel_theft_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    telemetry = _telemetry(spark, tables_dir)
    return ev.fuel_theft_events(telemetry, chunk_seconds=fuel_chunk_seconds(telemetry))


# -- data quality -------------------------------------------------------------

def quarantine_bad_frames(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined telemetry apart; return the quarantined rows."""
    out = output_folder(spark, "quarantine_bad_frames", output_dir)
    clean, bad = quality.split_bad_frames(_telemetry(spark, tables_dir))
    clean.write.mode("errorifexists").parquet(os.path.join(out, "clean"))
    bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def late_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_frames(_telemetry(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    telemetry = _telemetry(spark, tables_dir)
    return quality.counter_resets(telemetry, chunk_seconds_for(telemetry))


# -- reports ------------------------------------------------------------------

def daily_device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    telemetry = _telemetry(spark, tables_dir)
    chunk = chunk_seconds_for(telemetry)
    return reports.daily_device_report(_journeys(telemetry, chunk), all_events(telemetry, chunk))


def journey_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    telemetry = _telemetry(spark, tables_dir)
    chunk = chunk_seconds_for(telemetry)
    return reports.journey_event_counts(_journeys(telemetry, chunk), all_events(telemetry, chunk), chunk)


def route_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_label_summary(read_table(spark, tables_dir, JOURNEY_RECORDS))


def approx_active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_devices_daily(_telemetry(spark, tables_dir))


# -- stored tables --------------------------------------------------------------

def frames_table_load(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Append distinct frames to the frames table and rejected rows to a rejects table."""
    out = output_folder(spark, "frames_table_load", output_dir)
    stored, rejected = frames_table.load_frames(_telemetry(spark, tables_dir))
    run = uuid.uuid4().hex
    target = os.path.join(out, "frames")
    stored.withColumn("load_id", F.lit(run)).write.mode("append").partitionBy("load_id").parquet(target)
    rejected.write.mode("append").parquet(os.path.join(out, "frame_rejects"))
    return (spark.read.parquet(target).where(F.col("load_id") == run)
            .select(*frames_table.FRAME_RECORD_COLUMNS))


def event_store_dedup(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Rewrite the events table with one row per event id, replacing it atomically."""
    table = os.path.join(output_folder(spark, "event_store_dedup", output_dir), "events")
    write_versioned(read_table(spark, tables_dir, EVENT_RECORDS), table)
    write_versioned(store.dedup_events(read_versioned(spark, table)), table)
    return read_versioned(spark, table)


def event_store_rebuild(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Replace stored alerts by those of the full history, keeping newer ones, atomically."""
    table = os.path.join(output_folder(spark, "event_store_rebuild", output_dir), "events")
    if current_version_path(spark, table) is None:
        write_versioned(read_table(spark, tables_dir, EVENT_RECORDS), table)
    telemetry = _telemetry(spark, tables_dir)
    write_versioned(store.rebuild_events(all_events(telemetry), usable_frames(telemetry),
                                         read_versioned(spark, table)), table)
    return read_versioned(spark, table)


def journey_store_upsert(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Merge journeys computed from telemetry into the stored journeys, atomically."""
    table = os.path.join(output_folder(spark, "journey_store_upsert", output_dir), "journeys")
    write_versioned(read_table(spark, tables_dir, JOURNEY_RECORDS), table)
    merged = store.upsert_journeys(_journeys(_telemetry(spark, tables_dir)),
                                   read_versioned(spark, table))
    write_versioned(merged, table)
    return read_versioned(spark, table)


# -- route model ----------------------------------------------------------------

def route_model_training_job(spark: SparkSession, tables_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Train, tune, evaluate and save the route model; return its held-out metrics.

    The saved model is loaded again and must label the examples as before.
    """
    path = model_path or _default_model_path(spark, tables_dir)
    examples = read_table(spark, tables_dir, ROUTE_EXAMPLES)
    trained = routes.train_route_model(examples)
    routes.save_route_model(trained, path)
    before, after = (routes.label_routes(examples, model) for model in (trained.model, routes.load_route_model(path)))
    if not before.exceptAll(after).isEmpty():
        raise RuntimeError(f"the model saved at {path} predicts other labels than the trained one")
    return trained.metrics


def _default_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Model folder for a tables folder: one per training table version."""
    stamp = modification_time(spark, os.path.join(tables_dir, f"{ROUTE_EXAMPLES}.parquet"))
    digest = hashlib.sha1(f"{os.path.abspath(tables_dir)}|{stamp}".encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "fleetlake-output", "route_model", digest)


def fitted_route_model(spark: SparkSession, tables_dir: str, model_path: str | None):
    """Load the route model at ``model_path`` (or the default one); train it if absent."""
    path = model_path or _default_model_path(spark, tables_dir)
    if routes.route_model_exists(spark, path):
        return routes.load_route_model(path)
    trained = routes.train_route_model(read_table(spark, tables_dir, ROUTE_EXAMPLES))
    routes.save_route_model(trained, path)
    return routes.load_route_model(path)


def labeled_journeys(spark: SparkSession, tables_dir: str,
                     model_path: str | None = None) -> DataFrame:
    """Journeys labelled with their route, or ``unknown`` below 0.90 confidence."""
    model = fitted_route_model(spark, tables_dir, model_path)
    return routes.label_routes(_journeys(_telemetry(spark, tables_dir)), model)


def relabel_stored_journeys(spark: SparkSession, tables_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Stored journeys (one per id) labelled again with the current route model."""
    model = fitted_route_model(spark, tables_dir, model_path)
    stored = read_table(spark, tables_dir, JOURNEY_RECORDS).dropDuplicates(["id"])
    return routes.label_routes(stored, model, keep_label_without_coordinates=True)


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows of the route model, per label."""
    return routes.split_counts(read_table(spark, tables_dir, ROUTE_EXAMPLES))


def route_coordinate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_coordinate_stats(read_table(spark, tables_dir, ROUTE_EXAMPLES))


def journey_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ignition-on frame: its run, whether it started it, the run's bounds and the counter steps."""
    telemetry = _telemetry(spark, tables_dir)
    return frame_steps(jr.journey_frames(telemetry), chunk_seconds_for(telemetry))


def journey_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driven track of every journey and its length by GPS."""
    telemetry = _telemetry(spark, tables_dir)
    return tracks(jr.journey_frames(telemetry), chunk_seconds_for(telemetry))


# -- places, tracks and meetings ---------------------------------------------------

def recurring_vehicle_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes that a vehicle drives repeatedly but that have no known label."""
    return places.recurring_routes(read_table(spark, tables_dir, JOURNEY_RECORDS))


def parking_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where the journeys of the fleet regularly end."""
    return places.parking_places(_journeys(_telemetry(spark, tables_dir)))


def vehicle_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicles that met apart from all others, per day."""
    return meetings.vehicle_meetings(usable_frames(_telemetry(spark, tables_dir), "latitude", "longitude"))


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every journey the journey of another vehicle that took most nearly the same way."""
    telemetry = _telemetry(spark, tables_dir)
    return tracks_alike.similar_tracks(tracks_alike.journey_cells(jr.journey_frames(telemetry), chunk_seconds_for(telemetry)))


def alerts_with_latest_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts with what their vehicle last reported at that moment."""
    telemetry = _telemetry(spark, tables_dir)
    return alert_context.alerts_with_latest_frame(
        read_table(spark, tables_dir, EVENT_RECORDS), usable_frames(telemetry, *alert_context.FRAME_VALUES), chunk_seconds_for(telemetry))


def delay_speed_percentiles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store daily sketches of delay and speed per fleet; return percentiles per day and over all days."""
    store_dir = os.path.join(output_folder(spark, "delay_speed_percentiles", output_dir), "sketches")
    frames = usable_frames(_telemetry(spark, tables_dir), "received", "speed", "tenant_id")
    percentiles.daily_sketches(frames).write.mode("errorifexists").parquet(store_dir)
    daily = spark.read.parquet(store_dir)
    return percentiles.percentiles(daily.unionByName(percentiles.whole_history(daily)))
