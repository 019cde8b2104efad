"""Journeys seen frame by frame: counter steps for audits, tracks for maps.

Both start from the frames' stretches between ignition changes within a time
chunk (:func:`fleetlake.operators.journeys.frame_runs`).  The linked pieces
say which journey each stretch belongs to, and frames meet them on (vehicle,
chunk, stretch), so no key is larger than one chunk of one vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS
from fleetlake.operators.journeys import fold_runs, frame_runs, link_pieces, merge_linked

EARTH_RADIUS_METRES = 6_371_000
_STRETCH = ["device_id", "chunk", "local_run"]


def frame_steps(frames: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every ignition-on frame with its journey.

    Adds to the columns of ``journey_frames``: ``journey`` (number within the
    vehicle), ``starts_journey`` (the ignition was switched on since the
    vehicle's previous frame), the journey's ``start_*`` and ``end_*`` values,
    and ``distance`` and ``consumption``, the counter steps since the
    journey's previous frame.  The steps of a journey sum to its totals.
    """
    runs = frame_runs(frames, chunk_seconds)
    linked = link_pieces(fold_runs(runs)).where("has_on")
    bounds = merge_linked(linked).select(
        "device_id", "journey", F.col("start.ts").alias("start_timestamp"),
        *[F.col(f"start.{c}").alias(f"start_{c}") for c in ("address", "latitude", "longitude")],
        F.col("end_ts").alias("end_timestamp"), "end_address", "end_latitude", "end_longitude")
    stretches = linked.select(
        *_STRETCH, "journey", "border_distance", "border_fuel",
        ((F.col("local_run") == 0) & (F.col("starts_journey") == 1)).alias("starts_chunk"),
    ).join(bounds, ["device_id", "journey"])

    def step(within: str, border: str) -> Column:
        at_border = F.col("opens_chunk") & (F.col("local_run") == 0)
        return F.when(at_border, F.col(border)).otherwise(F.coalesce(within, F.lit(0))).cast("long")

    started = (F.col("local_change") == 1) | (F.col("opens_chunk") & F.col("starts_chunk"))
    return runs.where("ignition").join(stretches, _STRETCH).select(
        *frames.columns, "journey", started.alias("starts_journey"), *bounds.columns[2:],
        step("distance_step", "border_distance").alias("distance"),
        step("fuel_step", "border_fuel").alias("consumption"))


def track_length(points: Column) -> Column:
    """Metres along an array of points with ``latitude`` and ``longitude``, on great circles."""
    def leg(a: Column, b: Column) -> Column:
        up = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
        across = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
        h = up * up + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * across * across
        return F.lit(2.0 * EARTH_RADIUS_METRES) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

    legs = F.greatest(F.size(points) - 1, F.lit(0))
    return F.aggregate(F.zip_with(F.slice(points, 1, legs), F.slice(points, 2, legs), leg),
                       F.lit(0.0), lambda total, metres: total + metres)


def journey_tracks(frames: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``points`` (time, latitude, longitude) and ``gps_distance`` in metres of every journey.

    Repeated frames give repeated points, and frames without coordinates give
    none.  The result holds one journey's points in one row.
    """
    runs = frame_runs(frames, chunk_seconds)
    linked = link_pieces(fold_runs(runs)).where("has_on")
    located = runs.where("ignition and latitude is not null and longitude is not null")
    stretches = located.groupBy(*_STRETCH).agg(
        F.collect_list(F.struct("ts", "id", "latitude", "longitude")).alias("points"))
    points = (stretches.join(linked.select(*_STRETCH, "journey"), _STRETCH)
              .groupBy("device_id", "journey")
              .agg(F.array_sort(F.flatten(F.collect_list("points"))).alias("points")))
    named = F.transform(F.coalesce("points", F.array()), lambda p: F.struct(
        p["ts"].alias("timestamp"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude")))
    return (merge_linked(linked).join(points, ["device_id", "journey"], "left")
            .select("device_id", F.col("start.ts").alias("start_timestamp"),
                    F.col("end_ts").alias("end_timestamp"), named.alias("points"))
            .withColumn("gps_distance", track_length(F.col("points"))))
