"""Journeys of different vehicles that took nearly the same way.

A journey is reduced to the set of map cells (0.01 degrees) that its frames lie
in.  Two journeys are as similar as the share of cells that both have among
those that either has.

Journeys with equal sets are found by grouping.  Only sets that a single
vehicle drove are searched for among the others.  Two sets of at least the
wanted similarity always share one of their rarest cells, so each set is listed
under so many of its rarest cells as its size requires, and only sets that meet
under a cell are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS
from fleetlake.operators.journeys import fold_runs, frame_runs, link_pieces, merge_linked
from fleetlake.sources.landing import landed

MIN_PERCENT = 80
_STRETCH = ["device_id", "chunk", "local_run"]


def journey_cells(frames: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``device_id``, ``start_timestamp``, ``end_timestamp`` and sorted ``cells`` of every journey with a located frame."""
    def part(name: str):
        return F.floor(F.col(name).cast("decimal(20,15)") * 100).cast("bigint")  # exact, so 40.29 stays in its cell

    runs = frame_runs(frames, chunk_seconds)
    linked = link_pieces(fold_runs(runs)).where("has_on")
    seen = (runs.where("ignition and latitude is not null and longitude is not null")
            .select(*_STRETCH, (part("latitude") * 100_000 + part("longitude")).alias("cell")).distinct())
    cells = (seen.join(linked.select(*_STRETCH, "journey"), _STRETCH).groupBy("device_id", "journey")
             .agg(F.sort_array(F.collect_set("cell")).alias("cells")))
    return merge_linked(linked).join(cells, ["device_id", "journey"]).select(
        "device_id", F.col("start.ts").alias("start_timestamp"), F.col("end_ts").alias("end_timestamp"), "cells")


def similar_tracks(journeys: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Each journey with the most similar one of another vehicle, from ``min_percent`` on.

    ``journeys`` comes from :func:`journey_cells`.  Of equally similar journeys any is named.
    """
    journey = F.struct("device_id", "start_timestamp", "end_timestamp")
    journeys = landed(journeys, "journey-cells")
    # Of each set the journeys of its first and last vehicle stand for all.
    sets = landed(journeys.groupBy("cells").agg(F.min(journey).alias("first"), F.max(journey).alias("last"))
                  .withColumn("size", F.size("cells")), "cell-sets")

    frequency = sets.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("sets"))
    ranked = (sets.select("cells", "size", F.explode("cells").alias("cell")).join(frequency, "cell")
              .groupBy("cells", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "cell"))).alias("rarest")))
    listed = F.expr(f"size - (size * {min_percent} + 99) div 100 + 1").cast("int")
    entries = landed(ranked.select("cells", "size", F.explode(F.slice("rarest", F.lit(1), listed)).alias("r"))
                     .select("cells", "size", "r.cell"), "rarest-cells")
    alone = sets.where("first.device_id = last.device_id")
    asked = entries.join(alone.select("cells", F.col("first.device_id").alias("device_id")), "cells").select(
        F.col("cells").alias("own"), F.col("size").alias("own_size"), "device_id", "cell")
    shared = F.size(F.array_intersect("own", "cells"))
    pairs = (asked.join(entries, "cell")
             .where(f"own <> cells and size * 100 >= own_size * {min_percent} and own_size * 100 >= size * {min_percent}")
             .withColumn("shared", shared).withColumn("either", F.col("size") + F.col("own_size") - F.col("shared"))
             .where(f"shared * 100 >= either * {min_percent}").select("own", "device_id", "cells", "shared", "either").distinct()
             .join(sets.select("cells", "first", "last"), "cells"))
    other = F.when(F.col("first.device_id") != F.col("device_id"), F.col("first")).when(
        F.col("last.device_id") != F.col("device_id"), F.col("last"))
    similarity = F.col("shared") / F.col("either")
    best = (pairs.withColumn("other", other).where("other is not null").withColumn("similarity", similarity)
            .groupBy("own").agg(F.max(F.struct("similarity", "other")).alias("best"))
            .select(F.col("own").alias("cells"), "best.other", "best.similarity"))
    # Sets of several vehicles need no search: another vehicle drove the same cells.
    twin = F.when(F.col("first.device_id") != F.col("device_id"), F.col("first")).otherwise(F.col("last"))
    same = journeys.join(sets.where("first.device_id <> last.device_id"), "cells").select(
        *journeys.columns[:3], twin.alias("other"), F.lit(1.0).alias("similarity"))
    near = journeys.join(best, "cells").select(*journeys.columns[:3], "other", "similarity")
    return same.unionByName(near).select(
        *journeys.columns[:3], *[F.col(f"other.{name}").alias(f"other_{name}") for name in journeys.columns[:3]], "similarity")
