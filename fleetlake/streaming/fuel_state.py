"""The fuel-theft rule over micro-batches.

Between batches every vehicle carries its readings of the last five minutes
before its newest one.  A baseline older than that has been used up, so the
batch rule (:func:`fleetlake.operators.events.fuel_theft_detections`) over
the carry and the new readings finds the alerts of the whole history.

Readings of one instant stay in stream order.  Only the first of them can
fire, so no later record takes an alert back.  Late readings (see
:mod:`fleetlake.streaming.ordering`) raise no alert and are reported once per
value.

A batch publishes its carry, with its number, after everything else is
written.  A replayed batch finds either the carry it started from or its own
number, and so gives the same rows or none.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.events import FUEL_WINDOW_SECONDS, fuel_theft_detections
from fleetlake.sources.versioned import read_marker, write_marker
from fleetlake.streaming.ordering import (POSITION, first_of_each_value, remember_values, split_late, values_folder,
                                          without_known_values)

READING_SCHEMA = ("device_id bigint, id bigint, ts timestamp, fuel_level int, address string, latitude double, "
                  "longitude double, timestamp timestamp, partition int, offset bigint")
# Name of the file that holds the last finished batch and the folder of its carry.
CARRY_MARKER = "_CARRY"


def next_carry(readings: DataFrame) -> DataFrame:
    """The readings that later ones may still be compared with."""
    newest = readings.groupBy("device_id").agg(F.max("ts").alias("newest"))
    window = F.make_dt_interval(secs=F.lit(FUEL_WINDOW_SECONDS))
    return readings.join(newest, "device_id").where(F.col("ts") > F.col("newest") - window).drop("newest").distinct()


def fuel_batch(readings: DataFrame, batch_id: int, state_dir: str, write) -> None:
    """Judge one micro-batch of readings and keep what later batches need under ``state_dir``.

    ``write`` receives the readings that fire and the late ones, and must
    store them so that writing them again adds nothing.
    """
    spark = readings.sparkSession
    published = json.loads(read_marker(spark, state_dir, CARRY_MARKER) or "null")
    if published and published["batch"] >= batch_id:
        return
    carry = (spark.read.schema(READING_SCHEMA).parquet(os.path.join(state_dir, published["carry"])) if published
             else spark.createDataFrame([], READING_SCHEMA))
    once = first_of_each_value(readings).persist()
    in_time, late = split_late(once, carry, "ts")
    columns = carry.columns
    known = in_time.select(*columns, F.lit(False).alias("carried")).unionByName(
        carry.withColumn("carried", F.lit(True))).persist()

    late = without_known_values(late, batch_id, values_folder(state_dir), first=not published)
    write(fuel_theft_detections(known, ties=POSITION).where(~F.col("carried")).select(*columns), late)
    remember_values(once, batch_id, values_folder(state_dir))
    folder = f"carry-{batch_id}-{uuid.uuid4().hex}"
    next_carry(known.drop("carried")).write.parquet(os.path.join(state_dir, folder))
    write_marker(spark, state_dir, CARRY_MARKER, json.dumps({"batch": batch_id, "carry": folder}))
    known.unpersist()
    once.unpersist()
