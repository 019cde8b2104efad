"""Parquet tables kept by day, of which a write replaces only the days it touches.

A small marker file names the folder of every day.  A write puts the new form
of its days into a new folder and then replaces the marker, so readers see all
of a write or nothing of it.  Earlier folders stay in place for their readers.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from fleetlake.functions.parsing import utc_date
from fleetlake.sources.versioned import read_marker, write_marker

DAYS_MARKER = "_DAYS"


def read_days(spark: SparkSession, table_dir: str, schema, days: list[str] | None = None) -> DataFrame:
    """The rows of a table, or of some of its days; none if nothing is stored."""
    stored = json.loads(read_marker(spark, table_dir, DAYS_MARKER) or "{}")
    folders = [os.path.join(table_dir, folder) for day, folder in stored.items() if days is None or day in days]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_days(new: DataFrame, table_dir: str, time: Column, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the days of ``new`` by ``merge(new rows, stored rows of those days)``.

    ``time`` is the timestamp whose UTC date says which day a row belongs to;
    merging must not move rows to other days.  Merging rows again should change
    nothing, so that a repeated write is harmless.
    """
    spark = new.sparkSession
    days = [str(row.day) for row in new.select(utc_date(time).alias("day")).distinct().collect()]
    if not days:
        return
    folder = f"write-{uuid.uuid4().hex}"
    merged = merge(new, read_days(spark, table_dir, new.schema, days))
    merged.withColumn("day", utc_date(time)).write.partitionBy("day").parquet(os.path.join(table_dir, folder))
    stored = json.loads(read_marker(spark, table_dir, DAYS_MARKER) or "{}")
    write_marker(spark, table_dir, DAYS_MARKER, json.dumps(stored | {day: os.path.join(folder, f"day={day}") for day in days}))
