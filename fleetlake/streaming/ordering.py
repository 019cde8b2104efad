"""Records in stream order: values that were sent twice, and frames that come too late.

Records are ordered by the time they were appended, then by partition and
offset.  A value that is byte for byte equal to an earlier one counts once.  A
row is *late* when an earlier record holds a later row of its vehicle.

Repeated values that are not late need no memory, since nothing came between.
Late ones are compared with all values seen so far, which are kept by the day
of the row, because a value may be sent again at any later time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.parsing import utc_date
from fleetlake.operators.chunks import DEFAULT_CHUNK_SECONDS, chunk_of

POSITION = ("timestamp", "partition", "offset")
VALUE_SCHEMA = "value_hash string, batch bigint, day date"


def first_of_each_value(rows: DataFrame) -> DataFrame:
    """The row of the earliest record for each ``value_hash``."""
    others = F.struct(*[c for c in rows.columns if c != "value_hash"])
    return rows.groupBy("value_hash").agg(F.min_by(others, F.struct(*POSITION)).alias("r")).select("value_hash", "r.*")


def split_late(rows: DataFrame, carried: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """(rows in time, late rows), both with ``newest_ts`` of the vehicle's earlier records.

    ``order`` names the columns, ``ts`` first, that say which of a vehicle's
    rows is later; ``carried`` has them for rows of earlier batches.  Rows are
    walked in stream order within (vehicle, hour of the record); earlier hours
    and ``carried`` arrive as one row per vehicle and hour.
    """
    place = F.struct(*order)
    slotted = rows.withColumn("slot", chunk_of(F.col("timestamp"), DEFAULT_CHUNK_SECONDS)).withColumn("place", place)
    newest = (slotted.select("device_id", "slot", "place")
              .unionByName(carried.select("device_id", F.lit(-2 ** 62).cast("bigint").alias("slot"), place.alias("place")))
              .groupBy("device_id", "slot").agg(F.max("place").alias("place")))
    by_slot = Window.partitionBy("device_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = newest.select("device_id", "slot", F.max("place").over(by_slot).alias("slot_newest"))
    in_slot = (Window.partitionBy("device_id", "slot").orderBy(*POSITION)
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = (slotted.join(before, ["device_id", "slot"])
              .withColumn("newest", F.greatest("slot_newest", F.max("place").over(in_slot)))
              .withColumn("late", F.coalesce(F.col("place") < F.col("newest"), F.lit(False)))
              .withColumn("newest_ts", F.col("newest.ts")).drop("slot", "slot_newest", "place", "newest"))
    return marked.where("not late").drop("late"), marked.where("late").drop("late")


def without_known_values(late: DataFrame, batch_id: int, folder: str, first: bool) -> DataFrame:
    """``late`` without values that earlier batches have seen; the ``first`` batch has none before it."""
    days = [] if first else [r.day for r in late.select(utc_date(F.col("ts")).alias("day")).distinct().collect()]
    if not days:
        return late
    earlier = (late.sparkSession.read.schema(VALUE_SCHEMA).parquet(folder)
               .where(F.col("day").isin(days) & (F.col("batch") < batch_id)))
    return late.join(earlier, "value_hash", "left_anti")


def remember_values(rows: DataFrame, batch_id: int, folder: str) -> None:
    (rows.select("value_hash", F.lit(batch_id).cast("bigint").alias("batch"), utc_date(F.col("ts")).alias("day"))
     .write.mode("append").partitionBy("day").parquet(folder))


def values_folder(state_dir: str) -> str:
    return os.path.join(state_dir, "values")
