"""Pairs of vehicles that met apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import utc_date
from fleetlake.operators.chunks import MICROS
from fleetlake.operators.grid import around, is_near, micro_degrees, with_cells
from fleetlake.sources.landing import landed

# Frames at most this far apart in time can be near each other.
REACH_MICROS = 300 * MICROS
_CELL = ["slot", "row", "column"]


# Cells along each side of a block.
_SIDE = 8


def _block(cell: Column) -> Column:
    return F.floor(cell / _SIDE).cast("bigint")


def _quiet_cells(cells: DataFrame) -> DataFrame:
    """Cells of at most two vehicles that have company, with one row for each cell with frames in and around them.

    That cell is in the columns ``near_slot``, ``near_row`` and ``near_column``.

    Blocks of cells are brought together with the cells at their borders, so a
    cell is sent about twice, and not to each of the 27 cells around it.
    """
    blocks = [f"{axis}_block" for axis in _CELL]
    for axis, block in zip(_CELL, blocks):
        cells = cells.withColumn(block, F.explode(F.array_distinct(F.array(_block(F.col(axis) - 1), _block(F.col(axis) + 1)))))
    met = cells.repartition(*blocks).withColumn("place", F.lit(0))
    for axis, block in zip(_CELL, blocks):
        met = (met.withColumn("from", F.col(axis)).withColumn(axis, around(axis)).where(_block(F.col(axis)) == F.col(block))
               .withColumn("place", F.col("place") * 3 + (F.col("from") - F.col(axis) + 1).cast("int")))
    # Each of the 27 places in and around a cell has a bit; the cell itself is the one in the middle.
    quiet = (met.groupBy(*blocks, *_CELL).agg(
        F.max(F.when(F.col("place") == 13, F.col("vehicles"))).alias("vehicles"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.bit_or(F.expr("shiftleft(1, place)")).alias("places"))
        .where("vehicles <= 2 and least <> greatest"))
    place = F.explode(F.filter(F.sequence(F.lit(0), F.lit(26)), lambda n: F.getbit("places", n) == 1))
    steps = {axis: F.floor(F.col("place") / 3 ** (2 - k)) % 3 - 1 for k, axis in enumerate(_CELL)}
    return quiet.select(*_CELL, place.alias("place")).select(
        *_CELL, *[(F.col(axis) + step).cast("bigint").alias(f"near_{axis}") for axis, step in steps.items()])


def vehicle_meetings(frames: DataFrame) -> DataFrame:
    """Pairs of vehicles with the days on which they met, and the frames that show it.

    A frame shows a meeting when the frames near it (see
    :mod:`fleetlake.operators.grid`, and at most five minutes apart) belong to
    exactly one other vehicle.  Frames equal in vehicle, time and place count
    once.

    Frames are sorted into cells of space and time one reach wide, so all frames
    of a cell are near each other.  A cell with three vehicles, as in a busy
    depot, therefore holds no meeting.  Frames of other cells are compared only
    where some other vehicle is in a cell around theirs.
    """
    points = (frames.select("device_id", "ts", micro_degrees(F.col("latitude")).alias("latitude"),
                            micro_degrees(F.col("longitude")).alias("longitude"))
              .dropna(subset=["latitude", "longitude"]).distinct())
    micros = F.unix_micros("ts")
    points = landed(with_cells(points).withColumn("micros", micros).withColumn("slot", F.floor(micros / REACH_MICROS).cast("bigint")), "meeting-frames")

    vehicles = points.groupBy(*_CELL, "device_id").agg(F.count("*").alias("frames"))
    cells = vehicles.groupBy(*_CELL).agg(F.count("*").alias("vehicles"), F.min("device_id").alias("least"), F.max("device_id").alias("greatest"))
    asked = points.join(_quiet_cells(cells), _CELL).select(
        F.struct("device_id", "ts", "latitude", "longitude").alias("own"), *[F.col(f"near_{axis}").alias(axis) for axis in _CELL])
    own = F.col("own")
    near = asked.join(points, _CELL).where(
        (F.col("device_id") != own["device_id"]) & (F.abs(F.col("micros") - F.unix_micros(own["ts"])) <= REACH_MICROS)
        & is_near(own["latitude"], own["longitude"], F.col("latitude"), F.col("longitude")))
    met = near.groupBy("own").agg(F.min("device_id").alias("other"), F.max("device_id").alias("last")).where("other = last")
    return met.groupBy(F.least("own.device_id", "other").alias("device_id_a"), F.greatest("own.device_id", "other").alias("device_id_b"),
                       utc_date(own["ts"]).alias("day")).agg(
        F.count("*").alias("frames"), F.min("own.ts").alias("first_seen"), F.max("own.ts").alias("last_seen"))


def _reference_sql() -> str:
    from fleetlake.operators.frames import PARSED_FRAMES_SQL
    return f"""
WITH p AS (
  SELECT DISTINCT device_id, ts, CAST(round(CAST(latitude AS DECIMAL(18,12)), 6) * 1000000 AS BIGINT) AS y,
    CAST(round(CAST(longitude AS DECIMAL(18,12)), 6) * 1000000 AS BIGINT) AS x
  FROM ({PARSED_FRAMES_SQL}) f WHERE device_id IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
m AS (
  SELECT a.device_id, a.ts, a.y, a.x, min(b.device_id) AS other
  FROM p a JOIN p b ON a.device_id <> b.device_id AND abs(a.y - b.y) <= 1000 AND abs(a.x - b.x) <= 1000
    AND b.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts + INTERVAL 5 MINUTE
  GROUP BY ALL HAVING min(b.device_id) = max(b.device_id)
)
SELECT least(device_id, other), greatest(device_id, other), CAST(ts AS DATE), count(*), min(ts), max(ts) FROM m GROUP BY 1, 2, 3
"""


# Reference SQL: every frame compared with every other one.
VEHICLE_MEETINGS_SQL = _reference_sql()
