"""Places from points that lie close together.

Two points are *near* when their latitudes and longitudes each differ by at
most 0.001 degrees (about 100 m).  Coordinates are compared exactly, as whole
millionths of a degree.

Points are sorted into cells one reach wide.  Points of one cell are always
near each other, so a cell counts as one item however many points it has.  Two
neighbouring cells are linked when some point of one is near some point of the
other.  That is decided from the outermost points of each row of a cell, of
which there are a thousand at most, and never from pairs of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.landing import landed

MICRO = 1_000_000
# Points at most this many millionths of a degree apart on both axes are near.
REACH = 1000
_CELL = ["row", "column"]


def micro_degrees(degrees: Column) -> Column:
    """Degrees rounded half-up to six decimals, as whole millionths."""
    return F.round(F.round(degrees, 6) * MICRO).cast("bigint")


def degrees(micro: Column) -> Column:
    return micro / F.lit(float(MICRO))


def cell_of(micro: Column) -> Column:
    return F.floor(micro / REACH).cast("bigint")


def with_cells(points: DataFrame) -> DataFrame:
    """``points`` with the ``row`` and ``column`` of their cell, from ``latitude`` and ``longitude`` in millionths."""
    return points.withColumns({"row": cell_of(F.col("latitude")), "column": cell_of(F.col("longitude"))})


def around(column: str) -> Column:
    """A cell's number and those of its two neighbours on one axis, one per row."""
    return F.explode(F.sequence(F.col(column) - 1, F.col(column) + 1))


def is_near(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    return (F.abs(latitude - other_latitude) <= REACH) & (F.abs(longitude - other_longitude) <= REACH)


def cell_links(points: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring cells that hold near points of equal ``keys``: ``a`` and ``b``, structs of keys, row and column.

    Every cell meets the cells to its east, north, north-east and north-west.
    Seen from the border between two cells, a point of the first is near one of
    the second exactly when the second point lies no further out on both axes.
    """
    east, north = F.pmod("longitude", F.lit(REACH)), F.pmod("latitude", F.lit(REACH))
    west = REACH - 1 - east
    nothing = F.lit(0).cast("bigint")
    # Steps to the neighbour, and how far out a point lies on the axes that matter for it.
    directions = [(0, 1, east, nothing), (1, 0, nothing, north), (1, 1, east, north), (1, -1, west, north)]
    roles = [F.struct(F.lit(up).alias("up"), F.lit(right).alias("right"), (F.col("row") - up * second).alias("row"),
                      (F.col("column") - right * second).alias("column"), out.alias("out"),
                      *[F.when(F.lit(second == role), height).alias(name) for role, name in ((0, "first"), (1, "second"))])
             for up, right, out, height in directions for second in (0, 1)]
    border = [*keys, "up", "right", *_CELL]
    rows = (points.select(*keys, *_CELL, "latitude", "longitude").distinct()
            .select(*keys, F.explode(F.array(*roles)).alias("r")).select(*keys, "r.*")
            .groupBy(*border, "out").agg(F.max("first").alias("first"), F.min("second").alias("second")))
    # The highest point of the first cell that lies at least as far out.
    highest = F.max("first").over(Window.partitionBy(*border).orderBy(F.desc("out")))
    linked = (rows.withColumn("linked", F.col("second") <= highest).groupBy(*border)
              .agg(F.max("linked").alias("linked")).where("linked"))
    return linked.select(F.struct(*keys, *_CELL).alias("a"), F.struct(
        *keys, (F.col("row") + F.col("up")).alias("row"), (F.col("column") + F.col("right")).alias("column")).alias("b"))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest reachable item for every linked item: ``item`` and ``group``.

    ``links`` has two columns ``a`` and ``b`` of one type.  Each step hangs an
    item's neighbours on the smallest of them, until only stars are left, so
    the number of steps grows with the logarithm of the longest chain.
    """
    def hung(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("item").agg(F.min("other").alias("least"))
        return pairs.join(least, "item").withColumn("least", F.least("item", "least"))

    pairs = landed(links.where("a <> b").select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("item", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            heads = pairs.select(F.col("other").alias("item"), F.col("other").alias("group")).distinct()
            return pairs.select("item", F.col("other").alias("group")).unionByName(heads)
        before = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("item"), F.col("item").alias("other")))
        larger = hung(both).where("other > item").select(F.col("other").alias("item"), F.col("least").alias("other"))
        smaller = hung(larger.distinct())
        pairs = landed(smaller.select(F.explode(F.array(*[
            F.struct(F.col(name).alias("item"), F.col("least").alias("other")) for name in ("item", "other")])).alias("p"))
            .select("p.*").where("item <> other").distinct(), "links")


def cell_places(points: DataFrame, keys: list[str]) -> DataFrame:
    """The place of every cell that holds points, a chain of near points of equal ``keys``.

    ``points`` comes from :func:`with_cells`.  Returns the keys, ``row``,
    ``column`` and the place's position: ``place_latitude`` and
    ``place_longitude`` of its point of smallest latitude, then longitude.
    """
    cells = points.groupBy(*keys, *_CELL).agg(F.min(F.struct("latitude", "longitude")).alias("corner"))
    groups = connected_groups(cell_links(points, keys))
    # A cell whose points are near no other cell is a place of its own.
    joined = (cells.withColumn("item", F.struct(*keys, *_CELL)).join(groups, "item", "left")
              .withColumn("group", F.coalesce("group", "item")))
    positions = joined.groupBy("group").agg(F.min("corner").alias("position"))
    return joined.join(positions, "group").select(
        *keys, *_CELL, F.col("position.latitude").alias("place_latitude"), F.col("position.longitude").alias("place_longitude"))
