"""Percentiles from stored sketches.

A KLL sketch summarises the values of one fleet and day in a few kilobytes.
Sketches merge, so longer periods need no second look at the frames.  With
``SKETCH_SIZE`` the rank of a percentile is off by less than half a percent of
the values, whatever their number or distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import utc_date

SKETCH_SIZE = 1000
MEASURES = ("delay", "speed")
SHARES = (0.5, 0.95)


def daily_sketches(frames: DataFrame) -> DataFrame:
    """Number of frames and sketches of delay (seconds) and speed per ``tenant_id`` and UTC ``day``."""
    delay = (F.unix_micros("received") - F.unix_micros("ts")) / 1e6
    return (frames.select("tenant_id", utc_date(F.col("ts")).alias("day"), delay.alias("delay"), F.col("speed").cast("double").alias("speed"))
            .groupBy("tenant_id", "day").agg(
                F.count("*").alias("frames"), *[F.count(name).alias(f"{name}_values") for name in MEASURES],
                *[F.kll_sketch_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"{name}_sketch") for name in MEASURES]))


def whole_history(sketches: DataFrame) -> DataFrame:
    """The rows of :func:`daily_sketches` merged over all days, with a NULL ``day``."""
    return sketches.groupBy("tenant_id").agg(
        F.lit(None).cast("date").alias("day"), F.sum("frames").alias("frames"),
        *[F.sum(f"{name}_values").alias(f"{name}_values") for name in MEASURES],
        *[F.kll_merge_agg_double(f"{name}_sketch").alias(f"{name}_sketch") for name in MEASURES])


def percentiles(sketches: DataFrame) -> DataFrame:
    """Median and 95th percentile of every sketch; NULL where there were no values."""
    return sketches.select("tenant_id", "day", "frames", *[
        F.when(F.col(f"{name}_values") > 0, F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(share)))
        .alias(f"{name}_p{round(share * 100)}") for name in MEASURES for share in SHARES])
