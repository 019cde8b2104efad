"""JSON-lines telemetry files read with the fixed frame schema.

``strict`` reading fails the job on the first malformed record (for trusted
exports); permissive reading turns malformed values into NULL.  For dumps
that must be loaded whatever their quality, use
:mod:`fleetlake.sources.dumps`, which quarantines whole bad lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import TELEMETRY_SCHEMA


def read_telemetry_json(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.schema(TELEMETRY_SCHEMA).option("mode", mode).json(path)


def merge_telemetry(*dumps: DataFrame) -> DataFrame:
    """Concatenate dumps by column name, keeping duplicates."""
    merged = dumps[0]
    for other in dumps[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def write_telemetry_parquet(frames: DataFrame, path: str) -> None:
    """Land nested telemetry as a new Parquet dataset, for vectorized, pruned reads."""
    frames.write.mode("errorifexists").parquet(path)
