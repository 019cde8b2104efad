"""Idempotent appends for micro-batch sinks.

Streams deliver at least once: a micro-batch can be replayed after a
failure, and the same record can arrive twice.  Every stored row therefore
has a deterministic key, and a batch appends only keys not stored yet.  The
anti-join reads only the day partitions the batch touches, so its cost
follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.parsing import utc_date


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def append_new(batch: DataFrame, path: str, keys: list[str], day_column: str) -> None:
    """Append rows of ``batch`` whose ``keys`` are not in the table at ``path``.

    The table is partitioned by ``day`` (the UTC date of ``day_column``).
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys).withColumn("day", utc_date(F.col(day_column)))
    if _exists(spark, path):
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        stored = (spark.read.schema(rows.schema).parquet(path)
                  .where(F.col("day").isin(days)).select(*keys))
        rows = rows.join(stored, keys, "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(path)


def read_sink(spark, path: str, columns: list[str]) -> DataFrame:
    """The rows of a sink table (without its partition column)."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
