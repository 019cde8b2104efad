"""File-system checks through Hadoop, so they work on HDFS and object stores too."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def modification_time(spark: SparkSession, path: str) -> int:
    """Last modification time (ms) of ``path``, or 0 when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getFileStatus(hpath).getModificationTime())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
