"""Serving tables in a relational database over JDBC.

Writes append; text ids bind to ``uuid`` columns through
``stringtype=unspecified`` (PostgreSQL).  Reads let Spark push the lookup
predicates (vehicle, id, label) into the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    props = {"stringtype": "unspecified", "batchsize": str(batch_size)}
    props.update(properties or {})
    df.write.mode("append").jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def write_events_stream_batch(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` callback appending each micro-batch of events to ``table``.

    The append is at-least-once; event ids are deterministic, so replayed
    rows can be removed with :func:`fleetlake.operators.store.dedup_events`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table, properties)
    return sink
