"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import checkpoint_dir

# Letters, digits and bytes above ASCII stay; ASCII punctuation and control bytes become blanks.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def land(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, however
    many executors are lost meanwhile.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key and counts in ``n`` how many rows have it.

    Both are read several times and should be landed.  A key with more than a
    thousandth of all rows would fill one task.  There are fewer than a
    thousand such keys, so these are broadcast, and only the others are
    brought together by key.
    """
    many = F.col("n") * 1000 > rows.count()
    frequent, others = F.broadcast(keyed.where(many).drop("n")), keyed.where(~many).drop("n")
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(others, keys))


class ByValue:
    """Wraps what is broadcast, so that workers need no installed copy of its class; they read the value itself."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def values(column: pa.Array) -> Iterator:
    """The values of an Arrow column as Python objects, a few at a time."""
    pa.default_memory_pool().release_unused()  # what earlier batches took; workers live long
    for start in range(0, len(column), 64):
        yield from column.slice(start, 64).to_pylist()


def per_text(function: Callable[[str], object], returns: str, arrow_type: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to each text; a null text counts as empty."""

    @F.arrow_udf(returns)
    def run(column: pa.Array) -> pa.Array:
        return pa.array([function(text or "") for text in values(column)], type=arrow_type)

    return run


def words(text: str) -> list[bytes]:
    """Lower-case words as UTF-8 bytes; ASCII punctuation separates words."""
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()
