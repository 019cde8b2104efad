"""Intermediate tables under the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from fleetlake.session import checkpoint_dir


def landed(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps do not repeat or lose its work."""
    path = os.path.join(checkpoint_dir(df.sparkSession), "fleetlake-landed", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
