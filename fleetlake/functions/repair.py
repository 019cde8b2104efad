"""Byte-level repair of lines that are not valid UTF-8.

Every byte that is not part of a valid UTF-8 sequence is replaced by its two
lowercase hex digits (byte F1 becomes ``f1``); valid characters, including
non-ASCII ones, stay as they are.  Afterwards every literal backslash
followed by ``x`` is deleted, so a dump that spelled the byte as ``\\xf1``
reads the same as one that carried the raw byte.

Spark has no built-in that maps invalid bytes to hex, so the byte step is an
Arrow-batched pandas UDF.  It is handed NULL for lines that are already
valid (checked JVM-side with ``is_valid_utf8``), so Python only touches the
few broken lines.
"""

from __future__ import annotations

import codecs
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_HANDLER = "fleetlake-hex-bytes"

# Python workers run this module's functions; shipping them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _hex_bytes(error: UnicodeDecodeError):
    bad = error.object[error.start:error.end]
    return "".join(f"{b:02x}" for b in bad), error.end


def repair_bytes_text(raw: bytes | None) -> str | None:
    """Decode ``raw`` as UTF-8, writing each invalid byte as two hex digits."""
    if raw is None:
        return None
    codecs.register_error(_HANDLER, _hex_bytes)
    return bytes(raw).decode("utf-8", _HANDLER)


def _repair_series(lines: pd.Series) -> pd.Series:
    return lines.map(repair_bytes_text)


def repaired_text(raw: Column) -> Column:
    """Repaired text of a binary line (see module docstring)."""
    valid = F.is_valid_utf8(raw.cast("string"))
    text = F.when(valid, raw.cast("string")).otherwise(
        F.pandas_udf(_repair_series, "string")(F.when(~valid, raw)))
    return F.replace(text, F.lit("\\x"), F.lit(""))
