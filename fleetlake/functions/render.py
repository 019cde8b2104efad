"""Text rendering of stored values for the serving views.

Views show every value as text: timestamps as epoch milliseconds, numbers in
plain decimal notation (never scientific), NULL as ''.  Floating values are
written as the *shortest* plain decimal that reads back as the same value.
The shortest form is found JVM-side: round the exact value to 0, 1, 2, ...
fraction digits and keep the first rounding that converts back to the same
float (or double).  This stays inside codegen and does not depend on the
JVM's own float-to-text routine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction digits tried when looking for the shortest form.  Floats need at
# most 9 significant digits and doubles 17; the range covers coordinates,
# altitudes, speeds and courses in any unit.
_FLOAT_SCALES = range(-7, 13)
_DOUBLE_SCALES = range(-7, 21)


def epoch_millis_text(ts: Column) -> Column:
    return F.unix_millis(ts).cast("string")


def integer_text(c: Column) -> Column:
    return c.cast("long").cast("string")


def _with_fraction(text: Column) -> Column:
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def shortest_text(c: Column, single: bool) -> Column:
    """Shortest plain decimal that reads back as ``c`` narrowed to float (or as a double).

    At least one fraction digit is written ('27.0').  Values beyond 1e17 in
    magnitude fall back to the JVM's text.
    """
    kind = "float" if single else "double"
    value = c.cast(kind)
    exact = value.cast("decimal(38,20)")
    candidates = []
    for scale in (_FLOAT_SCALES if single else _DOUBLE_SCALES):
        rounded = F.round(exact, scale)
        candidates.append(F.when(rounded.cast(kind) == value, rounded.cast("string")))
    plain = F.coalesce(*candidates, value.cast("string"))
    return F.when(value.isNull(), F.lit(None)).otherwise(_with_fraction(plain))


def decimal_text(c: Column, scale: int = 7) -> Column:
    """Plain decimal with exactly ``scale`` fraction digits."""
    return c.cast(f"decimal(38,{scale})").cast("string")


def boolean_text(c: Column) -> Column:
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def blank_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))
