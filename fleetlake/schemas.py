"""The fixed telemetry frame schema.

Frames arrive as nested JSON; this schema is applied at read time (never
inferred) so that every job sees the same columns and a value of the wrong
JSON type is detected instead of silently reshaping the table.  Battery
voltage is a double because devices write it both as ``13424`` and
``13424.0``; undeclared fields (``speedLimit``, ``precision``, a ``sensors``
map) are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields.items()])


def _status() -> StructType:
    return _struct(status=BooleanType())


TELEMETRY_SCHEMA = _struct(
    id=LongType(),
    version=StringType(),
    timestamp=StringType(),
    server=_struct(timestamp=StringType()),
    attributes=_struct(tenantId=StringType(), deviceId=StringType(), manufacturer=StringType(),
                       model=StringType(), identifier=StringType()),
    device=_struct(battery=_struct(voltage=DoubleType(), level=LongType()),
                   mileage=_struct(distance=LongType())),
    can=_struct(
        vehicle=_struct(
            mileage=_struct(distance=LongType()),
            pedals=_struct(throttle=_struct(level=IntegerType())),
            cruise=_status(),
            handBrake=_status(),
            airConditioning=_status(),
            doors=_struct(indicator=_status()),
            seatBelts=_struct(indicator=_status()),
            lights=_struct(hazard=_status(), fog=_status()),
            beams=_struct(high=_status()),
            lock=_struct(central=_status()),
            gear=_struct(reverse=_status()),
        ),
        engine=_struct(time=_struct(duration=LongType())),
        fuel=_struct(consumed=_struct(volume=LongType()), level=IntegerType()),
        battery=_struct(charging=_status()),
    ),
    gnss=_struct(type=StringType(), coordinate=_struct(lat=DoubleType(), lng=DoubleType()),
                 altitude=DoubleType(), speed=IntegerType(), course=IntegerType(),
                 satellites=IntegerType(), address=StringType()),
    ignition=_status(),
)

# Column that receives the raw text of a line that does not fit the schema.
CORRUPT_COLUMN = "_corrupt_record"
