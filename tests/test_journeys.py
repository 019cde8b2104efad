import math

import pytest
from fleetlake.operators.journey_steps import journey_tracks
from tests.compare import diff
from tests.frames import frame, telemetry


def test_flatten_moves_identifying_fields(spark):
    from fleetlake.operators.frames import flatten_ignition
    out = flatten_ignition(telemetry(spark, [frame(1, 0, device=" 42", address="x", lat=1.5)]))
    row = out.first()
    assert row.device_id == 42 and row.location_address == "x" and row.location_latitude == 1.5
    assert row.ignition is True and row.timestamp.minute == 0
    assert "deviceId" not in out.schema["attributes"].dataType.names
    assert set(out.schema["gnss"].dataType.names) == {"type", "altitude", "speed", "course",
                                                      "satellites"}
