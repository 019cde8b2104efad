"""Builders of small telemetry rows for the tests (all values made up)."""

from __future__ import annotations

from fleetlake.schemas import TELEMETRY_SCHEMA

BASE = "2023-03-01T10:{m:02d}:{s:02d}Z"


def frame(n, minute, ignition=True, device="1100000000000000001", located=True, lat=40.0,
          lng=-3.7, address="addr", odometer=None, fuel_used=None, fuel_level=None,
          throttle=None, second=0, ts=None, server=None, tenant="t1"):
    """One nested telemetry row; ``ignition`` may be True, False or None."""
    stamp = ts if ts is not None else BASE.format(m=minute, s=second)
    return {
        "id": n, "version": "1", "timestamp": stamp,
        "server": {"timestamp": server or stamp.replace("Z", ".500Z")},
        "attributes": {"tenantId": tenant, "deviceId": device, "manufacturer": "m", "model": "x",
                       "identifier": "i"},
        "device": None,
        "can": {"vehicle": {"mileage": {"distance": odometer},
                            "pedals": {"throttle": {"level": throttle}},
                            "cruise": None, "handBrake": None, "airConditioning": None,
                            "doors": None, "seatBelts": None, "lights": None, "beams": None,
                            "lock": None, "gear": None},
                "engine": None,
                "fuel": {"consumed": {"volume": fuel_used}, "level": fuel_level},
                "battery": None},
        "gnss": {"type": "Gps", "coordinate": {"lat": lat, "lng": lng} if located else None,
                 "altitude": 1.0, "speed": 10, "course": 90, "satellites": 7, "address": address},
        "ignition": {"status": ignition},
    }


def telemetry(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)
