import json

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.repair import repair_bytes_text
from fleetlake.sources.dumps import decode_lines, frames_of, quarantined_lines


def test_repair_bytes_text():
    assert repair_bytes_text("Año".encode("latin-1")) == "Af1o"
    assert repair_bytes_text("Año".encode("utf-8")) == "Año"
    assert repair_bytes_text(b"\xe2\x82x") == "e282x"
    assert repair_bytes_text(None) is None


def lines_df(spark, lines):
    rows = [("f.json", i + 1, bytearray(b)) for i, b in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def test_decode_quarantines_whole_lines(spark):
    good = {"id": 1, "timestamp": "2023-03-01T10:00:00Z", "attributes": {"deviceId": "12"},
            "device": {"battery": {"voltage": 13424}}, "gnss": {"speedLimit": 90}}
    lines = [json.dumps(good).encode(), json.dumps({**good, "device": {"battery": {"voltage": 13424.0}}}).encode(),
             b'{"id": "12"}', b'{"id": 1, "gnss": {"speed": 1.5}}', b"[1, 2]", b'{"id": 3, "ti',
             b"   ", b""]
    decoded = decode_lines(lines_df(spark, lines), ["file_name", "line_no"])
    frames = frames_of(decoded).collect()
    assert len(frames) == 2 and frames[0].device.battery.voltage == 13424.0
    bad = sorted(r.line_no for r in quarantined_lines(decoded, ["file_name", "line_no"]).collect())
    assert bad == [3, 4, 5, 6]


def brute_force_leaves(objects):
    kinds = {}

    def walk(prefix, value):
        if isinstance(value, dict):
            for k, v in value.items():
                walk(f"{prefix}{k}" if not prefix else f"{prefix}.{k}", v)
            return
        kind = ("null" if value is None else "boolean" if isinstance(value, bool)
                else "bigint" if isinstance(value, int) else "double" if isinstance(value, float)
                else "string")
        kinds.setdefault(prefix, set()).add(kind)

    for o in objects:
        walk("", o)
    out = {}
    for path, ks in kinds.items():
        ks = ks - {"null"}
        out[path] = ("string" if not ks else ks.pop() if len(ks) == 1
                     else "double" if ks == {"bigint", "double"} else "string")
    return out


def test_json_files_strict_and_permissive(spark, tmp_path):
    import pytest as _pytest

    from fleetlake.sources.json_files import merge_telemetry, read_telemetry_json
    # Made-up dump: one good frame, one with a number written as text.
    path = tmp_path / "dump.json"
    path.write_text('{"id": 1, "timestamp": "2023-03-01T10:00:00Z", "can": {"fuel": {"level": 50}}}\n'
                    '{"id": 2, "timestamp": "2023-03-01T10:01:00Z", "can": {"fuel": {"level": "5x"}}}\n')
    loose = read_telemetry_json(spark, str(path), strict=False).orderBy("id").collect()
    assert [r.can.fuel.level if r.can else None for r in loose] == [50, None]
    with _pytest.raises(Exception):
        read_telemetry_json(spark, str(path), strict=True).collect()
    both = merge_telemetry(read_telemetry_json(spark, str(path), strict=False),
                           read_telemetry_json(spark, str(path), strict=False))
    assert both.count() == 4


@pytest.mark.parametrize("line,is_frame", [
    ('{"id": 1}', True), ('{"id": 1, "version": null}', True), ('{"id": 1} rest', False), ('{"id": 1}{"id": 2}', False),
    ("{'id': 1}", False), ('{"attributes": {"deviceId": 123}}', False), ('{"gnss": {"altitude": "NaN"}}', False), ("[1]", False), ('{"id": 1, "id": 2, "x": {"a": 1, "a": 2}}', True),
    ('{"id": 1},{"id": 2}', False)])
def test_only_one_whole_object_of_the_declared_types_is_a_frame(spark, line, is_frame):
    from fleetlake.sources.dumps import decode_lines
    row = decode_lines(spark.createDataFrame([(1, bytearray(line.encode()))], "n int, line binary"), ["n"]).first()
    assert row.decodable == is_frame
