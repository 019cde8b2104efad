"""Places, meetings and similar tracks compared with pairwise versions on small made-up rows."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from fleetlake.operators import grid, meetings
from fleetlake.operators.similar_tracks import similar_tracks

NOON = dt.datetime(2023, 3, 1, 12)


def near(a, b):
    return abs(a[0] - b[0]) <= 1000 and abs(a[1] - b[1]) <= 1000


def chained(points):
    """Groups of points that are near each other through any chain."""
    groups, left = [], set(points)
    while left:
        group, waiting = set(), [left.pop()]
        while waiting:
            point = waiting.pop()
            group.add(point)
            found = {other for other in left if near(point, other)}
            left -= found
            waiting += found
        groups.append(group)
    return groups


def scattered(rng, n, width=9000):
    """Points whose gaps are often exactly one reach, around a corner of the grid with negative longitudes."""
    return [(40_000_000 + rng.choice([0, 1, 999, 1000, 1001]) + rng.randrange(0, width, 1000), -rng.randrange(0, width, 500))
            for _ in range(n)]


def test_meetings_equal_a_pairwise_version(spark):
    rng = random.Random(7)
    frames = [(rng.randrange(6), rng.randrange(0, 9000, 150), *rng.choice(scattered(rng, 4, 20_000))) for _ in range(500)]
    rows = [(device, NOON + dt.timedelta(seconds=s), y / 1e6, x / 1e6) for device, s, y, x in frames + frames[:5]] + [(1, NOON, None, 1.0)]
    table = spark.createDataFrame(rows, "device_id bigint, ts timestamp, latitude double, longitude double")
    want = {}
    for frame in set(frames):
        others = {o[0] for o in frames if o[0] != frame[0] and abs(o[1] - frame[1]) <= 300 and near(o[2:], frame[2:])}
        if len(others) == 1:
            want.setdefault((min(frame[0], *others), max(frame[0], *others)), []).append(NOON + dt.timedelta(seconds=frame[1]))
    got = {tuple(r[:2]): r[3:] for r in meetings.vehicle_meetings(table).collect()}
    assert len(want) > 3 and got == {pair: (len(times), min(times), max(times)) for pair, times in want.items()}


def test_similar_tracks_equal_a_pairwise_version(spark):
    rng = random.Random(9)
    journeys = []
    for i in range(120):
        first = rng.randrange(0, 30, 10)
        cells = set(range(first, first + rng.choice([1, 4, 5, 9, 10]))) - ({first + 3} if rng.random() < 0.3 else set())
        journeys.append((rng.randrange(8), NOON + dt.timedelta(minutes=i), NOON + dt.timedelta(minutes=i + 5), sorted(cells | {rng.randrange(100, 103)})))
    table = spark.createDataFrame(journeys, "device_id bigint, start_timestamp timestamp, end_timestamp timestamp, cells array<bigint>")
    alike = {(a[0], a[1], b[0], b[1]): len(set(a[3]) & set(b[3])) / len(set(a[3]) | set(b[3]))
             for a, b in itertools.permutations(journeys, 2) if a[0] != b[0]}
    want = {}
    for (device, start, *_), share in alike.items():
        if share >= 0.8:
            want[device, start] = max(share, want.get((device, start), 0))
    got = similar_tracks(table).collect()
    assert {(r.device_id, r.start_timestamp): r.similarity for r in got} == want and len(got) == len(want)
    assert any(share < 1 for share in want.values())
    assert all(alike[r.device_id, r.start_timestamp, r.other_device_id, r.other_start_timestamp] == r.similarity for r in got)


def test_micro_degrees_round_half_up(spark):
    row = spark.range(1).select(*[grid.micro_degrees(F.lit(x)) for x in (40.4168005, -3.7037905, 0.1, -0.0000004)]).first()
    assert tuple(row) == (40416801, -3703791, 100000, 0)


def test_quiet_cells_meet_only_the_cells_with_frames_around_them(spark):
    rng = random.Random(5)
    found = {tuple(rng.randint(-9, 9) for _ in range(3)): sorted(rng.choices(range(4), k=rng.choice([1, 1, 2, 3]))) for _ in range(900)}
    cells = [(*cell, len(set(of)), of[0], of[-1]) for cell, of in found.items()]
    got = meetings._quiet_cells(spark.createDataFrame(
        cells, "slot bigint, row bigint, column bigint, vehicles bigint, least bigint, greatest bigint"))
    want = []
    for cell, of in found.items():
        near = [other for other in itertools.product(*[(x - 1, x, x + 1) for x in cell]) if other in found]
        if len(set(of)) <= 2 and len({vehicle for other in near for vehicle in found[other]}) > 1:
            want += [(*cell, *other) for other in near]
    assert sorted(map(tuple, got.collect())) == sorted(want)
