import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from fleetlake.operators import route_tuning, routes
from fleetlake.sources.tables import read_table

# Four made-up sites; every ordered pair of different sites is a route.
SITES = {"north": (41.70, -0.90), "east": (41.65, -0.80), "south": (41.58, -0.92),
         "west": (41.64, -1.02)}


def examples(spark, per_route=6, seed=1):
    rng = random.Random(seed)
    rows = []
    ts = dt.datetime(2023, 3, 1)
    n = 0
    for a, b in itertools.permutations(SITES, 2):
        for _ in range(per_route):
            n += 1
            (la, lo), (lb, lob) = SITES[a], SITES[b]
            jitter = lambda: rng.uniform(-0.0004, 0.0004)  # about 40 m
            rows.append((f"j{n}", 1, ts, "x", la + jitter(), lo + jitter(), ts, "y",
                         lb + jitter(), lob + jitter(), 10, 1, f"{a}-{b}"))
    rows.append(("empty", 1, ts, "x", 41.0, -1.0, ts, "y", 41.1, -1.1, 1, 1, ""))
    rows.append(("open", 1, ts, "x", 41.0, -1.0, None, None, None, None, None, None, "north-east"))
    return spark.createDataFrame(rows, "id string, device_id bigint, start_timestamp timestamp, "
                                       "start_location_address string, start_location_latitude double, "
                                       "start_location_longitude double, end_timestamp timestamp, "
                                       "end_location_address string, end_location_latitude double, "
                                       "end_location_longitude double, distance bigint, "
                                       "consumption bigint, label string")


@pytest.fixture(scope="module")
def trained(spark):
    return routes.train_route_model(examples(spark))


def test_metrics_laws(trained):
    m = {r.metric: r.value for r in trained.metrics.collect()}
    assert set(m) == {"f1", "weightedPrecision", "weightedRecall", "accuracy", "train_rows",
                      "test_rows"}
    for k in ["f1", "weightedPrecision", "weightedRecall", "accuracy"]:
        assert 0.95 <= m[k] <= 1.0
    assert m["train_rows"] + m["test_rows"] == 200 * 12 * 6
    assert trained.reg_param in routes.REG_PARAMS and trained.max_iter in routes.MAX_ITERS


def test_augmented_copies_stay_within_the_jitter(spark):
    copies = routes.augment_routes(routes.training_examples(examples(spark)))
    base = {r.id: r for r in examples(spark).collect()}
    for r in copies.collect():
        for c in routes.ROUTE_FEATURES:
            assert abs(r[c] - base[r.id][c]) <= routes.JITTER_DEGREES + 1e-12
    assert copies.count() == 200 * 12 * 6


def journeys_at(spark, pairs):
    ts = dt.datetime(2023, 3, 2)
    rows = [(f"q{i}", 1, ts, "x", a[0], a[1], ts, "y", b[0], b[1], 1, 1, "")
            for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, examples(spark).schema)


def test_many_examples_of_one_file_are_trained_on_in_several_tasks(spark):
    few = routes.training_examples(examples(spark))
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(few)
    many = few.crossJoin(spark.range(60)).drop("id").withColumnRenamed("device_id", "id").coalesce(1)
    rows = routes.training_rows(many, indexer)
    assert rows.columns == ["features", "label_index", "split"]
    assert rows.rdd.getNumPartitions() == many.count() // routes.EXAMPLES_PER_TASK + 1 == 3


def test_all_settings_and_folds_learn_in_shared_passes(spark, monkeypatch):
    few = routes.training_examples(examples(spark, per_route=2))
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(few)
    passes = []
    learn = route_tuning.losses
    monkeypatch.setattr(route_tuning, "losses", lambda *given: passes.append(1) or learn(*given))
    chosen = route_tuning.best_setting(routes.training_rows(few, indexer), len(indexer.labels), 2, [0.001, 10.0], [8, 4], 1)
    assert chosen[0] == 0.001 and chosen[1] in (8, 4)
    assert 8 < len(passes) <= 20  # fits of their own would take 2 * 2 * (8 + 4) passes at least


def test_losses_and_f1_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    x, label, fold = rng.normal(size=(700, 2)), rng.integers(0, 3, 700), rng.integers(0, 2, 700)
    rows = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, label, fold)],
                                 "x array<double>, label_index double, fold bigint").repartition(3)
    weights = rng.normal(size=(2, 3, 3))
    values, slopes = route_tuning.losses(rows, weights, np.array([0, 1]))
    f1 = route_tuning.weighted_f1(rows, weights, np.array([0, 1]))
    for model in range(2):
        scores = np.exp(np.column_stack((x, np.ones(700))) @ weights[model].T)
        shares = scores / scores.sum(axis=1, keepdims=True)
        learns, held = fold != model, fold == model
        assert np.isclose(values[model], -np.log(shares[learns, label[learns]]).mean())
        wrong = (shares - np.eye(3)[label])[learns]
        assert np.allclose(slopes[model], wrong.T @ np.column_stack((x, np.ones(700)))[learns] / learns.sum())
        guess, true = shares[held].argmax(axis=1), label[held]
        plain = [2 * ((guess == c) & (true == c)).sum() / ((guess == c).sum() + (true == c).sum()) * (true == c).mean() for c in range(3)]
        assert np.isclose(f1[model], sum(plain))


def test_labels_follow_the_laws_and_survive_a_reload(spark, trained, scratch_dir):
    near = lambda p, d: (p[0] + d, p[1] - d)
    pairs, expected = [], []
    for a, b in itertools.permutations(SITES, 2):
        pairs.append((near(SITES[a], 0.0015), near(SITES[b], -0.0015)))
        expected.append({f"{a}-{b}", routes.UNKNOWN})
    for a in SITES:
        pairs.append((SITES[a], near(SITES[a], 0.001)))
        expected.append({routes.UNKNOWN})
    labelled = routes.label_routes(journeys_at(spark, pairs), trained.model)
    got = {r.id: r.label for r in labelled.collect()}
    for i, allowed in enumerate(expected):
        assert got[f"q{i}"] in allowed, (i, got[f"q{i}"])
    assert sum(1 for i in range(12) if got[f"q{i}"] != routes.UNKNOWN) >= 10
    path = os.path.join(scratch_dir, "model")
    routes.save_route_model(trained, path)
    again = routes.label_routes(journeys_at(spark, pairs), routes.load_route_model(path))
    assert {r.id: r.label for r in again.collect()} == got


def test_relabel_keeps_label_without_end_coordinates(spark, trained):
    out = routes.label_routes(examples(spark), trained.model, keep_label_without_coordinates=True)
    assert {r.id: r.label for r in out.collect()}["open"] == "north-east"


def test_route_coordinate_stats(spark):
    stats = {r.label: r for r in routes.route_coordinate_stats(examples(spark)).collect()}
    assert "" not in stats and len(stats) == 12
    # The unfinished example counts in n but adds no end coordinate.
    assert stats["north-east"].n == 7
    assert abs(stats["north-east"].mean_end_location_latitude - 41.65) < 0.001
    assert abs(stats["east-north"].mean_start_location_latitude - 41.65) < 0.001


def test_labeled_journeys_follow_the_laws_on_the_tables(spark, sf001):
    from pyspark.sql import functions as F

    from fleetlake.plans import jobs
    examples_df = read_table(spark, sf001, "route_examples").where("label <> ''")
    first = F.split("label", "-").getItem(0)
    starts = examples_df.groupBy(first.alias("site")).agg(
        F.avg("start_location_latitude").alias("lat"), F.avg("start_location_longitude").alias("lng"))
    sites = {r.site: (r.lat, r.lng) for r in starts.collect()}
    labels = {r.label for r in examples_df.select("label").distinct().collect()}
    out = jobs.labeled_journeys(spark, sf001).collect()
    assert out and all(r.label in labels | {routes.UNKNOWN} for r in out)

    def near(lat, lng, site):
        return (lat is not None and lng is not None and abs(lat - sites[site][0]) <= 0.002
                and abs(lng - sites[site][1]) <= 0.002)

    checked = 0
    for r in out:
        for a in sites:
            for b in sites:
                if near(r.start_location_latitude, r.start_location_longitude, a) and \
                        near(r.end_location_latitude, r.end_location_longitude, b):
                    checked += 1
                    allowed = {routes.UNKNOWN} if a == b else {f"{a}-{b}", routes.UNKNOWN}
                    assert r.label in allowed, (a, b, r.label)
    assert checked > 0


def test_relabel_stored_journeys_keeps_ids_and_follows_the_laws(spark, sf001):
    from pyspark.sql import functions as F

    from fleetlake.plans import jobs
    stored = read_table(spark, sf001, "journey_records")
    out = jobs.relabel_stored_journeys(spark, sf001)
    assert out.count() == stored.select("id").distinct().count() == out.select("id").distinct().count()
    labels = {r.label for r in read_table(spark, sf001, "route_examples")
              .where("label <> ''").select("label").distinct().collect()}
    before = {r.id: r.label for r in stored.collect()}
    complete = (F.col("end_location_latitude").isNotNull() & F.col("end_location_longitude").isNotNull())
    for r in out.where(complete).collect():
        assert r.label in labels | {routes.UNKNOWN}
    for r in out.where(~complete).collect():
        assert r.label == before[r.id]


def test_split_counts_add_up_per_label(spark, sf001):
    examples = read_table(spark, sf001, "route_examples")
    labelled = {r.label: r["count"] for r in routes.training_examples(examples).groupBy("label").count().collect()}
    counts = routes.split_counts(examples).collect()
    assert {r.label: r.train_rows + r.test_rows for r in counts} == {k: 200 * n for k, n in labelled.items()}
    assert all(abs(r.train_rows - 140 * labelled[r.label]) <= 3 * (200 * labelled[r.label]) ** 0.5 for r in counts)
