"""Route classifier: labels journeys with their recurring route.

One multinomial logistic regression serves all vehicles and sees only the
four endpoint coordinates (start lat/lng, end lat/lng); the two directions
of a route are different labels.  A journey gets the predicted route when
the model's top probability is at least 0.90, otherwise ``unknown``.

Training (all distributed MLlib work):

1. labelled examples (non-empty label, four coordinates) are each replaced
   by 200 copies whose coordinates move independently and uniformly within
   0.001 degrees -- the jitter is a hash of (example, copy, seed), so it does
   not depend on partitioning and reruns give the same copies;
2. labels are indexed by descending frequency;
3. copies split 70/30, again by hash;
4. a 4-fold cross-validation on weighted F1 picks ``regParam`` and
   ``maxIter`` (ties go to the weaker regularization and more iterations,
   which keeps the 0.90 threshold reachable), with all settings and folds
   learning in the same passes, then the best setting is refit on the 70%;
5. the fitted pipeline -- assembler, model and index-to-label step -- is
   saved as the new current model at its path (replacing the previous one
   for every later load) and can be loaded back to label journeys.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.route_tuning import best_setting
from fleetlake.sources.versioned import current_version_path, next_version_path, publish_version

ROUTE_FEATURES = ["start_location_latitude", "start_location_longitude",
                  "end_location_latitude", "end_location_longitude"]
UNKNOWN = "unknown"
# Training parameters of the route model.
COPIES = 200
JITTER_DEGREES = 0.001
TRAIN_FRACTION = 0.7
FOLDS = 4
REG_PARAMS = [0.001, 0.01, 0.1]
MAX_ITERS = [30, 20, 10]
CONFIDENCE = 0.90
SEED = 20230301
# So many examples, each with all its copies, make one task of the training.
EXAMPLES_PER_TASK = 2000
# Blocks of rows that the training computes at once; with few features, small ones stay in the processor's cache.
BLOCK_MB = 0.06

_HASH_RANGE = 2_147_483_647


def _uniform(*parts: Column) -> Column:
    """Deterministic value in [0, 1) from a hash of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))


def training_examples(route_examples: DataFrame) -> DataFrame:
    """Labelled examples with all four endpoint coordinates."""
    complete = F.lit(True)
    for c in ROUTE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return route_examples.where((F.col("label") != F.lit("")) & complete)


def augment_routes(examples: DataFrame, copies: int = COPIES, jitter: float = JITTER_DEGREES,
                   seed: int = SEED) -> DataFrame:
    """Replace each example by ``copies`` jittered copies (columns: id, copy, label, features)."""
    exploded = examples.select("id", "label", *ROUTE_FEATURES,
                               F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    moved = [
        (F.col(c) + (F.lit(2.0) * _uniform(F.col("id"), F.col("copy"), F.lit(seed), F.lit(k))
                     - F.lit(1.0)) * F.lit(jitter)).alias(c)
        for k, c in enumerate(ROUTE_FEATURES)
    ]
    return exploded.select("id", "copy", "label", *moved)


def split_copies(copies: DataFrame, train_fraction: float = TRAIN_FRACTION,
                 seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test') by a hash of (example, copy, seed)."""
    u = _uniform(F.col("id"), F.col("copy"), F.lit(seed), F.lit("split"))
    return copies.withColumn("split", F.when(u < F.lit(train_fraction), "train").otherwise("test"))


def split_counts(route_examples: DataFrame, seed: int = SEED) -> DataFrame:
    """``label``, ``train_rows`` and ``test_rows`` of the copies the route model learns from."""
    copies = split_copies(augment_routes(training_examples(route_examples), seed=seed), seed=seed)
    return copies.groupBy("label").agg(*[F.count_if(F.col("split") == side).alias(f"{side}_rows")
                                         for side in ("train", "test")])


@dataclass
class TrainedRoutes:
    model: PipelineModel
    metrics: DataFrame
    reg_param: float
    max_iter: int


def _assembler(handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=ROUTE_FEATURES, outputCol="features",
                           handleInvalid=handle_invalid)


def training_rows(examples: DataFrame, indexer: StringIndexerModel, seed: int = SEED) -> DataFrame:
    """``features``, ``label_index`` and ``split`` of every copy of the examples.

    Even a large table of examples can be a small file that one task reads, so
    the examples are dealt out before they are copied.
    """
    spread = examples.repartition(examples.count() // EXAMPLES_PER_TASK + 1)
    copies = split_copies(augment_routes(spread, seed=seed), seed=seed)
    return _assembler().transform(indexer.transform(copies)).select("features", "label_index", "split")


def train_route_model(route_examples: DataFrame, seed: int = SEED) -> TrainedRoutes:
    """Fit, tune and evaluate the route model on labelled examples."""
    spark = route_examples.sparkSession
    examples = training_examples(route_examples)
    indexer = StringIndexer(inputCol="label", outputCol="label_index",
                            stringOrderType="frequencyDesc").fit(examples)
    indexed = training_rows(examples, indexer, seed).persist()
    train = indexed.where(F.col("split") == "train")
    test = indexed.where(F.col("split") == "test")

    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            elasticNetParam=0.0, standardization=True, maxBlockSizeInMB=BLOCK_MB)
    reg_param, max_iter = best_setting(train, len(indexer.labels), FOLDS, REG_PARAMS, MAX_ITERS, seed)
    fitted_lr = lr.setParams(regParam=reg_param, maxIter=max_iter).fit(train)
    model = PipelineModel(stages=[
        _assembler("keep"), fitted_lr,
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels),
    ])

    scored = fitted_lr.transform(test).select("prediction", "label_index").persist()
    values = {}
    for metric in ["f1", "weightedPrecision", "weightedRecall", "accuracy"]:
        values[metric] = MulticlassClassificationEvaluator(
            labelCol="label_index", predictionCol="prediction", metricName=metric).evaluate(scored)
    counts = {r["split"]: r["count"] for r in indexed.groupBy("split").count().collect()}
    scored.unpersist()
    indexed.unpersist()
    values["train_rows"] = float(counts.get("train", 0))
    values["test_rows"] = float(counts.get("test", 0))
    metrics = spark.createDataFrame([(k, float(v)) for k, v in values.items()],
                                    "metric string, value double")
    return TrainedRoutes(model, metrics, float(fitted_lr.getRegParam()), int(fitted_lr.getMaxIter()))


def save_route_model(trained: TrainedRoutes, path: str) -> str:
    """Save the pipeline as the new current model at ``path``, with the chosen parameters.

    Each save is a new version folder published atomically, so the model at
    ``path`` is replaced for every later load while a reader never sees a
    half-written one; earlier versions stay in place.
    """
    spark = SparkSession.getActiveSession()
    target = next_version_path(spark, path)
    trained.model.write().save(os.path.join(target, "model"))
    params = json.dumps({"regParam": trained.reg_param, "maxIter": trained.max_iter})
    (spark.createDataFrame([(params,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(os.path.join(target, "chosen_params")))
    publish_version(spark, path, target)
    return target


def route_model_exists(spark: SparkSession, path: str) -> bool:
    return current_version_path(spark, path) is not None


def load_route_model(path: str) -> PipelineModel:
    """The current model saved at ``path``."""
    spark = SparkSession.getActiveSession()
    current = current_version_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no route model at {path}")
    return PipelineModel.load(os.path.join(current, "model"))


def label_routes(journeys: DataFrame, model: PipelineModel, confidence: float = CONFIDENCE,
                 keep_label_without_coordinates: bool = False) -> DataFrame:
    """Set ``label`` to the predicted route, or ``unknown`` below ``confidence``.

    A journey missing one of the four coordinates cannot be scored: it gets
    ``unknown``, or keeps its label when ``keep_label_without_coordinates``.
    """
    complete = F.lit(True)
    for c in ROUTE_FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    columns = journeys.columns
    scored = model.transform(journeys.withColumnRenamed("label", "_stored_label"))
    top = F.array_max(vector_to_array(F.col("probability")))
    predicted = F.when(top >= F.lit(confidence), F.col("predicted_label")).otherwise(F.lit(UNKNOWN))
    fallback = F.col("_stored_label") if keep_label_without_coordinates else F.lit(UNKNOWN)
    labelled = scored.withColumn("label", F.when(complete, predicted).otherwise(fallback))
    return labelled.select(*columns)


def route_coordinate_stats(route_examples: DataFrame) -> DataFrame:
    """Per non-empty label: count and mean/min/max/sample deviation of each coordinate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in ROUTE_FEATURES:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.min(c).alias(f"min_{c}"),
                 F.max(c).alias(f"max_{c}"), F.stddev_samp(c).alias(f"stddev_{c}")]
    return route_examples.where(F.col("label") != F.lit("")).groupBy("label").agg(*aggs)


def _stats_sql() -> str:
    parts = ["label", "CAST(count(*) AS BIGINT) AS n"]
    for c in ROUTE_FEATURES:
        parts += [f"avg({c}) AS mean_{c}", f"min({c}) AS min_{c}", f"max({c}) AS max_{c}",
                  f"stddev_samp({c}) AS stddev_{c}"]
    return f"SELECT {', '.join(parts)} FROM route_examples WHERE label <> '' GROUP BY label"


# Reference SQL: spread of the training endpoints per route label.
ROUTE_COORDINATE_STATS_SQL = _stats_sql()
