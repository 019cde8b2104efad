"""Cross-validation of logistic regressions that all learn in the same passes.

Each combination of a fold and a penalty is one model.  Every pass over the
rows gives the loss and the slope of all models at once, and each model then
takes its own L-BFGS step.  A model that may take 10 steps is the one that may
take 30 after its tenth, so the limits on steps cost no passes of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 512
_REMEMBERED = 10
_TOLERANCE = 1e-6


def descend(at: np.ndarray, steps: int) -> Generator[np.ndarray, tuple[float, np.ndarray], list[np.ndarray]]:
    """Minimise a convex function by L-BFGS: yields points, receives their value and slope, returns the point after each step."""
    value, slope = yield at
    path, pairs = [], []
    while len(path) < steps and np.linalg.norm(slope) > _TOLERANCE * max(value, _TOLERANCE):
        direction, shares = -slope, []
        for moved, turned in reversed(pairs):
            shares.append(moved @ direction / (moved @ turned))
            direction = direction - shares[-1] * turned
        if pairs:
            moved, turned = pairs[-1]
            direction = direction * (moved @ turned / (turned @ turned))
        for (moved, turned), share in zip(pairs, reversed(shares)):
            direction = direction + (share - turned @ direction / (moved @ turned)) * moved
        length = 1.0 if pairs else 1 / np.linalg.norm(slope)
        while True:
            following = at + length * direction
            new_value, new_slope = yield following
            if new_value <= value + 1e-4 * length * (slope @ direction):
                break
            length /= 2
            if length < 1e-9:  # no lower value can be told apart any more
                return path + [at] * (steps - len(path))
        if (following - at) @ (new_slope - slope) > 0:
            pairs = [*pairs, (following - at, new_slope - slope)][-_REMEMBERED:]
        at, value, slope = following, new_value, new_slope
        path.append(at)
    return path + [at] * (steps - len(path))


def _total(rows: DataFrame, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """What ``add`` sums up in an array over all rows, a few hundred at a time: features with a last one of 1, label and fold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            vectors, label, fold = batch.columns
            x = vectors.flatten().to_numpy().reshape(len(label), -1)
            x = np.vstack((x.T, np.ones(len(label))))
            label, fold = label.to_numpy().astype(np.int64), fold.to_numpy()
            for first in range(0, len(label), _ROWS_AT_ONCE):
                part = slice(first, first + _ROWS_AT_ONCE)
                add(total, x[:, part], label[part], fold[part])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return np.sum([np.frombuffer(row.total) for row in rows.mapInArrow(run, "total binary").collect()], axis=0)


def losses(rows: DataFrame, weights: np.ndarray, folds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean loss and slope of each model over the rows outside its fold; ``weights`` has a row per model, label and feature."""
    models, labels, features = weights.shape
    flat = weights.reshape(-1, features)

    def add(total: np.ndarray, x: np.ndarray, label: np.ndarray, fold: np.ndarray) -> None:
        at = np.arange(len(label))
        learns = (folds[:, None] != fold).astype(float)
        share = (flat @ x).reshape(models, labels, -1)
        share -= share.max(axis=1, keepdims=True)
        own = share[:, label, at]
        np.exp(share, out=share)
        whole = share.sum(axis=1)
        share *= (learns / whole)[:, None]
        share[:, label, at] -= learns
        total[:models] += ((np.log(whole) - own) * learns).sum(axis=1)
        total[models:2 * models] += learns.sum(axis=1)
        total[2 * models:] += (share.reshape(models * labels, -1) @ x.T).ravel()

    found = _total(rows, 2 * models + weights.size, add)
    count = np.maximum(found[models:2 * models], 1)
    return found[:models] / count, found[2 * models:].reshape(weights.shape) / count[:, None, None]


def weighted_f1(rows: DataFrame, weights: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """F1 of each model over the rows of its fold, weighted by how many rows a label has."""
    models, labels, _ = weights.shape

    def add(total: np.ndarray, x: np.ndarray, label: np.ndarray, fold: np.ndarray) -> None:
        counts = total.reshape(3, models, labels)
        for model in range(models):
            mine = folds[model] == fold
            predicted, actual = (weights[model] @ x[:, mine]).argmax(axis=0), label[mine]
            for kind, found in enumerate((predicted[predicted == actual], predicted, actual)):
                counts[kind, model] += np.bincount(found, minlength=labels)

    right, predicted, actual = _total(rows, 3 * models * labels, add).reshape(3, models, labels)
    return (2 * right / np.maximum(predicted + actual, 1) * actual).sum(axis=1) / np.maximum(actual.sum(axis=1), 1)


def best_setting(train: DataFrame, labels: int, folds: int, penalties: list[float], steps: list[int], seed: int) -> tuple[float, int]:
    """The penalty and the limit on steps with the best mean F1 over all folds; the earliest of equal ones.

    ``train`` has the columns ``features`` (a vector) and ``label_index``.  As
    in Spark's logistic regression, features are scaled by their deviation, and
    penalties leave the intercepts out.
    """
    vector = vector_to_array("features")
    rows = train.select(vector.alias("x"), "label_index", F.pmod(F.xxhash64(vector, F.lit(seed)), F.lit(folds)).alias("fold")).persist()
    features = len(rows.first().x)
    spread = rows.agg(*(f(F.col("x")[i]) for f in (F.mean, F.stddev_pop) for i in range(features))).first()
    mean, deviation = np.array(spread[:features]), np.array(spread[features:])
    scale = np.divide(1, deviation, out=np.zeros(features), where=deviation > 0)

    def unscaled(points: list[np.ndarray]) -> np.ndarray:
        weights = np.stack(points).reshape(len(points), labels, features + 1)
        slopes = weights[..., :-1] * scale
        return np.concatenate((slopes, weights[..., -1:] - (slopes @ mean)[..., None]), axis=-1)

    models = list(product(range(folds), penalties))
    learning = {i: descend(np.zeros(labels * (features + 1)), max(steps)) for i in range(len(models))}
    points, paths = {i: next(model) for i, model in learning.items()}, {}
    while points:
        asked = list(points)
        values, slopes = losses(rows, unscaled([points[i] for i in asked]), np.array([models[i][0] for i in asked]))
        for i, value, slope in zip(asked, values, slopes):
            held = points[i].reshape(labels, -1) * ([models[i][1]] * features + [0])
            # The slope by the weights of scaled features.
            slope = np.concatenate(((slope[:, :-1] - slope[:, -1:] * mean) * scale, slope[:, -1:]), axis=1) + held
            try:
                points[i] = learning[i].send((value + (held * points[i].reshape(labels, -1)).sum() / 2, slope.ravel()))
            except StopIteration as done:
                paths[i] = done.value
                del points[i]

    settings = list(product(range(len(models)), steps))
    f1 = weighted_f1(rows, unscaled([paths[i][n - 1] for i, n in settings]), np.array([models[i][0] for i, _ in settings]))
    rows.unpersist()
    return list(product(penalties, steps))[int(f1.reshape(folds, -1).mean(axis=0).argmax())]
