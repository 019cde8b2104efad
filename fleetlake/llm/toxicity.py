"""Toxicity scores from two Kneser-Ney language models.

One model of letter sequences is counted from documents labelled toxic, one
from ordinary ones.  A document's evidence is the difference of its
log-likelihoods under the two, divided by its length.  What a class has rarely
seen backs off to continuation counts that both classes share, so a rare
expression says little unless its parts are typical of one class.  A logistic
curve, fitted on labelled documents that the models have not seen, turns the
evidence into a score between 0 and 1.

Letters are lower-cased and reduced to 32 symbols, which bounds the models to
about a million letter groups however much text they are counted from.  They
learn from ``max_documents`` labelled documents of each class at most; every
document is scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import per_text, table, values

MAX_DOCUMENTS = 20_000
ORDER = 4
DISCOUNT = 0.75
SYMBOLS = 32
# Evidence counts as spread over this many letters more, so that a few letters never decide alone.
PRIOR_LETTERS = 50
# Blanks and other ASCII are symbol 0, a to z are 1 to 26, the bytes of further letters share the last five.
_SYMBOL = bytes(27 + b % 5 if b > 127 else b - 96 if 97 <= b <= 122 else 0 for b in range(256))


def letter_groups(text: str) -> np.ndarray:
    """Each run of ``ORDER`` symbols in the text, as one number."""
    symbols = np.frombuffer(b"\0" * (ORDER - 1) + text.lower().encode("utf-8", "replace").translate(_SYMBOL), np.uint8)
    groups = np.zeros(len(symbols) - ORDER + 1, np.int32)
    for i in range(ORDER):
        groups = groups * SYMBOLS + symbols[i:len(groups) + i]
    return groups


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of each last symbol after the symbols before it, backing off to ``lower``."""
    counts = counts.reshape(-1, SYMBOLS).astype(float)
    total = counts.sum(axis=1, keepdims=True)
    spare = np.where(total > 0, np.minimum(counts, DISCOUNT).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
    lower = np.tile(lower.reshape(-1, SYMBOLS), (len(counts) * SYMBOLS // lower.size, 1))
    return (np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + spare * lower).ravel()


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log ratio of the toxic to the ordinary probability for every letter group."""
    seen, continuations = ordinary + toxic, []
    for _ in range(ORDER - 1):
        seen = (seen.reshape(SYMBOLS, -1) > 0).sum(axis=0)
        continuations.append(seen)
    shared = np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in reversed(continuations):
        shared = _smoothed(counts, shared)
    return (np.log(_smoothed(toxic, shared)) - np.log(_smoothed(ordinary, shared))).astype(np.float32)


def evidence_of(ratios: np.ndarray, text: str) -> float:
    """Length-normalised log ratio of one text; 0 for an empty one."""
    groups = letter_groups(text)
    return float(ratios[groups].sum(dtype=np.float64) / (len(groups) + PRIOR_LETTERS))


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SYMBOLS ** ORDER), np.int64)
    for batch in batches:
        for text, toxic in zip(values(batch.column(0)), values(batch.column(1)), strict=True):
            groups, n = np.unique(letter_groups(text), return_counts=True)
            counts[toxic, groups] += n
    toxic, groups = np.nonzero(counts)
    for at in range(0, len(groups), 1 << 16):
        part = slice(at, at + (1 << 16))
        yield pa.RecordBatch.from_arrays([pa.array(groups[part]), pa.array(toxic[part]),
                                          pa.array(counts[toxic[part], groups[part]])], ["letters", "toxic", "n"])


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to the chance of label 1."""
    scale = evidence.std() or 1.0
    x = np.stack((evidence / scale, np.ones(len(evidence))), axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * theta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return theta[0] / scale, theta[1]


def toxicity_model(documents: DataFrame, labels: DataFrame,
                   max_documents: int = MAX_DOCUMENTS, unlearned: float | None = None) -> Callable[[Column], Column]:
    """Learn from labelled documents; returns a column function from text to score.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are skipped,
    and a document with both labels counts as toxic.  Null and empty texts get
    the score of no evidence.  Without examples of both classes every text
    scores ``unlearned``; by default 0 or, with one class only, that class's
    label.
    """
    def constant(classes: list[int]) -> Callable[[Column], Column]:
        score = unlearned if unlearned is not None else float(classes[0]) if classes else 0.0
        return lambda text: F.lit(score)

    labelled = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return constant(list(share))
    order = F.xxhash64("doc_id")
    sample = [labelled.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(max_documents) for c in (0, 1)]
    examples = documents.where("text is not null").select("doc_id", "text").join(
        F.broadcast(sample[0].unionByName(sample[1])), "doc_id")  # at most 2 * max_documents ids
    held_back = F.pmod(order, F.lit(4)) == 0
    counted = (examples.where(~held_back).select("text", "toxic")
               .mapInArrow(_count_groups, "letters bigint, toxic bigint, n bigint")
               .groupBy("letters", "toxic").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, SYMBOLS ** ORDER), np.int64)
    counts[counted["toxic"], counted["letters"]] = counted["n"]
    learned = np.flatnonzero(counts.any(axis=1))
    if len(learned) < 2:  # the labelled documents of a class are missing here
        return constant(learned.tolist())
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(*counts))
    evidence = per_text(lambda text: evidence_of(ratios.value, text), "double", pa.float64())
    seen = examples.where(held_back).select("toxic", evidence("text").alias("evidence")).toPandas()
    toxic = seen["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        slope, offset = 100.0, 0.0
    else:
        weight = np.where(toxic == 1, share[1] / (toxic == 1).sum(), share[0] / (toxic == 0).sum())
        slope, offset = fit_curve(seen["evidence"].to_numpy(), toxic, weight * len(toxic) / sum(share.values()))
    return lambda text: 1 / (1 + F.exp(-(F.lit(float(slope)) * evidence(text) + F.lit(float(offset)))))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by the checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) of every document row.

    Repeated rows stay repeated and get the same score each.
    """
    score = toxicity_model(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return (documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                             score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` whose text scores below 0.5; all columns are kept.

    Without examples of both classes nothing can be told apart, and every
    document stays.
    """
    score = toxicity_model(documents, labels, unlearned=0.0)
    return documents.where(score(F.col("text")) < 0.5)


def toxicity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
