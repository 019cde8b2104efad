"""Document scores from a masked language model over word windows.

A small network sees the two words on each side of a masked word and predicts
it.  It is trained in numpy: every partition of the corpus trains a copy on
all words of its documents, and the copies are averaged, for a few rounds.  A
document's score is its pseudo-likelihood: the log-probabilities of all its
words, each predicted from both sides, summed and also divided by their number.

A word is predicted in steps.  The first step chooses among 64 classes: the most
frequent words have a class each, and the others share classes by frequency.
Each further step chooses one half of the words that are left, until one
remains.  All steps depend on the words around, so two rare words of one class
differ by how well they fit their place.

Every word that occurs at least ``MIN_COUNT`` times in the corpus is known.  The
rarer ones count as one word that is as likely as the mean of them.

The network has a bounded size, however many words a corpus has.  Where more
than ``LISTED`` words are known, only the most frequent ones have rows of their
own.  Each of the others, rare ones included, is predicted by the bits of its
hash, one choice after another.  These choices depend on the context too, and
share a fixed number of nodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import ByValue, land, table, values, words

MIN_COUNT = 20
LISTED = 1 << 16
CLASSES = 64
OWN_CLASS = 44
HIDDEN = 16
ROUNDS = 2
OFFSETS = (-2, -1, 1, 2)
_FLUSH_WORDS = 1 << 18
_POSITIONS = 1 << 15
_STEP = 1024
_SCORED = 4096
_WIDER = 3
_HASHED_ROWS = 1 << 14
_HASHED_NODES = 65_521
_BLOCK = 1 << 16


@dataclass
class Vocabulary:
    """Word numbers (0: none, 1: any rare word), and how each number is predicted.

    ``word_class`` is the first choice.  Words with about as many further choices
    form a group, so that these fit in one array.  Group 0 has none.  Those of word
    ``w`` are row ``place[w]`` of ``paths[group[w] - 1]``: the network's nodes that
    make them, and 1 where they lead to the upper half, -1 to the lower, 0 for
    places that fill up a row.  ``log_share`` is the rest: what a rare word is of
    all.  ``class_count`` counts the words of a class, and ``odds`` compares the
    counts of a node's halves.

    With ``hash_bits``, words that are not listed are numbered after the listed
    ones, by so many bits of their hash.  They belong to the class of rare words,
    and form the last group.
    """

    number: dict[bytes, int]
    word_class: np.ndarray
    group: np.ndarray
    place: np.ndarray
    paths: list[tuple[np.ndarray, np.ndarray]]
    log_share: np.ndarray
    class_count: np.ndarray
    odds: np.ndarray
    hash_bits: int = 0

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of all words of a text."""
        found, known = words(text), self.number.get
        if not self.hash_bits:
            return np.fromiter((known(word, 1) for word in found), np.int64, len(found))
        start, unused = len(self.word_class), 32 - self.hash_bits
        return np.fromiter((known(word) or start + (crc32(word) >> unused) for word in found), np.int64, len(found))

    def listed(self, numbers: np.ndarray) -> np.ndarray:
        """The same numbers, with 1 for hashed words."""
        return np.where(numbers < len(self.word_class), numbers, 1) if self.hash_bits else numbers

    def rows(self, numbers: np.ndarray) -> np.ndarray:
        """The input row of each number."""
        start = len(self.word_class)
        return np.where(numbers < start, numbers, start + (numbers - start) % _HASHED_ROWS) if self.hash_bits else numbers

    def groups(self, target: np.ndarray) -> np.ndarray:
        """The group of each number."""
        found = self.group.take(self.listed(target))
        if self.hash_bits:
            found[target >= len(self.word_class)] = len(self.paths) + 1
        return found

    def choices(self, target: np.ndarray, groups: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """All choices after the class, for numbers sorted by group: the part of ``target``, the nodes, and the sides."""
        ends = np.searchsorted(groups, np.arange(len(self.paths) + 2, dtype=groups.dtype), "right").tolist()
        for (nodes, sides), start, end in zip(self.paths, ends, ends[1:]):
            if start < end:
                rows = self.place.take(target[start:end])
                yield slice(start, end), nodes.take(rows, axis=0), sides.take(rows, axis=0)
        start = ends[-2]
        if start < len(target):
            code, left = target[start:, None] - len(self.word_class), np.arange(self.hash_bits, 0, -1)
            shared = len(self.odds) - _HASHED_NODES + ((1 << self.hash_bits - left) + (code >> left)) % _HASHED_NODES
            yield slice(start, len(target)), shared, ((code >> left - 1 & 1) * 2 - 1).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in values(batch.column(0)):
            counts.update(words(text or ""))
            if len(counts) > _FLUSH_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def corpus_vocabulary(documents: DataFrame, min_count: int = MIN_COUNT, max_listed: int = LISTED) -> Vocabulary:
    """The words that all documents together hold at least ``min_count`` times, with the rest as one word.

    If these are more than ``max_listed``, the most frequent ones are listed and all others hashed.
    """
    counts = land(documents.select("text").mapInArrow(_count_words, "word binary, n bigint")
                  .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct, frequent = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") >= min_count)).first()
    known = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").limit(max_listed).toArrow()
    listed = known["n"].to_numpy().astype(float)
    n = np.concatenate(([0.0, max(total - listed.sum(), 1.0)], listed))
    rank = np.arange(len(listed))
    bands = CLASSES - 1 - OWN_CLASS
    band = np.log(np.maximum(rank / OWN_CLASS, 1)) / np.log(max(len(listed) / OWN_CLASS, 2)) * bands
    word_class = np.concatenate(([CLASSES - 1] * 2, np.where(
        rank < OWN_CLASS, rank, OWN_CLASS + np.minimum(band, bands - 1).astype(int))))
    log_share = np.zeros(len(n))
    group, place, paths, odds = _choices(word_class, n)
    hash_bits = 0
    if frequent > max_listed:
        hash_bits = min(int(distinct - len(listed)).bit_length(), 32)  # a code for every word, on average
        odds = np.concatenate((odds, np.zeros(_HASHED_NODES, np.float32)))
    else:
        log_share[1] = -np.log(max(distinct - len(listed), 1))
    return Vocabulary({word: i + 2 for i, word in enumerate(known["word"].to_pylist())}, word_class, group, place, paths, log_share,
                      np.bincount(word_class, n, CLASSES), odds, hash_bits)


def _choices(word_class: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The fields ``group``, ``place``, ``paths`` and ``odds`` of a vocabulary, from the class and count of each word."""
    words_of = np.bincount(word_class, minlength=CLASSES)
    words_of[CLASSES - 1] = 1  # rare words count as one
    depth = np.ceil(np.log2(np.maximum(words_of, 1))).astype(int)[word_class]
    place = np.arange(len(n)) - np.searchsorted(word_class[2:], word_class) - 2  # the words of a class are neighbours
    first = np.concatenate(([0], np.cumsum(depth)))
    word = np.repeat(np.arange(len(n)), depth)
    left = first[word + 1] - np.arange(len(word))  # choices from here on
    group = np.stack((word_class[word], left, place[word] >> left))
    nodes, node = np.unique(group, axis=1, return_inverse=True)
    node, upper = node.ravel(), (place[word] >> left - 1 & 1).astype(bool)
    high, low = (np.bincount(node[side], n[word[side]], nodes.shape[1]) for side in (upper, ~upper))
    odds = np.append(_log_counts(high) - _log_counts(low), np.float32(0))  # the last node fills up rows

    group, at, paths = -(-depth // _WIDER), np.zeros(len(n), np.int64), []
    for number in range(1, group.max() + 1):
        members = np.flatnonzero(group == number)
        at[members] = np.arange(len(members))
        choice = np.arange(depth[members].max(initial=0))
        made = choice < depth[members, None]
        nodes, sides = np.full(made.shape, len(odds) - 1), np.zeros(made.shape, np.float32)
        chosen = (first[members, None] + choice)[made]
        nodes[made], sides[made] = node[chosen], np.where(upper[chosen], 1, -1)
        paths.append((nodes, sides))
    return group.astype(np.int16), at, paths, odds


class WindowNetwork:
    """Weights: an input row per word, an output layer over classes, and one row for each further choice.

    Fixed signs tell the places of the window apart.  Untrained, the network
    predicts words by their counts.
    """

    def __init__(self, vocabulary: Vocabulary, weights: list[np.ndarray] | None = None):
        rng = np.random.default_rng(7)
        self._vocabulary = vocabulary
        self._signs = rng.choice([-1, 1], (len(OFFSETS), HIDDEN)).astype(np.float32)
        self._repeated = self._signs[:, None]
        self._met = np.zeros(len(vocabulary.odds), np.float32)
        self.weights = weights or [
            (rng.standard_normal((len(vocabulary.word_class) + _HASHED_ROWS * bool(vocabulary.hash_bits), HIDDEN)) * 0.1).astype(np.float32),
            (rng.standard_normal((HIDDEN, CLASSES)) * 0.1).astype(np.float32), _log_counts(vocabulary.class_count),
            np.zeros((len(vocabulary.odds), HIDDEN), np.float32), vocabulary.odds.copy()]

    def _hidden(self, rows: np.ndarray) -> np.ndarray:
        inputs = self.weights[0]
        hidden = inputs.take(rows[0], axis=0) * self._signs[0]
        for place in range(1, len(OFFSETS)):
            hidden += inputs.take(rows[place], axis=0) * self._signs[place]
        return np.tanh(hidden, out=hidden)

    def _hidden_along(self, rows: np.ndarray) -> np.ndarray:
        """The hidden layer for each place of a text but the two at each end."""
        inputs, size = self.weights[0].take(rows, axis=0), len(rows) - 4
        signs = self._signs_along(size)
        hidden = inputs[2 + OFFSETS[0]:][:size] * signs[0]
        for offset, sign in zip(OFFSETS[1:], signs[1:]):
            hidden += inputs[2 + offset:][:size] * sign
        return np.tanh(hidden, out=hidden)

    def _signs_along(self, size: int) -> np.ndarray:
        """The signs for so many places; whole arrays multiply faster than rows by one row."""
        if self._repeated.shape[1] < size:
            self._repeated = np.repeat(self._signs[:, None], size, axis=1)
        return self._repeated[:, :size]

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target word, between the words ``around`` it."""
        return self._log_probability(self._hidden(self._vocabulary.rows(around)), target)

    def _log_probability(self, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
        known = self._vocabulary
        _, output, bias, layer, odds = self.weights
        groups = known.groups(target)
        order = np.argsort(groups, kind="stable")
        hidden, target = hidden.take(order, axis=0), target.take(order)
        logits = output.T @ hidden.T
        logits += bias[:, None]
        logits -= logits.max(axis=0)
        listed = known.listed(target)
        found = logits[known.word_class.take(listed), np.arange(len(target))] - np.log(np.exp(logits, out=logits).sum(axis=0))
        for part, node, side in known.choices(target, groups.take(order)):
            chosen = side * (np.matvec(layer.take(node, axis=0), hidden[part]) + odds.take(node))
            # The logarithm of 1 / (1 + exp(-x)).
            lost = np.log1p(np.exp(-np.abs(chosen))) - np.minimum(chosen, 0)
            found[part] -= np.vecdot(lost, np.abs(side))
        result = np.empty(len(target))
        result[order] = found + known.log_share.take(listed)
        return result

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The sum of the log-probabilities of each text's words, given by their numbers."""
        joined, total = _joined(texts), np.zeros(len(texts))
        places, text = np.flatnonzero(joined), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        for first in range(0, len(places), _SCORED):
            at = places[first:first + _SCORED]
            hidden = self._hidden_along(self._vocabulary.rows(joined[at[0] - 2:at[-1] + 3])).take(at - at[0], axis=0)
            total += np.bincount(text[first:first + _SCORED], self._log_probability(hidden, joined[at]), len(texts))
        return total

    def train(self, numbers: np.ndarray, rate: float) -> None:
        """One step of gradient descent on all words of ``numbers`` but the two at each end."""
        known = self._vocabulary
        inputs, output, bias, layer, odds = self.weights
        around = known.rows(numbers)
        places = np.flatnonzero(numbers[2:-2])
        groups = known.groups(numbers[2:-2].take(places))
        order = np.argsort(groups, kind="stable")
        places, groups = places.take(order), groups.take(order)
        target, hidden = numbers[2:-2].take(places), self._hidden_along(around).take(places, axis=0)
        error = output.T @ hidden.T
        error += bias[:, None]
        error -= error.max(axis=0)
        np.exp(error, out=error)
        error /= error.sum(axis=0)
        error[known.word_class.take(known.listed(target)), np.arange(len(target))] -= 1
        back = error.T @ output.T

        for part, node, side in known.choices(target, groups):  # no two groups share a node
            weights, seen = layer.take(node, axis=0), hidden[part]
            wrong = np.matvec(weights, seen)
            wrong += odds.take(node)
            wrong *= side
            np.exp(np.minimum(wrong, 30, out=wrong), out=wrong)
            wrong += 1
            np.divide(side, wrong, out=wrong)
            back[part] -= np.vecmat(wrong, weights)
            # A node that few places meet moves by less than their mean.
            nodes = node.ravel()
            np.add.at(self._met, nodes, np.float32(1))
            wrong *= np.float32(rate) / (self._met.take(node) + np.float32(8))
            self._met[nodes] = 0
            _add_rows(layer, nodes, np.einsum("wc,wh->wch", wrong, seen).reshape(-1, HIDDEN))
            np.add.at(odds, nodes, wrong.ravel())

        output -= np.float32(rate / len(target)) * (error @ hidden).T
        bias -= np.float32(rate / len(target)) * error.sum(axis=1)
        back *= (1 - hidden * hidden) * np.float32(-rate * 0.1)
        # A word's row changes once for all places that it stands around.
        along, change = np.zeros((len(numbers) - 4, HIDDEN), np.float32), np.zeros((len(numbers), HIDDEN), np.float32)
        along[places] = back
        for offset, sign in zip(OFFSETS, self._signs_along(len(along))):
            change[2 + offset:][:len(along)] += along * sign
        _add_rows(inputs, around, change)


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    """The word numbers of several texts, with two zeros before, between and after them."""
    gap = np.zeros(2, np.int64)
    return np.concatenate([gap, *(part for text in texts for part in (text, gap))])


def _add_rows(weights: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
    """Add each row of ``change`` to a row of ``weights``, which may occur repeatedly.

    Numpy does this fastest column by column, and with two neighbouring numbers taken as one complex number.
    """
    weights, change = weights.view(np.complex64), change.view(np.complex64)
    for column in range(HIDDEN // 2):
        np.add.at(weights[:, column], rows, change[:, column])


def _own(weights: np.ndarray) -> np.ndarray:
    """A copy to train.  It is made anew, since numpy adds to unpickled arrays and their copies several times slower."""
    copy = np.empty(weights.shape, weights.dtype.type)
    copy[...] = weights
    return copy


def _log_counts(counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(counts, 1e-6)).astype(np.float32)


def _blocks(columns: Iterable[pa.Array], vocabulary: Vocabulary) -> Iterator[list[np.ndarray]]:
    """The numbers of texts, with so many texts at a time that they hold ``_POSITIONS`` words, or are the last."""
    texts, waiting = [], 0
    for column in columns:
        for text in values(column):
            texts.append(vocabulary.numbers(text or ""))
            waiting += len(texts[-1])
            if waiting >= _POSITIONS:
                yield texts
                texts, waiting = [], 0
    if texts:
        yield texts


def train_network(documents: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> WindowNetwork:
    """Average the networks that the partitions train, starting each round from the last average."""
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(ByValue(vocabulary))
    network = WindowNetwork(vocabulary)
    for turn in range(rounds):
        start = context.broadcast(network.weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start, rate=0.5 / (turn + 1)) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork(shared.value, [_own(w) for w in start.value]), 0
            for texts in _blocks((batch.column(0) for batch in batches), shared.value):
                joined = _joined(texts)
                places = np.flatnonzero(joined)
                for first in range(0, len(places), _STEP):
                    at = places[first:first + _STEP]
                    own.train(joined[at[0] - 2:at[-1] + 3], rate)
                seen += len(places)
            # Blocks keep rows small.  The last number adds up to the words seen.
            packed = np.concatenate([*(w.ravel() for w in own.weights), np.ones(1, np.float32)]) * np.float32(seen)
            for block, first in enumerate(range(0, len(packed), _BLOCK)):
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed[first:first + _BLOCK].tobytes()], pa.binary())],
                                                 ["block", "w"])

        blocks = sum(w.size for w in network.weights) // _BLOCK + 1
        learned = dict(documents.select("text").mapInArrow(learn, "block bigint, w binary").rdd
                       .map(lambda r: (r.block, np.frombuffer(r.w, np.float32))).reduceByKey(np.add, blocks).collect())
        if not learned or not learned[blocks - 1][-1]:
            break
        flat = np.concatenate([learned[block] for block in range(blocks)])
        flat, at, weights = flat / flat[-1], 0, []
        for w in network.weights:
            weights.append(flat[at:at + w.size].reshape(w.shape))
            at += w.size
        network = WindowNetwork(vocabulary, weights)
    return network


def text_score(text: str, vocabulary: Vocabulary, network: WindowNetwork) -> tuple[int, float]:
    """Number of words and sum of their log-probabilities."""
    numbers = vocabulary.numbers(text)
    return len(numbers), float(network.scores([numbers])[0])


def pseudo_likelihood(documents: DataFrame) -> DataFrame:
    """Train on ``documents`` and score them: ``doc_id``, ``n_words``, ``log_probability``, ``score``.

    ``score`` is the mean log-probability of a word, and null for a null or
    wordless text.  Other columns are ignored; repeated rows stay repeated.
    """
    vocabulary = corpus_vocabulary(documents)
    network = train_network(documents, vocabulary)
    context = documents.sparkSession.sparkContext
    trained = context.broadcast(ByValue((vocabulary, network.weights)))

    @F.arrow_udf("struct<n_words: bigint, log_probability: double>")
    def score(column: pa.Array) -> pa.Array:
        known, weights = trained.value
        network = WindowNetwork(known, weights)
        scored = [(len(text), total) for texts in _blocks([column], known) for text, total in zip(texts, network.scores(texts).tolist())]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in scored], pa.int64()),
                                           pa.array([p for _, p in scored], pa.float64())], ["n_words", "log_probability"])

    return (documents.select("doc_id", score.asNondeterministic()("text").alias("s")).select("doc_id", "s.*")
            .withColumn("score", F.expr("try_divide(log_probability, n_words)")))


def pseudo_likelihood_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(table(spark, tables_dir, "documents"))
