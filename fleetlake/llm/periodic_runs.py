"""Stretches of text that repeat themselves word by word, such as looped sentences.

A *run* is a stretch of consecutive words in which words one period apart are
equal, that is several periods long and that cannot be extended.

Candidate periods come from pattern matching inside the text.  Texts are cut
into blocks of 2, 4, 8, ... words.  A run holds a block that is longer than its
period and at most twice as long, with room for a period on one side.  The
places where a block occurs again near itself then form a progression with the
run's period as its step, so the nearest one on each side tells the period.
A suffix array lists all places of a block in one slice, and a wavelet tree
over it finds the nearest place before and after any other.  Each candidate
period is then checked on its text.

Tasks work on many texts at a time with numpy.  Words of different texts count
as different, so texts never match each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import values

MIN_WORDS = 6
MIN_PERIODS = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_WORDS_AT_ONCE = 1 << 18
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Answers for many slices of an array at once: how many values are below a limit, and the k-th smallest value."""

    def __init__(self, numbers: np.ndarray):
        self._shifts = range(int(numbers.max(initial=1)).bit_length() - 1, -1, -1)
        self._zeros = []
        for shift in self._shifts:
            one = (numbers >> shift & 1).astype(bool)
            self._zeros.append(np.concatenate(([0], np.cumsum(~one))))
            numbers = np.concatenate((numbers[~one], numbers[one]))

    def below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Number of values below ``limit`` in each slice."""
        total = np.zeros(len(start), np.int64)
        for shift, zeros in zip(self._shifts, self._zeros):
            before, until = zeros[start], zeros[end]
            one = (limit >> shift & 1).astype(bool)
            total += np.where(one, until - before, 0)
            start, end = (np.where(one, zeros[-1] + at - low, low) for at, low in ((start, before), (end, until)))
        return total

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest value of each slice, counted from 0."""
        found = np.zeros(len(start), np.int64)
        for shift, zeros in zip(self._shifts, self._zeros):
            before, until = zeros[start], zeros[end]
            one = k >= until - before
            k = np.where(one, k - (until - before), k)
            found |= one.astype(np.int64) << shift
            start, end = (np.where(one, zeros[-1] + at - low, low) for at, low in ((start, before), (end, until)))
        return found


def repeated_blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two symbols begin that occur again, in suffix order, and the blocks that occur again.

    A block has a column of four numbers: its place, its length, and the slice
    of the places where its symbols occur.  Blocks start at multiples of their
    length.  The order comes from doubling: places ordered by so many symbols
    are ordered by twice as many through the order of what follows.
    """
    total = len(symbols)
    rank = np.zeros(total + 1, np.int64)
    rank[:total] = symbols + 1
    key = rank[:-1] * (total + 2) + rank[1:]
    order = np.argsort(key, kind="stable")
    firsts, sizes = _groups(key[order])
    rank[order] = firsts + 1
    places = order[sizes > 1]
    first, size = _groups(rank[places])
    slots, length, blocks = np.arange(len(places)), 2, []
    while len(slots):
        at = places[slots]
        aligned = at % length == 0
        blocks.append(np.stack((at[aligned], np.full(aligned.sum(), length), first[aligned], first[aligned] + size[aligned])))
        follows = rank[np.minimum(at + length, total)]
        key = first * (total + 2) + follows
        order = np.argsort(key, kind="stable")
        places[slots] = at = at[order]
        starts, size = _groups(key[order])
        rank[at] += slots[starts] - first[order]
        first = slots[starts]
        again = size > 1
        slots, first, size = slots[again], first[again], size[again]
        length *= 2
    return places, np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), np.int64)


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of an ordered array, where its equals start and how many there are."""
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, np.int64)
    sizes = np.diff(starts, append=len(ordered))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


def candidate_periods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods that the text around them may have."""
    places, (at, length, start, end) = repeated_blocks(symbols)
    if not len(at):
        return at, at
    tree = WaveletTree(places)
    own = tree.below(start, end, at)
    found = []
    for side in (-1, 1):
        there = np.flatnonzero((own + side >= 0) & (own + side < end - start))
        period = np.abs(tree.smallest(start[there], end[there], own[there] + side) - at[there])
        near = (period < length[there]) & (period * 2 >= length[there])
        found.append((at[there][near], period[near]))
    return tuple(np.concatenate(column) for column in zip(*found))


def runs_of(texts: list[np.ndarray], min_words: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, in order.  A text is an array of word numbers from 0."""
    bounds = np.cumsum([0, *(len(text) for text in texts)])
    first_number = np.cumsum([0, *(int(text.max(initial=-1)) + 1 for text in texts)])
    symbols = np.concatenate([text + number for text, number in zip(texts, first_number)]) if texts else np.zeros(0, np.int64)
    at, period = candidate_periods(symbols)
    text = np.searchsorted(bounds, at, "right") - 1
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    for number, step in np.unique(np.stack((text, period), axis=1), axis=0).tolist():
        own = texts[number]
        same = np.concatenate(([False], own[:-step] == own[step:], [False]))
        starts, ends = np.flatnonzero(np.diff(same.astype(np.int8))).reshape(-1, 2).T
        for start, size in zip(starts.tolist(), (ends - starts + step).tolist()):
            if size >= max(min_words, min_periods * step):
                found[number].setdefault((start, size), step)  # periods come in order, so the smallest is first
    return [sorted((*place, step) for place, step in runs.items()) for runs in found]


def _numbered(words: list[str]) -> np.ndarray:
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, without those that only repeat the first period of a run."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join(compress(words, kept.tolist()))


def _text_groups(column: pa.Array) -> Iterator[list[list[str]]]:
    """The words of the texts of a column, as many texts at a time as hold some hundred thousand words."""
    waiting, size = [], 0
    for text in values(column):
        waiting.append(_WORD.findall(text or ""))
        size += len(waiting[-1])
        if size >= _WORDS_AT_ONCE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``documents``.

    ``runs`` has ``start`` (number of the first word, from 0), ``length`` in
    words and the smallest ``period``, ordered by start and length.  Runs have at
    least ``min_words`` words and ``min_periods`` periods (4 or more).
    ``collapsed`` is the text with each run cut down to its first period, its
    words joined by blanks.  ASCII blanks separate words.  Null and empty texts
    have no runs and collapse to an empty text; repeated rows stay repeated;
    other columns are ignored.
    """
    if min_periods < 4:
        raise ValueError("shorter runs than four periods may hold no block that tells their period")

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def find(column: pa.Array) -> pa.Array:
        found, texts = [], []
        for group in _text_groups(column):
            for words, runs in zip(group, runs_of([_numbered(words) for words in group], min_words, min_periods)):
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(collapse(words, runs))
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.string())], ["runs", "collapsed"])

    # Called nondeterministic so that Spark searches once, though both fields are used.
    return documents.select("doc_id", find.asNondeterministic()("text").alias("found")).select("doc_id", "found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per document from the rows of :func:`periodic_runs`: its number of runs, its longest one and digests.

    Of equally long runs the earliest counts, then the one of smallest period.
    ``exponent_milli`` is the length in thousandths of a period.
    ``runs_sha256`` covers a line ``start,length,period`` per run, by start and
    period; ``collapsed_sha256`` covers the collapsed text.
    """
    ordered = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    lines = F.transform(ordered, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"))))
    return (found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.below")).alias("period"),
                    F.expr("longest.length * 1000 div -longest.below").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
