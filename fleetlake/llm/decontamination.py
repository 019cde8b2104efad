"""Benchmark passages inside documents, found even when slightly edited.

An item may occur with up to a budget of edits, a fixed share of its length.
It is cut into one piece more than that budget.  However the edits fall, at
least one piece then occurs unchanged, so an automaton over all pieces finds
every candidate in one pass over the text.  Each candidate is verified by the
smallest edit distance between the item and any part of the text around the
piece, computed with Myers' bit-parallel recurrence: one column of the
distance table per character, held in two integers.

Items and texts are compared as lower-case words with single blanks between
and around them, so case, punctuation and layout do not count as edits, and an
item is not found inside a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import table, values, words

EDIT_SHARE = 0.05
# Benchmarks are sent to every task, so their texts may have this many bytes at most.
MAX_BENCHMARK_BYTES = 64 << 20
_MATCHES = "array<struct<item_id: bigint, distance: int, first_word: int>>"
_MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int32())]))


def normalised(text: str) -> str:
    """Words with single blanks between and around them, one character per UTF-8 byte; empty without words."""
    found = words(text)
    return b" ".join([b"", *found, b""]).decode("latin-1") if found else ""


def edit_distance_within(item: str, text: str) -> int:
    """Smallest number of edits that turn ``item`` into some part of ``text``."""
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    up, down = full, 0
    distance = best = len(item)
    for char in text:
        same = places.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class PassageFinder:
    """Finds the given items in texts, each with at most ``edit_share`` of its length in edits.

    Items without words are never found, and a null item_id is reported as null.
    """

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float = EDIT_SHARE):
        self._items = [(item_id, text, int((len(text) - 2) * edit_share)) for item_id, text in items if text]
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def _pieces(self) -> ahocorasick.Automaton:
        of: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self._items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                of.setdefault(text[start:end], []).append((number, end))
        automaton = ahocorasick.Automaton()
        for piece, places in of.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[dict]:
        """The items found in ``text``: id, edits, and the number of the word where the best match lies."""
        if not self._items:
            return []
        if self._automaton is None:
            self._automaton = self._pieces()
        text = normalised(text)
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for end, places in self._automaton.iter(text) if text else ():
            for number, offset in places:
                start = end + 1 - offset
                if (number, start) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                _, item, budget = self._items[number]
                around = max(0, start - budget)
                edits = (0 if start >= 0 and text.startswith(item, start)
                         else edit_distance_within(item, text[around:start + len(item) + budget]))
                if edits <= budget and edits < best.get(number, (budget + 1,))[0]:
                    best[number] = edits, max(0, start)
        return [{"item_id": self._items[number][0], "distance": edits, "first_word": text.count(" ", 0, start)}
                for number, (edits, start) in sorted(best.items())]


def benchmark_finder(benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> PassageFinder:
    """A finder for the items of ``benchmark`` (``item_id``, ``text``).

    The items are collected: test sets are small, fixed collections that do
    not grow with the corpus.  One that is larger than ``MAX_BENCHMARK_BYTES``
    is refused; its parts can be searched for one after the other.
    """
    size = benchmark.select("text").distinct().agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search for at most {MAX_BENCHMARK_BYTES} at a time")
    rows = benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    return PassageFinder([(row.item_id, normalised(row.text or "")) for row in rows], edit_share)


def passages(finder: PassageFinder) -> Callable[[Column], Column]:
    """Column function: the items found in a text, none for a null text."""

    @F.arrow_udf(_MATCHES)
    def run(column: pa.Array) -> pa.Array:
        return pa.array((finder.find(text or "") for text in values(column)), type=_MATCHES_ARROW)

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per document row and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits in characters of the
    normalised text) and ``first_word`` (words before the match).  Other
    columns of ``documents`` are ignored and repeated rows stay repeated.
    """
    find = passages(benchmark_finder(benchmark, edit_share))
    return documents.select("doc_id", F.explode(find(F.col("text"))).alias("match")).select("doc_id", "match.*")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns are kept."""
    find = passages(benchmark_finder(benchmark, edit_share))
    return documents.where(F.size(find(F.col("text"))) == 0)


def contaminated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, with up to one edit in 20 characters."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
