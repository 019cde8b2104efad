"""Token counts under greedy longest-match word pieces.

From the left, each word gives up the longest vocabulary entry that it starts
with, until nothing is left.  The number of pieces is found in one pass over
the word's bytes: the vocabulary is a trie whose nodes know, for the case that
the next byte has no child there, how many pieces are then complete and at
which node the unfinished rest continues.  No piece is ever built.

Words are lower-cased runs of letters, single digits, or runs of other
non-blank characters; vocabulary entries that end a word carry the suffix
``</w>``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import table, values

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
WORD_END = 256
_WORDS = regex.compile(WORD_PATTERN)
_CACHED_WORDS = 1 << 17


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Vocabulary entries as byte values, with 256 for the end of a word.

    The file spells bytes as characters: printable Latin-1 characters stand
    for themselves, and the other bytes, in order, for U+0100 onwards.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelled = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as text:
        vocabulary = json.load(text)["model"]["vocab"]
    entries = []
    for token in vocabulary:
        body = token.removesuffix("</w>")
        if all(c in spelled for c in body) and not token.startswith("<|"):
            entries.append(tuple(spelled[c] for c in body) + (WORD_END,) * (body != token))
    return entries


class PieceCounter:
    """Counts the greedy longest-match pieces of byte strings.

    A word that the vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: list[tuple[int, ...]]):
        self._children: list[dict[int, int]] = [{}]
        entry = [False]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    entry.append(False)
                node = self._children[node][byte]
            entry[node] = node != 0
        # Of each node: where its text continues once its complete pieces are gone (-1: no way), and their number.
        self._rest = [-1] * len(entry)
        self._complete = [0] * len(entry)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if entry[node]:
                    self._rest[node], self._complete[node] = 0, 1
                else:
                    rest, complete = self._rest[parent], self._complete[parent]
                    while rest >= 0 and byte not in self._children[rest]:
                        complete += self._complete[rest]
                        rest = self._rest[rest]
                    if rest >= 0:
                        self._rest[node], self._complete[node] = self._children[rest][byte], complete

    def count(self, word: bytes) -> int:
        """Pieces of one word, its end included."""
        node = pieces = 0
        for byte in (*word, WORD_END):
            while byte not in self._children[node]:
                pieces += self._complete[node]
                node = self._rest[node]
                if node < 0:
                    return 1
            node = self._children[node][byte]
        while node:
            pieces += self._complete[node]
            node = self._rest[node]
            if node < 0:
                return 1
        return pieces


class _Counts(dict):
    """Pieces by blank-separated run of characters, counted when first asked for."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self._counter = counter

    def __missing__(self, run: str) -> int:
        pieces = sum(self._counter.count(word.encode("utf-8", "replace")) for word in _WORDS.findall(run))
        self[run] = pieces
        return pieces


def token_counts(documents: DataFrame, vocabulary: list[tuple[int, ...]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored, repeated rows
    stay repeated, and a null or blank text has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    state: dict[str, _Counts] = {}

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        counts = state.get("counts") or state.setdefault("counts", _Counts(PieceCounter(shared.value)))
        totals = []
        for text in values(column):
            totals.append(sum(map(counts.__getitem__, unicodedata.normalize("NFC", text or "").lower().split())))
            if len(counts) > _CACHED_WORDS:
                counts.clear()
        return pa.array(totals, type=pa.int64())

    return documents.select("doc_id", count("text").alias("n_tokens"))


def token_count_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return token_counts(table(spark, tables_dir, "documents"), read_vocabulary(path))
