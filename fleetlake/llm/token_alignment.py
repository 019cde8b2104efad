"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text into byte ranges.  For each token start, an as-of
merge, keyed by the document and the place in it, finds the token of the other
side that covers it.
Both directions together give all overlapping pairs.  Where two overlapping
tokens end together, a *group* ends: the shortest stretch that both sides cover
with whole tokens.

The last tokens of a group are *linked*.  One of two linked tokens is a suffix
of the other, so there are never more kinds of links than the tokens of one
vocabulary have suffixes in the other, however large the corpus is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.byte_bpe import SPLIT_PATTERN
from fleetlake.llm.common import ByValue, land, table, values
from fleetlake.llm.prefix_bpe import PrefixBpe, read_tokenizer

PIECES_FILE = "piece_bpe_32k.model"
_TOKENS_AT_ONCE = 1 << 16
_ALIGNED = ("doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes")


class TokenizerPair:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b); workers build their own when first used."""

    def __init__(self, spec: str, pieces: bytes):
        self._spec, self._model = spec, pieces

    def __reduce__(self):
        return TokenizerPair, (self._spec, self._model)

    @cached_property
    def _bpe(self) -> PrefixBpe:
        return PrefixBpe(self._spec, added_tokens=False)

    @cached_property
    def _codec(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("side_a", pat_str=SPLIT_PATTERN, mergeable_ranks=self._bpe.ranks, special_tokens={})

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """The bytes of every token of side b."""
        def of(number: int) -> bytes:
            piece = self._pieces.id_to_piece(number)
            return bytes([int(piece[3:-1], 16)]) if self._pieces.is_byte(number) else piece.replace("▁", " ").encode()
        return [of(number) for number in range(self._pieces.get_piece_size())]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of every token, for both sides."""
        return np.array(list(map(len, self._bpe.token_bytes))), np.array(list(map(len, self.piece_bytes)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for a blank and the text; none if the text is empty or side b does not keep its bytes."""
        whole, pieces = " " + text, self._pieces.encode(text)
        if not text or b"".join(map(self.piece_bytes.__getitem__, pieces)) != whole.encode():
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        try:
            ids = self._codec.encode_to_numpy(whole, disallowed_special=()).astype(np.int32)
        except ValueError:  # the codec cannot split texts with very long runs of blanks
            ids = np.frombuffer(self._bpe.encode(whole), "<i4")
        return ids, np.array(pieces, np.int32)


def covering(tokens: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each token the number of the other side's token that covers its start.

    Tokens are given by their starts, which rise over all documents, so a start
    is also the key of its document: both sides cover the same bytes of each.
    """
    return pd.merge_asof(pd.DataFrame({"start": tokens}), pd.DataFrame({"start": others, "row": np.arange(len(others), dtype=np.int32)}),
                         on="start")["row"].to_numpy()


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, as numbers of both sides: one of the two starts inside the other."""
    of_a, of_b = covering(a, b), covering(b, a)
    later = np.flatnonzero(a[of_b] != b)  # equal starts are found from both sides
    return np.concatenate((np.arange(len(a)), of_b[later])), np.concatenate((of_a, later))


def _aligned(pair: TokenizerPair, documents: list[tuple[int | None, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Ids and group sizes of some documents, from one merge over all of their tokens."""
    bounds = [np.cumsum([0, *(len(document[side]) for document in documents)]) for side in (1, 2)]
    ids = [np.concatenate([document[side] for document in documents]) for side in (1, 2)]
    ends = [np.cumsum(sizes[numbers]) for sizes, numbers in zip(pair.sizes, ids)]
    found = overlaps(*(end - sizes[numbers] for sizes, numbers, end in zip(pair.sizes, ids, ends)))
    together = ends[0][found[0]] == ends[1][found[1]]

    def packed(bound: np.ndarray, numbers: np.ndarray) -> pa.Array:
        numbers = numbers.astype("<i4")
        return pa.array([numbers[start:end].tobytes() for start, end in zip(bound, bound[1:])], pa.binary())

    sizes = []
    for rows, bound in zip(found, bounds):
        last = np.zeros(bound[-1] + 1, bool)
        last[rows[together] + 1] = True
        sizes.append(packed(np.cumsum(last)[bound], np.diff(np.flatnonzero(last), prepend=0)))
    return pa.RecordBatch.from_arrays([pa.array([document[0] for document in documents], pa.int64()),
                                       *map(packed, bounds, ids), *sizes], list(_ALIGNED))


def align_documents(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Tokens and groups of every row of ``documents``.

    Returns ``doc_id``; ``a_ids`` and ``b_ids``, the tokens of both sides in
    order; and ``a_sizes`` and ``b_sizes``, how many tokens of each side every
    group has, in order.  All four are packed as little-endian 32-bit integers.
    Both sides encode a blank followed by the text.  Null
    and empty texts have no tokens, and neither have texts that side b changes.
    Repeated rows stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ByValue(pair))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value
        for batch in batches:
            waiting, size = [], 0
            for doc_id, text in zip(values(batch.column(0)), values(batch.column(1)), strict=True):
                waiting.append((doc_id, *pair.encode(text or "")))
                size += len(waiting[-1][1])
                if size >= _TOKENS_AT_ONCE:
                    yield _aligned(pair, waiting)
                    waiting, size = [], 0
            if waiting:
                yield _aligned(pair, waiting)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, a_ids binary, b_ids binary, a_sizes binary, b_sizes binary")


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), "<i4")


def _lengths(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return pc.binary_length(batch.column(name)).to_numpy() // 4


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: what is computed from all tokens of a whole batch takes several times its memory."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield from (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The linked ids of every group, as one number each."""
    a, b = (_flat(batch, f"{side}_ids")[np.cumsum(_flat(batch, f"{side}_sizes")) - 1].astype(np.int64) for side in "ab")
    return a << 32 | b


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all of ``aligned``: ``link``, ``n``, and ``best``.

    ``link`` holds the id of side a in its upper and that of side b in its
    lower 32 bits.  ``best`` marks the most frequent links of an id of side b.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pd.Series(dtype=np.int64)
        for batch in _slices(batches, 1024):
            total = total.add(pd.Series(*np.unique(_links(batch), return_counts=True)[::-1]), fill_value=0)
        yield pa.RecordBatch.from_arrays([pa.array(total.index.astype(np.int64)), pa.array(total.to_numpy().astype(np.int64))], ["link", "n"])

    counts = aligned.drop("doc_id").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_b))


def _group_texts(batch: pa.RecordBatch) -> Iterator[str]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    ids, sizes = ([_flat(batch, f"{side}_{name}").astype(np.int64) for side in "ab"] for name in ("ids", "sizes"))
    ends = [np.cumsum(side) for side in sizes]
    # Tokens are written group by group, side a first, each with the mark that follows it.
    written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side, ahead in ((0, ends[1] - sizes[1]), (1, ends[0])):
        mark = np.zeros(len(ids[side]), np.int64)
        mark[ends[side] - 1] = side + 1
        written[np.arange(len(ids[side])) + np.repeat(ahead, sizes[side])] = ids[side] * 3 + mark
    at = 0
    for n in (_lengths(batch, "a_ids") + _lengths(batch, "b_ids")).tolist():
        yield "".join([f"{code // 3}{',|;'[code % 3]}" for code in written[at:at + n].tolist()])[:-1]
        at += n


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """Per row of ``aligned`` its numbers of tokens, groups and links, and how common its links are in all rows.

    ``n_best`` counts the links that are the most frequent ones of their id of
    side b, ``count_sum`` adds up how often each link occurs in all rows, and
    ``groups_sha256`` covers the ids of all groups (empty without tokens).
    """
    aligned = land(aligned, "aligned")
    counts = link_counts(aligned).orderBy("link").toArrow()  # as many rows as linked tokens can be suffixes of each other
    shared = aligned.sparkSession.sparkContext.broadcast([counts[name].to_numpy() for name in ("link", "n", "best")])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in _slices(batches, 256):
            place = np.searchsorted(known, _links(batch))
            groups, a, b = (_lengths(batch, name) for name in ("a_sizes", "a_ids", "b_ids"))
            bounds = np.concatenate(([0], np.cumsum(groups)))
            sums = [np.diff(np.concatenate(([0], np.cumsum(column[place])))[bounds]) for column in (best.astype(np.int64), n)]
            digests = [sha256(text.encode()).hexdigest() if text else "" for text in _group_texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in (a, b, groups, groups, *sums)), pa.array(digests, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(summarise, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                         "n_best bigint, count_sum bigint, groups_sha256 string")


def alignment_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece vocabulary over all documents."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        pair = TokenizerPair(read_tokenizer(tokenizer_dir), file.read())
    return alignment_summary(align_documents(table(spark, tables_dir, "documents"), pair))
