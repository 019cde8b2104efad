"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens by the vocabulary's split pattern, and each
pre-token is encoded on its own by the vocabulary's ranks.  Texts longer than
one chunk are cut into overlapping chunks that separate tasks pre-tokenise
and encode.  Neighbouring chunks are stitched inside their overlap, at the
first place where both have a pre-token boundary: the pattern reads from left
to right without memory, so from there on both see the same pre-tokens.  Each
overlap reaches past a blank that follows a non-blank character, where every
reading has a boundary, so there always is such a place.

Token ids are kept packed, as little-endian unsigned 32-bit integers in one
binary value.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import per_text, table, values

# The split pattern published with the vocabulary's rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 1 << 16
_SPLIT = regex.compile(SPLIT_PATTERN)
# Unicode white space; Python's \\s also has four control characters that the split pattern counts as symbols.
_RUNS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_CACHED_RUNS = 1 << 16
_SETTLED = regex.compile(r"\S(?=\s)")
_CHUNK = "doc_id bigint, text_key bigint, copies bigint, chunk int"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a tiktoken rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Runs(dict):
    """Packed ids by run of blanks and the characters after it, encoded when first asked for.

    Every reading has a boundary where blanks begin, so runs can be encoded apart.
    """

    def __init__(self, codec: tiktoken.Encoding):
        super().__init__()
        self._encode = codec._encode_single_piece

    def __missing__(self, run: str) -> bytes:
        ids = [token for piece in _SPLIT.findall(run) for token in self._encode(piece)]
        self[run] = packed = array("I", ids).tobytes()
        return packed


class ByteBpe:
    """Encoder and decoder of one vocabulary; workers build theirs once from the broadcast ranks."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS):
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._chunk_chars = chunk_chars
        self._codec = self._runs = None

    def __getstate__(self):
        return self.__dict__ | {"_codec": None, "_runs": None}

    def codec(self) -> tiktoken.Encoding:
        if self._codec is None:
            self._codec = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                                            mergeable_ranks=self._ranks.value)
        return self._codec

    def encode_text(self, text: str) -> bytes:
        """Packed ids of one text."""
        if self._runs is None or len(self._runs) > _CACHED_RUNS:
            self._runs = _Runs(self.codec())
        return b"".join(map(self._runs.__getitem__, _RUNS.findall(text)))

    def encode(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``token_ids`` (packed) of every row of ``documents``.

        Needs ``doc_id`` and ``text``; other columns are ignored.  A null text
        counts as empty and has no tokens.  Repeated rows stay repeated.
        """
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        is_long = F.length("text") > self._chunk_chars
        # Called nondeterministic so that Spark encodes once, however often the ids are used.
        whole = per_text(self.encode_text, "binary", pa.binary()).asNondeterministic()
        short = texts.where(~is_long).select("doc_id", whole(F.col("text")).alias("token_ids"))
        # Equal rows are encoded once and counted, so that no row key is needed to tell them apart.
        distinct = texts.where(is_long).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
        long = (distinct.select("doc_id", F.xxhash64("text").alias("text_key"), "copies", "text")
                .mapInPandas(self._cut, f"{_CHUNK}, start int, text string")
                .repartition("doc_id", "text_key", "chunk")
                .mapInPandas(self._encode_chunks, f"{_CHUNK}, bounds binary, tokens_before binary, ids binary")
                .groupBy("doc_id", "text_key").applyInPandas(stitch, "doc_id bigint, token_ids binary"))
        return short.unionByName(long)

    def decode(self, token_ids: Column) -> Column:
        """The bytes that packed ``token_ids`` stand for, put together in order; null for null."""

        @F.arrow_udf("binary")
        def run(column: pa.Array) -> pa.Array:
            decode = self.codec().decode_bytes
            return pa.array((None if ids is None else decode(np.frombuffer(ids, "<u4").tolist())
                             for ids in values(column)), type=pa.binary())

        return run(token_ids)

    def _cut(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, key, copies, text in frame.itertuples(index=False):
                for chunk, (start, stop) in enumerate(chunk_bounds(text, self._chunk_chars)):
                    yield pd.DataFrame({"doc_id": pd.array([doc_id], "Int64"), "text_key": key, "copies": copies,
                                        "chunk": chunk, "start": start, "text": text[start:stop]})

    def _encode_chunks(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            encoded = [self.encode_chunk(*chunk) for chunk in zip(frame.pop("text"), frame.pop("start"), strict=True)]
            frame["bounds"], frame["tokens_before"], frame["ids"] = zip(*encoded, strict=True)
            yield frame

    def encode_chunk(self, text: str, start: int) -> tuple[bytes, bytes, bytes]:
        """Pre-token bounds in the document, the number of tokens before each, and the ids, all packed."""
        pieces = _SPLIT.findall(text)
        encode = self.codec()._encode_single_piece
        known = {piece: encode(piece) for piece in set(pieces)}
        ids = [known[piece] for piece in pieces]
        bounds = start + np.cumsum([0, *map(len, pieces)])
        before = np.cumsum([0, *map(len, ids)])
        return (bounds.astype("<i4").tobytes(), before.astype("<i4").tobytes(),
                np.fromiter(chain.from_iterable(ids), "<u4", before[-1]).tobytes())


def chunk_bounds(text: str, chunk_chars: int) -> Iterator[tuple[int, int]]:
    """Start and stop of overlapping chunks; each overlap ends where every reading has a boundary."""
    start = end = stop = 0
    while stop < len(text):
        end = max(start + chunk_chars, stop)
        settled = _SETTLED.search(text, end)
        stop = settled.end() if settled else len(text)
        yield start, stop
        start = end


def stitch(chunks: pd.DataFrame) -> pd.DataFrame:
    """Join one text's encoded chunks where their pre-token bounds first agree."""
    chunks = chunks.drop_duplicates("chunk").sort_values("chunk")
    parts, since = [], 0
    read = [[np.frombuffer(packed, "<i4") for packed in chunks[name]] for name in ("bounds", "tokens_before")]
    ids = [np.frombuffer(packed, "<u4") for packed in chunks["ids"]]
    for i, (bounds, before) in enumerate(zip(*read, strict=True)):
        if i + 1 < len(ids):
            _, here, there = np.intersect1d(bounds, read[0][i + 1], return_indices=True)
            parts.append(ids[i][since:before[here[0]]])
            since = read[1][i + 1][there[0]]
        else:
            parts.append(ids[i][since:])
    copies = int(chunks["copies"].iloc[0])
    return pd.DataFrame({"doc_id": pd.array([chunks["doc_id"].iloc[0]] * copies, "Int64"),
                         "token_ids": [np.concatenate(parts).tobytes()] * copies})


def encoded_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both: see :func:`digests`."""
    return digests(spark, table(spark, tables_dir, "documents"), tokenizer_dir)


def digests(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with SHA-256 digests of its packed ids and of the decoded bytes.

    ``tokenizer_dir`` holds the rank file; it defaults to TOKENIZER_DIR.
    """
    bpe = ByteBpe(spark, read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    encoded = bpe.encode(documents)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids")), 256).alias("decoded_sha256"))
