"""BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a pre-token has exactly one encoding, and so exactly one last
token.  It is the token that ends there and agrees with the last token of the
prefix before it: the two stay apart, whatever merges run on either side of
their border.  An automaton over the vocabulary finds all tokens that end at a
place, so one pass over a pre-token stores the last token of every prefix.
Following these back from the end gives the ids.  The work grows with the
length of the pre-token, also where one letter is repeated a million times.

The vocabulary comes from the file of a byte-level tokenizer with merge rules.
Its added tokens are found in texts first, and what lies between them is cut
into pre-tokens by the split pattern that such tokenizers share.  Token ids are kept packed, as little-endian unsigned 32-bit integers
in one binary value.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_bpe import SPLIT_PATTERN
from fleetlake.llm.common import ByValue, per_text, table, values

TOKENIZER_FILE = "byte_bpe_50k.json"
# A run of blanks with the characters after it; control characters that Python alone calls blank count as characters.
RUNS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_SPLIT = regex.compile(SPLIT_PATTERN)
_CACHED = 1 << 17
_CACHED_CHARS = 64
_NEVER = 1 << 40
_NONE, _START = -2, -1


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where printable, else one from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """What the merge rules say about neighbouring tokens."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        # The tokens at the right and the left edge of each token while it grows, with the rank of the merge that takes them in.
        self._right = {i: ((i, _NEVER),) for i in ids.values()}
        self._left = dict(self._right)
        self.unreachable = set()
        for rank, (a, b) in enumerate(merges):
            first, second, whole = ids[a], ids[b], ids[a + b]
            if {first, second} & self.unreachable or not self._stay_apart(first, second, rank):
                self.unreachable.add(whole)
            self._right[whole] = (*self._right[second][:-1], (second, rank), (whole, _NEVER))
            self._left[whole] = (*self._left[first][:-1], (first, rank), (whole, _NEVER))
        self.known: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, first: int, second: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border between two tokens."""
        left, right = self._right[first], self._left[second]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = left[i], right[j]
            rank = self._rank.get((a, b), _NEVER)
            # Equal pairs merge from left to right.
            if rank < until and rank < a_taken and rank <= b_taken:
                return False
            if a_taken == b_taken == _NEVER:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1

    def agree(self, first: int, second: int) -> bool:
        """Whether both tokens stay as they are when they stand next to each other; kept in ``known``."""
        if len(self.known) >= _CACHED:
            self.known.clear()
        agreed = self.known[first, second] = first == _START or self._stay_apart(first, second, _NEVER)
        return agreed


class PrefixBpe:
    """Encoder and decoder of one tokenizer file, given as its JSON text; workers build their own tables when first used.

    With ``added_tokens`` false, the strings of added tokens are ordinary text.
    """

    def __init__(self, spec: str, added_tokens: bool = True):
        self._spec, self._with_added = spec, added_tokens
        self._runs: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def __reduce__(self):
        return PrefixBpe, (self._spec, self._with_added)

    @property
    def _file(self) -> dict:
        return json.loads(self._spec)

    @cached_property
    def _added(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in self._file["added_tokens"]}

    @cached_property
    def _added_pattern(self) -> re.Pattern | None:
        if not self._with_added or not self._added:
            return None
        return re.compile("(%s)" % "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))))

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id."""
        byte_of = byte_letters()
        found = {i: bytes(map(byte_of.__getitem__, token)) for token, i in self._file["model"]["vocab"].items()}
        found |= {i: token.encode() for token, i in self._added.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """The ids of all tokens but the added ones, by their bytes; ids rise with the merge rules."""
        added = set(self._added.values())
        return {token: i for i, token in enumerate(self.token_bytes) if token and i not in added}

    @cached_property
    def _merges(self) -> Merges:
        model = self._file["model"]
        return Merges(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])

    @cached_property
    def _ends(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte; bytes are written as the letters of the same number."""
        found = ahocorasick.Automaton()
        for number in set(self._file["model"]["vocab"].values()) - self._merges.unreachable:
            letters = self.token_bytes[number].decode("latin-1")
            found.add_word(letters, (number, len(letters)))
        found.make_automaton()
        return found

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one pre-token."""
        letters = piece.encode().decode("latin-1")
        # The last token of every prefix; the place before the first is the last of the list.
        last, length = [_NONE] * len(letters) + [_START], [0] * len(letters)
        known, agree = self._merges.known, self._merges.agree
        for end, (token, size) in self._ends.iter(letters):
            if last[end] == _NONE and (before := last[end - size]) != _NONE:
                agreed = known.get((before, token))
                if agree(before, token) if agreed is None else agreed:
                    last[end], length[end] = token, size
        ids, at = [], len(letters) - 1
        while at >= 0:
            ids.append(last[at])
            at -= length[at]
        return array("I", ids[::-1]).tobytes()

    def _encode_run(self, run: str) -> bytes:
        """Ids of a run, through two caches: of runs, and of the pre-tokens that they share."""
        parts = []
        for piece in _SPLIT.findall(run):
            packed = self._pieces.get(piece)
            if packed is None:
                packed = self.encode_piece(piece)
                remember(self._pieces, piece, packed)
            parts.append(packed)
        packed = b"".join(parts)
        remember(self._runs, run, packed)
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of one text."""
        known = self._runs.get
        if self._added_pattern is None or not self._added_pattern.search(text):
            return b"".join([known(run) or self._encode_run(run) for run in RUNS.findall(text)])
        return b"".join(
            self._added[part].to_bytes(4, "little") if i % 2 else
            b"".join([known(run) or self._encode_run(run) for run in RUNS.findall(part)])
            for i, part in enumerate(self._added_pattern.split(text)))

    def decode(self, packed: bytes) -> str:
        """The text that packed ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def remember(cache: dict[str, bytes], key: str, value: bytes) -> None:
    """Keep a result for the next time; a full cache starts anew."""
    if len(key) <= _CACHED_CHARS:
        if len(cache) >= _CACHED:
            cache.clear()
        cache[key] = value


def read_tokenizer(tokenizer_dir: str | None, name: str = TOKENIZER_FILE) -> str:
    """Text of a tokenizer file in ``tokenizer_dir``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """``doc_id`` and ``token_ids`` (packed) of every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and has no tokens.  Repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ByValue(bpe))
    encode = per_text(lambda text: shared.value.encode(text), "binary", pa.binary())
    # Called nondeterministic so that Spark encodes once, however often the ids are used.
    return documents.select("doc_id", encode.asNondeterministic()(F.col("text")).alias("token_ids"))


def decode_ids(spark: SparkSession, token_ids: Column, bpe: PrefixBpe) -> Column:
    """The text of packed ``token_ids``; null for null."""
    shared = spark.sparkContext.broadcast(ByValue(bpe))

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array((None if ids is None else shared.value.decode(ids) for ids in values(column)), type=pa.string())

    return run(token_ids)


def prefix_encoded_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its packed ids and of the text decoded from them."""
    bpe = PrefixBpe(read_tokenizer(tokenizer_dir))
    encoded = encode_documents(table(spark, tables_dir, "documents"), bpe)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("token_ids"), bpe).cast("binary"), 256).alias("decoded_sha256"))
