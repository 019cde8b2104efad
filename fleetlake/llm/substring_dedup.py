"""Repeated passages, removed from all documents but the first.

Texts are cut into units: lines, and within lines sentences.  Each unit is
normalised (lower-case words, punctuation ignored) and hashed.  Of equal units
anywhere in the corpus the earliest one stays, ranked by doc_id and then by
place.  Short units such as "Yes." repeat by chance, so a unit under
``UNIT_WORDS`` counts only together with the unit before it.

Passages also begin and end inside sentences.  Long sentences therefore have
further units: stretches of ``UNIT_WORDS`` words whose checksum is the least
among ``NEAR`` neighbours, which depends on nothing but the words.  Every
passage of over 50 words then holds a whole unit.  From there the match is
extended word by word, in both directions, to the ends of the passage.

What repeats in ``min_words`` words or more is removed.  Shorter repeats, such
as a signature or the title of a series, stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import join_counted, land, table, values, words

MIN_WORDS = 40
UNIT_WORDS = 8
NEAR = 15
# No passage reaches further beyond its outermost units: a part of a sentence too short for a stretch, a short sentence,
# and the words of a long one before its first stretch.
REACH = (UNIT_WORDS + NEAR - 2) + (UNIT_WORDS - 1) + (NEAR - 1)
_UNIT = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|(?=\n)|$)", re.ASCII)
# The same words as common.words finds, each with the punctuation that follows it.
_WORD = re.compile(r"([0-9A-Za-z\x80-\U0010ffff]+)[!-/:-@\[-`{-~]*")
_CONTEXTS = "array<struct<word: int, before: boolean, n: bigint, own: boolean, words: string, edges: array<int>>>"
_CONTEXTS_ARROW = pa.list_(pa.struct([("word", pa.int32()), ("before", pa.bool_()), ("n", pa.int64()), ("own", pa.bool_()),
                                      ("words", pa.string()), ("edges", pa.list_(pa.int32()))]))


def _digest(unit: bytes) -> int:
    return int.from_bytes(blake2b(unit, digest_size=8).digest(), "big", signed=True)


def units(text: str) -> Iterator[tuple[int, int, int]]:
    """Number of the first word, number after the last word, and 64-bit digest of every unit."""
    before, at = b"", 0
    for match in _UNIT.finditer(text):
        found = words(match[0])
        if not found:
            continue
        unit = b" ".join(found)
        yield at, at + len(found), _digest(unit if len(found) >= UNIT_WORDS else before + b"\n" + unit)
        if len(found) >= UNIT_WORDS + NEAR - 1:
            for start in _stretches(found):
                yield at + start, at + start + UNIT_WORDS, _digest(b" ".join(found[start:start + UNIT_WORDS]))
        before, at = unit, at + len(found)


def _stretches(found: list[bytes]) -> Iterator[int]:
    """Starts of the stretches whose first two words have the least checksum among ``NEAR`` in a row."""
    sums = [crc32(b, crc32(a)) for a, b in zip(found, found[1:len(found) - UNIT_WORDS + 2])]
    chosen = -1
    for end in range(NEAR, len(sums) + 1):
        if chosen < end - NEAR:
            least = min(sums[end - NEAR:end])
            chosen = sums.index(least, end - NEAR)
        elif sums[end - 1] < sums[chosen]:
            chosen = end - 1
        else:
            continue
        yield chosen


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = [(doc_id, *unit) for doc_id, text in zip(values(part.column(0)), values(part.column(1)), strict=True)
                    for unit in units(text)]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                ["doc_id", "word", "end_word", "digest"])


def _contexts(text: pa.Array, places: pa.Array) -> pa.Array:
    """The words before or after each place, nearest first.

    For places with ``own`` also where in the text a cut beyond 0, 1, 2... of these words lies.
    """
    def around(text: str, places: list[dict]) -> list[dict]:
        found = [(m.start(), m.end(1), m.end()) for m in _WORD.finditer(text)]
        result = []
        for place in places:
            at = place["word"]
            if place["before"]:
                near = found[max(0, at - REACH):at][::-1]
                edges = [start for start, *_ in found[at:at + 1] + near]
            else:
                near = found[at:at + REACH]
                edges = [end for *_, end in found[at - 1:at] + near]
            result.append(place | {"words": " ".join(text[a:b].lower() for a, b, _ in near), "edges": edges if place["own"] else None})
        return result

    return pa.array(map(around, values(text), values(places)), type=_CONTEXTS_ARROW)


def _joined(spans: DataFrame, *kept: Column) -> DataFrame:
    """Spans of words that touch or overlap within a document, as one row each with the aggregates ``kept``."""
    in_order = Window.partitionBy("doc_id").orderBy("word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("word").alias("word"), F.max("end_word").alias("end_word"), *kept))


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, ``start``, ``end`` (characters) and ``first_doc_id``, where its start is kept.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and blank
    texts have no passages, and documents without a doc_id neither lose text
    nor count as an earlier place.  Repeated rows with one doc_id count as one
    document and are expected to have the same text.
    """
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    all_units = land(documents.mapInArrow(_hashed, "doc_id bigint, word int, end_word int, digest bigint"), "units")
    first = land(all_units.groupBy("digest").agg(F.min(F.struct("doc_id", "word", "end_word")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1"), "first-units")
    repeated = join_counted(all_units, first, ["digest"]).where("doc_id <> first.doc_id or word <> first.word")
    runs = _joined(repeated, F.min_by("first", F.struct("word", "end_word")).alias("left"),
                   F.max_by("first", F.struct("end_word", "word")).alias("right"))
    ends = land(runs.select("doc_id", "run", F.explode(F.array(
        F.struct(F.lit(True).alias("before"), "word", F.col("left.doc_id").alias("first_doc_id"), F.col("left.word").alias("first_word")),
        F.struct(F.lit(False).alias("before"), F.col("end_word").alias("word"), F.col("right.doc_id").alias("first_doc_id"),
                 F.col("right.end_word").alias("first_word")))).alias("e")).select("doc_id", "run", "e.*"), "passage-ends")

    places = (ends.select("doc_id", "word", "before", F.lit(0).alias("n"), F.lit(True).alias("own"))
              .unionByName(ends.select(F.col("first_doc_id").alias("doc_id"), F.col("first_word").alias("word"), "before", F.lit(1).alias("n"),
                                       F.lit(False).alias("own")))
              .groupBy("doc_id", "word", "before").agg(F.sum("n").alias("n"), F.max("own").alias("own"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("word", "before", "n", "own")).alias("places")))
    contexts_of = F.arrow_udf(_contexts, _CONTEXTS)
    contexts = land(documents.join(places, "doc_id").select("doc_id", F.explode(contexts_of("text", "places")).alias("c"))
                    .select("doc_id", "c.*"), "contexts")
    first_place = ["first_doc_id", "first_word", "before"]
    of_first = land(contexts.where("n > 0").select(
        F.col("doc_id").alias("first_doc_id"), F.col("word").alias("first_word"), "before", "n", F.col("words").alias("first_words"))
        .dropDuplicates(first_place), "first-contexts")
    near, first_near = F.split("words", " "), F.split("first_words", " ")
    # Without words around a place there is one empty word, which equals none.
    differs = F.array_position(F.zip_with(near, first_near, lambda a, b: a.eqNullSafe(b) & (a != "")), False)
    extended = (join_counted(ends, of_first, first_place)
                .join(contexts.where("own").drop("n", "own"), ["doc_id", "word", "before"])
                .withColumn("more", F.when(differs > 0, differs - 1).otherwise(F.size(near)).cast("int"))
                .withColumn("edge", F.get("edges", F.col("more")))
                .groupBy("doc_id", "run").agg(
                    F.min(F.when(F.col("before"), F.col("word") - F.col("more"))).alias("word"),
                    F.max(F.when(~F.col("before"), F.col("word") + F.col("more"))).alias("end_word"),
                    F.min(F.when(F.col("before"), F.col("edge"))).alias("start"),
                    F.max(F.when(~F.col("before"), F.col("edge"))).alias("end"),
                    F.max(F.when(F.col("before"), F.col("first_doc_id"))).alias("first_doc_id")))
    return (_joined(extended.drop("run"), F.min("start").alias("start"), F.max("end").alias("end"),
                    F.min_by("first_doc_id", "word").alias("first_doc_id"))
            .where(F.col("end_word") - F.col("word") >= min_words).select("doc_id", "start", "end", "first_doc_id"))


def repeated_span_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents, with their places in the original texts.

    One row per document that loses text: ``doc_id``, ``removed_chars`` and
    ``spans``, in order, each with ``start``, ``end`` and ``first_doc_id``.
    """
    spans = repeated_spans(table(spark, tables_dir, "documents"))
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("removed_chars"),
        F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("spans"))


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document row, without the given ``spans``.

    ``spans`` is what :func:`repeated_spans` returns.
    """
    by_document = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    cuts = by_document.select(F.col("doc_id").alias("cut_id"), "cuts")

    @F.arrow_udf("string")
    def cut(text: pa.Array, removed: pa.Array) -> pa.Array:
        def left(whole: str | None, gaps: list | None) -> str | None:
            if not gaps or whole is None:
                return whole
            ends = [0, *(gap["end"] for gap in gaps)]
            return "".join(whole[a:b] for a, b in zip(ends, [*(gap["start"] for gap in gaps), len(whole)], strict=True))
        return pa.array(map(left, values(text), values(removed)), type=pa.string())

    texts = documents.select("doc_id", "text")
    return texts.join(cuts, texts["doc_id"] == cuts["cut_id"], "left").select("doc_id", cut("text", "cuts").alias("text"))
