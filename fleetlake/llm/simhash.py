"""Near-duplicate documents by SimHash.

A fingerprint has one bit per hash bit that is set in more than half of the
document's word shingles.  Two documents are linked when their fingerprints
differ in at most ``max_distance`` bits.

Fingerprints are first reduced to the distinct ones.  Their 64 bits are cut
into ``blocks`` runs; two fingerprints within the distance agree on at least
``blocks - max_distance`` whole runs, so only those that share such a choice
of runs need comparing.  Within such a bucket the comparison is bit-sliced:
64 fingerprints are stored as 64 bit planes of one machine word each, one
XOR per plane compares a fingerprint with all of them, and three carry-save
counter words hold the 64 distances.  A comparison stops as soon as all 64
distances exceed the limit.  Buckets with many members are cut into tiles
that are compared pairwise by separate tasks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import land, per_text, table
from fleetlake.llm.links import connected_components, merge_links

TILE = 4096
_PORTION = 1 << 20
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    size = min(shingle_words, len(parts))
    set_bits, total = np.zeros(64, np.int64), len(parts) - size + 1
    for first in range(0, total, _PORTION):
        portion = parts[first:first + _PORTION + size - 1]
        shingles = map(b" ".join, zip(*(portion[i:] for i in range(size))))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8)
        set_bits += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big", signed=True)


def simhash(shingle_words: int) -> Callable[[Column], Column]:
    """Column function: the fingerprint of a text as bigint."""
    return per_text(lambda text: fingerprint_of(text, shingle_words), "bigint", pa.int64())


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of up to 64 fingerprints a row: (rows, 64) words; bit j of plane p is bit p of fingerprint j."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def near_pairs(left: np.ndarray, planes: np.ndarray, used: np.ndarray, query: np.ndarray,
               block: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints lie within the distance: positions in ``left`` and in the blocks.

    Compares ``left[query[i]]`` with the 64 places of block ``block[i]``, of
    which ``used`` marks the filled ones.
    """
    prints = left[query]
    one = np.zeros(len(query), np.uint64)
    two, four, over = one.copy(), one.copy(), ~used[block]
    for p in range(64):
        differs = planes[block, p] ^ (np.uint64(0) - (prints >> np.uint64(p) & np.uint64(1)))
        carry = one & differs
        one = one ^ differs
        two, carry = two ^ carry, two & carry
        over = over | (four & carry)
        four = four ^ carry
        if p % 8 == 7:
            for count in range(max_distance + 1, 8):
                over = over | ((one if count & 1 else ~one) & (two if count & 2 else ~two)
                               & (four if count & 4 else ~four))
            still = over != _ONES
            query, block, prints = query[still], block[still], prints[still]
            one, two, four, over = one[still], two[still], four[still], over[still]
    hit, place = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return query[hit], block[hit] * 64 + place


def bucket_links(prints: np.ndarray, bucket: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smaller fingerprint position's one) that join near fingerprints of each bucket.

    Rows of a bucket must be adjacent.  Groups of n near fingerprints yield
    n - 1 links, not all their pairs.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    if not len(starts):
        return prints[:0], prints[:0]
    blocks = -(-sizes // 64)
    first_block = np.cumsum(blocks) - blocks
    of = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, slot = starts[of] + within, first_block[of] * 64 + within
    laid, source = np.zeros(blocks.sum() * 64, np.uint64), np.zeros(blocks.sum() * 64, np.int64)
    laid[slot], source[slot] = prints[at], at
    filled = np.zeros(len(laid), np.uint8)
    filled[slot] = 1
    planes, used = _planes(laid), np.packbits(filled, bitorder="little").view(np.uint64)
    root = np.arange(len(prints))
    # A member meets its own block and the later ones; members go in portions to bound memory.
    meets = blocks[of] - within // 64
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(meets) >> 16)) + 1):
        query = np.repeat(at[part], meets[part])
        step = np.arange(len(query)) - np.repeat(np.cumsum(meets[part]) - meets[part], meets[part])
        block = np.repeat(slot[part] // 64, meets[part]) + step
        a, b = near_pairs(prints, planes, used, query, block, max_distance)
        merge_links(root, a, source[b])
    joined = np.flatnonzero(root != np.arange(len(root)))
    return prints[joined], prints[root[joined]]


def _link_batches(max_distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, bucket = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def links(upto: int) -> pa.RecordBatch:
            found = bucket_links(prints[:upto], bucket[:upto], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

        for batch in batches:
            prints = np.r_[prints, batch.column(0).to_numpy().view(np.uint64)]
            bucket = np.r_[bucket, batch.column(1).to_numpy()]
            if len(bucket):
                upto = int(np.argmax(bucket == bucket[-1]))  # the last bucket may go on in the next batch
                yield links(upto)
                prints, bucket = prints[upto:], bucket[upto:]
        if len(bucket):
            yield links(len(bucket))

    return run


def near_fingerprints(prints: DataFrame, max_distance: int, blocks: int = 6) -> DataFrame:
    """Links between distinct fingerprints within ``max_distance`` (at most 7) bits.

    ``prints`` has one bigint column, ``fingerprint``, without repeats.
    Returns ``a`` and ``b``: enough links to join every group, not all pairs.
    More ``blocks`` mean smaller buckets and more copies of each fingerprint.
    """
    if not 0 <= max_distance < min(blocks, 8):
        raise ValueError("max_distance must be below the number of blocks and below 8")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in choice)
             for choice in combinations(range(blocks), blocks - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")))
        for i, mask in enumerate(signed)])).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > TILE)
    large = large.select("bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("tiles")).cast("int")
    tiled = keyed.join(large, "bucket", "left").select("fingerprint", "bucket", "tiles", tile.alias("tile"))
    split = F.expr("transform(filter(sequence(0, tiles - 1), t -> t <> tile), "
                   "t -> xxhash64(bucket, least(t, tile), greatest(t, tile)))")
    return (tiled.select("fingerprint", F.explode(
                F.when(F.col("tiles").isNull(), F.array("bucket")).otherwise(split)).alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_link_batches(max_distance), "a bigint, b bigint"))


def _grouped(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """A narrow row per document: doc_id, text_key, fingerprint and its group's smallest fingerprint."""
    marked = land(documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                                   simhash(shingle_words)(F.col("text")).alias("fingerprint")), "simhash")
    distinct = marked.select("fingerprint").distinct()
    groups = connected_components(near_fingerprints(distinct, max_distance))
    return marked.join(groups, marked.fingerprint == groups.node, "left").select(
        "doc_id", "text_key", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id of the group.  Null and blank
    texts have fingerprint zero and are linked like any other.  Repeated rows
    come back repeated.  A group whose documents all lack a doc_id has a null
    ``component_id``.
    """
    grouped = land(_grouped(documents, shingle_words, max_distance), "groups")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` without near duplicates: the row with the smallest doc_id of each group stays.

    All columns are kept.  Rows without a doc_id give way to rows with one,
    and of repeated rows one stays.
    """
    first = _grouped(documents, shingle_words, max_distance).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key"))
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_kept_id"]) & (keyed["_text_key"] == kept["_kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def near_duplicate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every document: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(table(spark, tables_dir, "documents"))
