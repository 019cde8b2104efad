"""Near-duplicate vectors by cosine, found within cells of a spherical k-means.

Vectors with equal labels are linked when their cosine is at least
``min_cosine``.  Unit vectors are assigned to the cell of the nearest centre.
A vector also visits every other cell whose border is so close that a linked
vector may lie behind it, so no link is lost.  Cells are compared in blocks of
matrix products; a large cell is cut into tiles that separate tasks compare.
Equal vectors are compared once.

The centres are fitted on ``SAMPLE`` vectors at most.  They only decide which
task compares what; every vector is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import land, table
from fleetlake.llm.links import connected_components, merge_links

MIN_COSINE = 0.98
SAMPLE = 20_000
TILE = 4096
_BLOCK = 512


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = vectors[np.random.default_rng(7).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def visited_cells(vectors: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and cell of every visit, and whether the cell is the row's home.

    Linked vectors are at most ``reach`` apart.  A vector further than that
    from the plane between its own centre and another cannot be linked to one
    on the other side.
    """
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-6
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-9)
    return row, cell, home[row] == cell


def _compare(min_cosine: float):
    """Links of one group's members to its home vectors: per member their number and the smallest joined vector."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        vectors = unit_rows(group["embedding"].combine_chunks())
        ids, copies = group["first_id"].to_numpy(), group["copies"].to_numpy()
        is_home = group["is_home"].to_numpy(zero_copy_only=False).astype(bool)
        homes, members = np.flatnonzero(is_home), np.flatnonzero(~is_home)
        homes = homes[np.argsort(ids[homes], kind="stable")]
        order = np.concatenate((homes, members))[np.argsort(ids[np.concatenate((homes, members))], kind="stable")]
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for at in range(0, len(members), _BLOCK):
            block = members[at:at + _BLOCK]
            linked = (vectors[block] @ vectors[homes].T >= min_cosine) & (ids[block][:, None] != ids[homes])
            links[block] = linked @ copies[homes]
            a, b = np.nonzero(linked)
            merge_links(root, rank[block[a]], rank[homes[b]])
        found = members[links[members] > 0]
        return pa.table({"id": ids[found], "links": links[found], "joined": ids[order[root[rank[found]]]]})

    return run


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and group of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Rows without label or vec_id, and vectors that are null,
    zero or hold null or non-finite numbers, link with nothing.  Vectors of
    different lengths do not link either.  Repeated rows stay repeated and count
    as one vector.
    ``component_id`` is the smallest vec_id that links lead to, and the vector
    with that id is the one to keep.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("vector", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    distinct = land(rows.where("usable").groupBy("vector", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies")), "vectors")
    usual = distinct.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if usual is None:
        return alone
    sample = distinct.where(F.size("embedding") == usual["size"]).select("embedding").orderBy("vector").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    centres = spherical_centres(unit_rows(sample), max(1, int(usual["count"] ** 0.5 / 4)))
    compared = distinct.withColumn("size", F.size("embedding"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                sizes = some.column("size").to_numpy()
                for size in np.unique(sizes):
                    part = some.filter(pa.array(sizes == size))
                    vectors = unit_rows(part.column("embedding"))
                    # Zeros at the end change no cosine, so vectors of every length have their place among the centres.
                    longer = max(size, centres.shape[1])
                    row, cell, is_home = visited_cells(*(np.pad(x, ((0, 0), (0, longer - x.shape[1]))) for x in (vectors, centres)), min_cosine)
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(cell), pa.array(is_home)],
                                                     [*part.schema.names, "cell", "is_home"])

    visiting = land(compared.select("first_id", "copies", "label", "size", "embedding").mapInArrow(
        visits, "first_id bigint, copies bigint, label int, size int, embedding array<float>, cell bigint, is_home boolean"), "cells")
    place = ["label", "size", "cell"]  # only vectors of one length are compared
    tiles = visiting.groupBy(*place).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = visiting.join(tiles, place).withColumn("tile", F.pmod(F.xxhash64("first_id"), "tiles").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    columns = [*place, "first_id", "copies", "embedding"]
    members = tiled.select(*columns, F.lit(False).alias("is_home"), F.col("tile").alias("a"), every.alias("b"))
    homes = tiled.where("is_home").select(*columns, "is_home", every.alias("a"), F.col("tile").alias("b"))
    links = land(members.unionByName(homes).groupBy(*place, "a", "b").applyInArrow(
        _compare(min_cosine), "id bigint, links bigint, joined bigint"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    of_vector = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), F.col("first_id") == F.col("id"), "left")
                 .join(groups, F.col("first_id") == F.col("node"), "left")
                 .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(of_vector, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, from a cosine of 0.98."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
