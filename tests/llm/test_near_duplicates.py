"""Near-duplicate documents and vectors against brute force."""

import random

import numpy as np
import pytest
import xxhash

from fleetlake.llm.embedding_dedup import near_vectors
from fleetlake.llm.links import connected_components
from fleetlake.llm.simhash import bucket_links, fingerprint_of, near_duplicates, one_per_group


def groups_of(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four five É six\n six six six"
    parts = "one two three four five É six six six six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 4]), 42) for i in range(len(parts) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text, 4) % 2**64 == want
    assert fingerprint_of("Two words", 4) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint_of(" \n", 4) == 0


def test_bit_sliced_comparison_finds_every_group():
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = [s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for s in seeds for _ in range(5)]
    prints = sorted({p % 2**64 for p in prints})
    a, b = bucket_links(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), 4)
    edges = {(int(x), int(y)) for x, y in zip(a, b)}
    found = groups_of(prints, lambda x, y: (x, y) in edges or (y, x) in edges)
    assert found == groups_of(prints, lambda x, y: (x ^ y).bit_count() <= 4)


def test_near_duplicate_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text + " more", "x"), (9, "something else entirely here now", "x"), (9, "something else entirely here now", "x"),
            (7, None, "x"), (8, "", "x"), (None, "no id but words of its own", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(documents).collect())
    assert got == [(-1, -1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 7, 9]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("copies", [1, 3])
def test_near_vectors_match_all_cosines(spark, copies):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 8))
    vectors = [(base[i % 30] + rng.standard_normal(8) * 0.08).astype(np.float32).tolist() for i in range(150)]
    rows = [(i, v, i % 30 % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], 0) for i in range(copies)]
    short = [(3000, [1.0, 2.0], 0), (3001, [1.01, 2.0], 0), (3002, [2.0, -1.0], 0), (3003, [1.0, 2.0] + [0.0] * 6, 0), (3004, [1.0, 2.0] + [0.0] * 9, 0)]
    odd = [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, vectors[0], None), (2004, [None] * 8, 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(
        spark.createDataFrame(rows + short + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows}
    label = {i: g for i, _, g in rows}
    linked = {(a, b) for a in unit for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98}
    group = groups_of(list(unit), lambda a, b: (a, b) in linked)
    assert got == {i: (sum(a == i for a, _ in linked), group[i], group[i] == i) for i in unit} | {
        i: (0, i, True) for i, _, _ in odd + short} | {3000: (1, 3000, True), 3001: (1, 3000, False)}
