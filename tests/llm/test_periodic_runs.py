import hashlib
import random

import numpy as np

from fleetlake.llm.periodic_runs import WaveletTree, periodic_runs, run_summary, runs_of


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def random_words(rng):
    words = rng.choices(range(rng.choice([1, 2, 2, 3, 6])), k=rng.randrange(70))
    if words and rng.random() < 0.6:
        period, start = rng.randrange(1, 12), rng.randrange(len(words))
        for i in range(start + period, rng.randrange(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(4)
    for _ in range(600):
        texts = [random_words(rng) for _ in range(rng.randrange(1, 12))]
        assert runs_of([np.array(words, np.int64) for words in texts], 6, 4) == [plain_runs(words) for words in texts]


def test_wavelet_tree_equals_sorting():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 50, 200)
    tree = WaveletTree(numbers)
    start = rng.integers(0, 199, 300)
    end = np.array([rng.integers(s + 1, 201) for s in start])
    limit, k = rng.integers(0, 50, 300), np.array([rng.integers(0, e - s) for s, e in zip(start, end)])
    assert tree.below(start, end, limit).tolist() == [int((numbers[s:e] < x).sum()) for s, e, x in zip(start, end, limit)]
    assert tree.smallest(start, end, k).tolist() == [int(np.sort(numbers[s:e])[i]) for s, e, i in zip(start, end, k)]


def test_documents(spark):
    # Texts made up for the test.
    texts = [None, "", "one", "x " * 7, "start go go go go go go go end", "a b c " * 4 + "d", "a b c " * 3, "w " * 300_000, "x " * 7]
    rows = [(i, text, "clash", 5) for i, text in enumerate(texts)] + [(None, "y y y y y y", "clash", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, words int")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert {i: [tuple(run) for run in r.runs] for i, r in found.items()} == {
        0: [], 1: [], 2: [], 3: [(0, 7, 1)], 4: [(1, 7, 1)], 5: [(0, 12, 3)], 6: [], 7: [(0, 300_000, 1)], 8: [(0, 7, 1)], None: [(0, 6, 1)]}
    assert (found[4].collapsed, found[5].collapsed, found[6].collapsed, found[0].collapsed) == ("start go end", "a b c d", "a b c a b c a b c", "")
    summary = {r.doc_id: r for r in run_summary(periodic_runs(docs)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert summary[5][1:] == (1, 0, 12, 3, 4000, digest("0,12,3\n"), digest("a b c d"))
    assert summary[0][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs(docs.limit(0)).count() == 0
