"""Encoding, token counts, and the trained scorers."""

import os

import numpy as np
import tiktoken

from fleetlake.llm import byte_bpe, lm_scoring, secret_scan, token_counts, toxicity

ODD_TEXTS = [None, "", "   ", "a" * 400 + " b", "  \n\n  " * 60 + "x", "naïve 中文 don't\x1c stop", "one two three. " * 40]


def test_chunked_encoding_equals_whole_encoding(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    whole = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(6, ODD_TEXTS[6]), (None, "no id")]
    bpe = byte_bpe.ByteBpe(spark, ranks, chunk_chars=50)
    encoded = bpe.encode(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = sorted((r.doc_id if r.doc_id is not None else -1, bytes(r.token_ids), bytes(r.text))
                 for r in encoded.withColumn("text", bpe.decode(encoded.token_ids)).collect())
    assert got == sorted((-1 if i is None else i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                         for i, t in rows)


def test_piece_counts_equal_greedy_matching(spark):
    end = token_counts.WORD_END
    vocabulary = [(97,), (98,), (97, 98), (97, 98, 99, 100), (99, end), (98, end), (100,), (99,), (end,), (98, 99, 100, 97)]

    def greedy(word):
        left, pieces = (*word, end), 0
        while left:
            size = max((len(v) for v in vocabulary if left[:len(v)] == v), default=0)
            if not size:
                return 1
            left, pieces = left[size:], pieces + 1
        return pieces

    counter = token_counts.PieceCounter(vocabulary)
    for number in range(4 ** 6):
        word = bytes(97 + number // 4 ** i % 4 for i in range(6))
        assert counter.count(word) == greedy(word)
    assert counter.count(b"axb") == 1
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "AB ab")], "doc_id bigint, text string")
    assert [r.n_tokens for r in token_counts.token_counts(texts, vocabulary).orderBy("doc_id").collect()] == [0, 0, 4]


def test_toxicity_is_recognised_on_unseen_documents(spark):
    rng = np.random.default_rng(1)
    plain = ["garden", "window", "river", "morning", "letter", "paper", "stone", "music"]
    rows = []
    for i in range(600):
        text = list(rng.choice(plain, 40))
        if i % 3 == 0:
            text[5] = text[20] = "grumblefink"  # an insult made up for the test
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    documents = spark.createDataFrame([r[:2] for r in rows] + [(9999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    got = toxicity.toxicity_scores(documents, labels).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 601 and len(unseen) > 80
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in unseen)
    assert toxicity.toxicity_scores(documents, labels.limit(0)).where("score = 0 and predicted = 0").count() == 601


def test_documents_stay_without_examples_of_both_classes(spark):
    documents = spark.createDataFrame([(i, f"text number {i}") for i in range(20)] + [(20, None)], "doc_id bigint, text string")
    toxic, absent = [(i, 1) for i in range(20)], [(i, 0) for i in range(100, 120)]
    for labels in ([], toxic, toxic + absent):
        kept = toxicity.without_toxic(documents, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert kept.count() == 21


def test_network_prefers_word_order_of_the_corpus(spark):
    order = "the cat sat on a mat and the dog ran to an old red barn".split()
    documents = spark.createDataFrame([(i, " ".join(order * 40)) for i in range(60)] + [(98, " "), (99, None)],
                                      "doc_id bigint, text string")
    vocabulary = lm_scoring.corpus_vocabulary(documents)
    network = lm_scoring.train_network(documents, vocabulary, rounds=4)
    shuffled = list(np.random.default_rng(0).permutation(order * 40))
    known, mixed = (lm_scoring.text_score(" ".join(t), vocabulary, network)[1] for t in (order * 40, shuffled))
    assert known > mixed
    scores = {r.doc_id: r for r in lm_scoring.pseudo_likelihood(documents).collect()}
    assert scores[98].n_words == 0 and scores[99].score is None and scores[0].score < 0


def test_network_learns_from_every_place(spark):
    line = "a b c d e f g h i j k l m n o p"
    documents = spark.createDataFrame([(i, " ".join([line] * 400)) for i in range(8)], "doc_id bigint, text string")
    vocabulary = lm_scoring.corpus_vocabulary(documents)
    network = lm_scoring.train_network(documents, vocabulary)
    n_words, total = lm_scoring.text_score(" ".join([line] * 10), vocabulary, network)
    assert total / n_words > -1  # a guess among 16 words has -2.8


def test_texts_score_together_as_word_by_word(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.3, size) if n < 3000) for size in (0, 1, 3, 700, 9000, 40)] + [None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for max_listed in (1 << 16, 30):
        vocabulary = lm_scoring.corpus_vocabulary(documents, min_count=2, max_listed=max_listed)
        network = lm_scoring.train_network(documents, vocabulary)
        numbers = [vocabulary.numbers(text or "") for text in texts]
        alone = []
        for text in numbers:
            padded = np.pad(text, 2)
            around = np.stack([padded[2 + offset:][:len(text)] for offset in lm_scoring.OFFSETS])
            alone.append(sum(network.log_probability(around[:, i:i + 1], text[i:i + 1])[0] for i in range(len(text))))
        np.testing.assert_allclose(network.scores(numbers), alone, rtol=1e-4)


def test_forest_tells_secrets_from_other_codes():
    findings = secret_scan.made_up_findings(3000)
    forest = secret_scan.secret_forest(findings[:2400])
    right = [(len(secret_scan.secrets_in(forest, f.text, f.path)) > 0) == f.secret for f in findings[2400:]]
    assert np.mean(right) > 0.95


def test_sorted_findings_train_on_both_classes():
    findings = sorted(secret_scan.made_up_findings(3000), key=lambda f: f.secret)
    forest = secret_scan.secret_forest(findings, max_findings=1000)
    right = [(len(secret_scan.secrets_in(forest, f.text, f.path)) > 0) == f.secret for f in findings[::7]]
    assert np.mean(right) > 0.9


def test_secrets_are_redacted_and_nothing_else(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = [(1, f'use token = "{key}" now', "a", 0), (2, None, "a", 0), (3, "card 4068516892505468 here", None, 0), (4, "", "a", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    got = {r.doc_id: r.text for r in secret_scan.without_secrets(documents).collect()}
    assert secret_scan.without_secrets(documents.drop("n_chars")).columns == ["doc_id", "text", "source"]
    assert got == {1: 'use token = "<secret>" now', 2: None, 3: "card 4068516892505468 here", 4: ""}


def test_short_passwords_are_found_after_credential_words():
    forest = secret_scan.secret_forest(secret_scan.made_up_findings())
    # Passwords made up for the test.
    for text, secret in [('login with password = "hunter2!" today', "hunter2!"), ("db_password: s3cr3t#9\nhost: a", "s3cr3t#9"),
                         ('{"user": "ann", "password": "Blue7?sky"}', "Blue7?sky"), ("the password: required for all users", None),
                         ("clone with ghp_x8Kd02mLq9ZtR4vB7nYc1WfH6sJp3EaU5gTo and go", "ghp_x8Kd02mLq9ZtR4vB7nYc1WfH6sJp3EaU5gTo"),
                         ("db = postgres://ann:tr33h0use!@db.example/x", "tr33h0use!"), ('password = "correct horse battery staple"', "correct horse battery staple"),
                         ("token: next_page_token_2", None), ("password = <password>", None), ("monkey: tree42!", None)]:
        found = [text[s["start"]:s["end"]] for s in secret_scan.secrets_in(forest, text, "src/main")]
        assert found == ([secret] if secret else []), text


def test_probabilities_of_all_words_sum_to_one_in_every_context(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.3, 400) if n < 3000) for _ in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocabulary = lm_scoring.corpus_vocabulary(documents, min_count=1)
    network = lm_scoring.train_network(documents, vocabulary)
    known = np.arange(2, len(vocabulary.word_class))
    assert len(known) > 500
    for around in ([2, 3, 4, 5], [0, 0, 90, 400]):
        logs = network.log_probability(np.repeat(np.array(around)[:, None], len(known), axis=1), known)
        assert 0.97 < np.exp(logs).sum() <= 1.001  # the rest belongs to rare words


def test_rare_words_of_one_class_differ_by_context(spark):
    # Made-up text in which each of some rare words only follows its own lead.
    rng = np.random.default_rng(2)
    parts = []
    for _ in range(12_000):
        pair = int(rng.integers(12))
        parts += [f"common{i}" for i in rng.integers(0, 60, 6)] + [f"lead{pair}", f"tail{pair}"]
        parts += [f"filler{i}" for i in rng.integers(0, 300, 1)]
    documents = spark.createDataFrame([(i, " ".join(parts[i:i + 9000])) for i in range(0, len(parts), 9000)], "doc_id bigint, text string")
    vocabulary = lm_scoring.corpus_vocabulary(documents)
    network = lm_scoring.train_network(documents, vocabulary, rounds=4)
    of_class = {}
    for i in range(12):
        of_class.setdefault(int(vocabulary.word_class[vocabulary.number[f"tail{i}".encode()]]), []).append(i)
    a, b = max(of_class.values(), key=len)[:2]  # two that share a class
    score = lambda lead, tail: lm_scoring.text_score(f"common1 lead{lead} tail{tail} common2", vocabulary, network)[1]
    assert score(a, a) > score(a, b) and score(b, b) > score(b, a)


def test_network_stays_bounded_and_tells_unlisted_words_apart(spark):
    # Made-up text: after each lead comes its own tail, which is too rare to be listed.
    rng = np.random.default_rng(5)
    sizes = []
    for kinds in (40, 400):
        parts = []
        for _ in range(16_000):
            pair = int(rng.integers(kinds))
            parts += [f"common{i}" for i in rng.integers(0, 20, 2)] + [f"lead{pair % 2}", f"tail{pair}"]
        documents = spark.createDataFrame([(i, " ".join(parts[i:i + 8000])) for i in range(0, len(parts), 8000)], "doc_id bigint, text string")
        vocabulary = lm_scoring.corpus_vocabulary(documents, max_listed=22)
        network = lm_scoring.train_network(documents, vocabulary, rounds=4)
        sizes.append([w.shape for w in network.weights])
        tails = vocabulary.numbers(" ".join(f"tail{i}" for i in range(kinds)))
        assert len(vocabulary.number) == 22 and len(set(tails)) > 0.6 * kinds
        contexts = [vocabulary.numbers(f"common1 lead{i} common2 common3")[:, None] for i in (0, 1)]
        logs = [network.log_probability(np.repeat(around, len(set(tails)), axis=1), np.unique(tails)) for around in contexts]
        assert all(0.8 < np.exp(side).sum() <= 1.001 for side in logs)
        if kinds == 40:
            own = np.isin(np.unique(tails), tails[::2]) & ~np.isin(np.unique(tails), tails[1::2])
            other = np.isin(np.unique(tails), tails[1::2]) & ~np.isin(np.unique(tails), tails[::2])
            assert (logs[0] - logs[1])[own].mean() > (logs[0] - logs[1])[other].mean()
    assert sizes[0] == sizes[1]
