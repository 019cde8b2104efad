import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlake.llm import token_alignment as ta
from fleetlake.llm.prefix_bpe import PrefixBpe, decode_ids, encode_documents, prefix_encoded_table, read_tokenizer

# Texts made up for the tests.
ODD = [None, "", " ", "   ", "\n\n \t", "a", "don't  stop\n <|endoftext|>now<|endoftext|>", "\x1c!\x85x  y", "漢字と😀 naïve",
       "a" * 5000, "ab " * 3000, "▁ kept as a sign", "<s> </s> <0x41>", "don't  stop\n <|endoftext|>now<|endoftext|>"]


@pytest.fixture(scope="module")
def spec():
    return read_tokenizer(None)


@pytest.fixture(scope="module")
def pair(spec):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES_FILE), "rb") as file:
        return ta.TokenizerPair(spec, file.read())


def documents(spark, texts):
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "no id", 1, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int, a_ids string")


def test_prefix_encoding_equals_the_library(spec):
    library, own = Tokenizer.from_str(spec), PrefixBpe(spec)
    rng = random.Random(5)
    texts = [text for text in ODD if text] + ["".join(rng.choices("aaabeinst \n'S.,!17é漢", k=rng.randrange(60))) for _ in range(3000)]
    texts += [f"a{chr(c)}b {chr(c)} !{chr(c)}  {chr(c)}1" for c in range(0x3000) if c != 0]
    for text in texts:
        packed = own.encode(text)
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text)
        assert own.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_encoded_documents_decode_to_their_texts(spark, spec):
    bpe = PrefixBpe(spec)
    docs = documents(spark, ODD)
    encoded = encode_documents(docs, bpe)
    rows = encoded.select("doc_id", decode_ids(spark, encoded["token_ids"], bpe).alias("text")).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted((str(r.doc_id), r.text or "") for r in docs.collect())
    assert encode_documents(docs.limit(0), bpe).count() == 0


def test_encoded_table_digests(spark, spec, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_str(spec)
    rows = {r.doc_id: r for r in prefix_encoded_table(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[doc_id].n_tokens, rows[doc_id].ids_sha256, rows[doc_id].decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def plain_alignment(texts, spec, pair):
    """Groups of each text from the libraries' tokens, cut where both sides have a border."""
    library = Tokenizer.from_str(spec)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES_FILE))
    size_a, size_b = pair.sizes
    found = []
    for text in texts:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if b"".join(pair.piece_bytes[i] for i in b) != (" " + text if text else "").encode():
            a = b = []
        ends_a, ends_b = np.cumsum(size_a[a]).tolist() if a else [], np.cumsum(size_b[b]).tolist() if b else []
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append((a[i:ends_a.index(end) + 1], b[j:ends_b.index(end) + 1]))
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
        found.append(groups)
    return found


def test_alignment_equals_borders_that_both_sides_share(spark, spec, pair):
    docs = documents(spark, [text[:400] if text else text for text in ODD])
    want = plain_alignment([r.text for r in docs.orderBy("doc_id").collect()], spec, pair)
    aligned = ta.align_documents(docs, pair)
    got = aligned.orderBy("doc_id").collect()
    for row, groups in zip(got, want, strict=True):
        assert [np.frombuffer(packed, "<i4").tolist() for packed in row[1:]] == [
            [i for a, _ in groups for i in a], [i for _, b in groups for i in b], [len(a) for a, _ in groups], [len(b) for _, b in groups]]

    links = [(a[-1], b[-1]) for groups in want for a, b in groups]
    count = {link: links.count(link) for link in set(links)}
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in links}
    summary = ta.alignment_summary(aligned).orderBy("doc_id").collect()
    for row, groups in zip(summary, want, strict=True):
        own = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row[1:] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                           sum(count[link] == best[link[1]] for link in own), sum(count[link] for link in own),
                           hashlib.sha256(text.encode()).hexdigest() if text else "")
    assert ta.alignment_summary(ta.align_documents(docs.limit(0), pair)).count() == 0


def test_side_a_equals_the_library_and_keeps_no_texts(spec):
    library = Tokenizer.from_str(spec)
    library.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES_FILE), "rb") as file:
        pair = ta.TokenizerPair(spec, file.read())
    for text in [*filter(None, ODD), *(f"w{i} x{i * i}" for i in range(500))]:
        ids, pieces = pair.encode(text)
        assert not len(pieces) or ids.tolist() == library.encode(" " + text, add_special_tokens=False).ids
    # What workers keep must not grow with the texts they have seen.
    assert not pair._bpe._runs and not pair._bpe._pieces
    blanks = " " * 1_500_000 + "a"
    assert sum(pair.sizes[0][pair.encode(blanks)[0]]) in (0, len(blanks) + 1)


def test_overlaps_hold_every_pair_that_shares_bytes():
    rng = random.Random(2)
    cuts = [sorted({0, *rng.sample(range(1, 60), 25)}) for _ in range(2)]
    ends = [[*cut[1:], 60] for cut in cuts]
    want = {(i, j) for i, s in enumerate(cuts[0]) for j, t in enumerate(cuts[1]) if max(s, t) < min(ends[0][i], ends[1][j])}
    found = list(zip(*(side.tolist() for side in ta.overlaps(*map(np.array, cuts)))))
    assert len(found) == len(want) and set(found) == want
