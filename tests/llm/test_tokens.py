"""Token counts and packing against the tokenizer library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from recordweave.llm import packing, token_counts
from tests.llm.rows import documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(BYTE_BPE), reason="TOKENIZER_DIR holds no tokenizer files")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    texts, path = odd_texts(), os.path.join(FOLDER, name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [len(model.encode(t or "")) for t in texts]
    else:
        expected = [len(ids) for ids in library_ids(path, texts)]
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), path, limit=50).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == expected
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert [got[i].over_limit for i in range(len(texts))] == [n > 50 for n in expected]


@needs_tokenizers
def test_corpus_texts_count_like_the_library(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, BYTE_BPE).collect()}
    assert got == {r.doc_id: len(ids) for r, ids in zip(rows, library_ids(BYTE_BPE, [r.text for r in rows]))}


@needs_tokenizers
def test_packed_pieces_make_up_every_document(spark):
    texts = odd_texts()
    pieces = packing.pack_documents(documents(spark, texts), BYTE_BPE, capacity=64, end_id=0).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = found.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length == len(p.ids) // 4
        ids.extend(np.frombuffer(p.ids, "<u4").tolist())
    assert [found[i] for i in range(len(texts))] == [[*ids, 0] for ids in library_ids(BYTE_BPE, texts)]
    assert all(p.doc_tokens == len(found[p.doc_id]) for p in pieces)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64
    # Only the last sequences of a task may have room.
    assert sum(ends.values()) >= 0.97 * 64 * len(ends)


def test_pieces_that_fill_no_sequence_are_cut():
    packer, rows = packing.Packer(1024, 0), []
    for doc in range(2000):
        packer.add((doc, 1024, np.arange(600, dtype=np.uint32).tobytes(), 1624))
        if packer.count >= 500:
            rows += packer.fill(keep=250)
            assert packer.count <= 250
    rows += packer.fill()
    used, found = {}, {}
    for sequence, offset, (doc, start, ids, _) in rows:
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + len(ids) // 4
        found.setdefault(doc, []).append((start, ids))
    assert len(used) == -(-2000 * 600 // 1024) and max(used.values()) == 1024
    for pieces in found.values():
        assert np.array_equal(np.frombuffer(b"".join(ids for _, ids in sorted(pieces)), np.uint32), np.arange(600))
        assert sorted(pieces)[0][0] == 1024


def test_closest_fill_equals_exhaustive_search():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.randrange(5, 40)
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 8))]
        available = [lengths.count(n) for n in range(capacity + 1)]
        use = packing.closest_fill(available, capacity)
        rest = sorted(lengths)[:-1]
        sums = {sum(n for i, n in enumerate(rest) if pick >> i & 1) for pick in range(1 << len(rest))}
        best = max(s for s in sums if s + max(lengths) <= capacity) + max(lengths)
        assert sum(n * k for n, k in use.items()) == best
        assert all(k <= available[n] for n, k in use.items())


@needs_tokenizers
def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert token_counts.count_tokens(nothing, BYTE_BPE).count() == 0
    assert packing.pack_documents(nothing, BYTE_BPE).count() == 0
