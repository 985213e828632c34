"""Sentencepiece spans, token alignment and infilling, each against a plain version that goes character by character."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from recordweave.llm import fill_in_middle, sentence_pieces, token_alignment, token_counts
from tests.llm.rows import documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(BYTE_BPE), reason="TOKENIZER_DIR holds no tokenizer files")

# Made up for the tests: words of several scripts, a space mark, markers, control characters and long runs.
TEXTS = [*odd_texts(), "▁mark ▁ in text", "<P> here", "a <M", "漢字 かな　x", "é ﬁn ①", "nul\0l", "\t lead\n\ntrail \t", "x" * 5000, "a" + " " * 30000 + "b"]


def plain_units(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def test_infilling_equals_a_plain_version(spark):
    moved = fill_in_middle.rearrange(documents(spark, TEXTS * 3)).withColumn("back", fill_in_middle.restored(F.col("text"), F.col("form")))
    got = {r.doc_id: r for r in moved.collect()}
    assert len(got) == 3 * len(TEXTS) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS * 3):
        text = text or ""
        units, row = plain_units(text), got[i]
        h = [int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[at:at + 8], 16) for at in (0, 8, 16, 24)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected = "plain", text, None, None
        elif h[3] % 100 < 80:
            expected = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
        else:
            expected = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)
        assert (row.units, row.form, row.text, row.prefix_chars, row.middle_chars, row.back) == (len(units), *expected, text)


def test_unit_ends_on_random_bytes():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices("ab\t\n\r\x08\x0e\x1f !é漢\x85 ", k=rng.randrange(40)))
        index, ends = fill_in_middle.UnitIndex(text.encode()), [0]
        for unit in plain_units(text):
            ends.append(ends[-1] + len(unit.encode()))
        assert [index.end_of(n) for n in range(index.count + 1)] == ends


@needs_tokenizers
def test_pieces_are_the_librarys_and_their_spans_make_up_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: r for r in sentence_pieces.encode_documents(documents(spark, TEXTS), PIECES).collect()}
    for i, text in enumerate(TEXTS):
        data, row = (text or "").encode(), got[i]
        assert row.ids == library.encode(text or "")
        assert row.decoded == (library.decode(row.ids) if row.ids else "")
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data


@needs_tokenizers
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "nfkc"])
def test_character_maps_normalise_like_the_library(rule):
    with open(PIECES, "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    assert model.normalizer_spec.precompiled_charsmap
    rng, letters = random.Random(8), [chr(c) for c in (*range(1, 0xD800), *range(0xE000, 0x12000))]
    texts = ["".join(rng.choices(letters, k=30)) for _ in range(1500)] + [t or "" for t in TEXTS]
    for tidy in (True, False):
        model.normalizer_spec.remove_extra_whitespaces = tidy
        encoder = sentence_pieces.SentenceEncoder(model.SerializeToString())
        for text in texts:
            assert encoder.encode(text.encode())[0].tolist() == encoder.library.encode(text)
    ids, starts, ends = encoder.encode("ﬁn ①".encode())
    assert (starts[0], ends[-1]) == (0, len("ﬁn ①".encode())) and (starts <= ends).all()


def plain_alignment(text, a, b):
    """Ids in groups and overlapping pairs of ids, found by comparing every two tokens of a group."""
    if not text:
        return [], []
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(v): v for v in visible} | {chr(256 + i): v for i, v in enumerate(v for v in range(256) if v not in visible)}
    tokens_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (tokens_a, tokens_b)):
        return [], []
    spans, groups, links = [], [], []
    for tokens in (tokens_a, tokens_b):
        at, rows = 0, []
        for i, token in tokens:
            rows.append((i, at, at + len(token)))
            at += len(token)
        spans.append(rows)
    start = 0
    for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
        group = [[row for row in rows if start <= row[1] and row[2] <= end] for rows in spans]
        groups.append([[i for i, _, _ in rows] for rows in group])
        links += [(i, j) for i, s, e in group[0] for j, t, f in group[1] if s < f and t < e]
        start = end
    return groups, links


@needs_tokenizers
@pytest.mark.parametrize("frequent", [3, 100_000])
def test_alignment_equals_comparing_all_tokens(spark, frequent):
    texts = [t for t in TEXTS if len(t or "") < 2000] + ["it's <|endoftext|> plain"]
    a, b = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    expected = [plain_alignment(t, a, b) for t in texts]
    count = Counter(link for _, links in expected for link in links)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    aligned = token_alignment.align_tokens(documents(spark, texts), BYTE_BPE, PIECES)
    got = {r.doc_id: r for r in token_alignment.score_links(aligned, frequent_pairs=frequent).collect()}
    assert len(got) == len(texts)
    for i, (groups, links) in enumerate(expected):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert got[i].asDict() == {
            "doc_id": i, "n_a": sum(len(g[0]) for g in groups), "n_b": sum(len(g[1]) for g in groups), "n_groups": len(groups), "groups": written,
            "n_links": len(links), "n_best": sum(count[link] == best[link[1]] for link in links), "count_sum": sum(count[link] for link in links)}


@needs_tokenizers
def test_a_million_spaces(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = documents(spark, [text])
    expected = len(Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(docs, BYTE_BPE).first().n_tokens == expected
    assert token_alignment.align_tokens(docs, BYTE_BPE, PIECES).first().n_a == len(Tokenizer.from_file(BYTE_BPE).encode(" " + text).ids)


@needs_tokenizers
def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert fill_in_middle.rearrange(nothing).count() == 0
    assert sentence_pieces.encode_documents(nothing, PIECES).count() == 0
    assert token_alignment.score_links(token_alignment.align_tokens(nothing, BYTE_BPE, PIECES)).count() == 0
