"""Class bigram model and quality rules: exact counts, proper probabilities, held-out accuracy."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordweave.llm import class_model, perplexity_filter
from tests.llm.rows import documents, odd_texts, sentence


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def small_model(spark):
    texts = odd_texts()
    return texts, class_model.fit(documents(spark, texts[:70]))


def test_counts_and_base_score_equal_brute_force(spark, small_model):
    texts, model = small_model
    count = Counter(t for text in texts[:70] for t in tokens(text))
    n, types = sum(count.values()), len(count)
    assert (model.tokens, model.distinct) == (n, types)
    got = {r.doc_id: r for r in class_model.score_texts(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        words = tokens(text)
        base = sum(math.log10((count[w] + 1) / (n + types + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(count[w] > 0 for w in words))
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0


def test_rare_words_are_scored_from_the_shuffled_counts(spark, monkeypatch, small_model):
    texts, model = small_model
    expected = {r.doc_id: (r.n_known, r.base_score) for r in class_model.score_texts(documents(spark, texts), model).collect()}
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 40)
    short = class_model.fit(documents(spark, texts[:70]))
    assert 0 < len(short.words) <= 40
    got = {r.doc_id: (r.n_known, r.base_score) for r in class_model.score_texts(documents(spark, texts), short).collect()}
    assert {i: n for i, (n, _) in got.items()} == {i: n for i, (n, _) in expected.items()}
    assert all(got[i][1] == pytest.approx(expected[i][1]) for i in got)


def test_score_equals_the_models_probabilities(spark, monkeypatch, small_model):
    texts, _ = small_model
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 40)
    m = class_model.fit(documents(spark, texts[:70]))
    known = {bytes(r["word"]): (r["n"], r["class"]) for r in m.all_words.collect()}
    places = class_model.Slots(m.words)

    def log_probability(before, word):
        n, label = known.get(word, (0, m.label[places[word]]))
        return m.transition[m.context[places[before]], label] - m.spread[label] + math.log10(n + class_model.EXTRA)

    for r in class_model.score_texts(documents(spark, texts), m).collect():
        words = tokens(texts[r.doc_id])
        assert r.score == pytest.approx(sum(map(log_probability, [words[-1], *words[:-1]], words)))


def test_endings_are_numbered_alike_in_spark(spark):
    words = [b"", b"a", b"ab", b"abc", "zwölf".encode(), b"\xff\x00\x80\x81"]
    number = F.crc32(F.substring("word", -3, 3)) % class_model.ENDINGS
    rows = spark.createDataFrame([(bytearray(w),) for w in words], "word binary").select("word", number.alias("ending")).collect()
    assert all(r["ending"] == class_model.ending_unit(bytes(r["word"])) - class_model.OWN_UNITS for r in rows)


def test_rare_words_join_the_class_of_their_contexts(spark, monkeypatch):
    """All rare words end alike, so only the words before them tell the two kinds apart."""
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 12)
    rng = random.Random(2)
    first, second = [f"a{i}xyz" for i in range(40)], [f"b{i}xyz" for i in range(40)]
    texts = [" ".join(w for _ in range(20) for w in ("the", rng.choice([*first, "house"]), "he", rng.choice([*second, "goes"]))) for _ in range(60)]
    model = class_model.fit(documents(spark, texts))
    assert len(model.words) <= 12
    label = {bytes(r["word"]).decode(): r["class"] for r in model.all_words.collect()}
    assert not {label[w] for w in first} & {label[w] for w in second}


def test_probabilities_of_known_words_stay_below_one(small_model):
    _, m = small_model
    places = class_model.Slots(m.words)
    label = m.label[places.of(m.words)]
    for before in range(0, class_model.CLASSES, 7):
        total = (10 ** (m.transition[before, label] - m.spread[label]) * (m.counts + class_model.EXTRA)).sum()
        assert 0 < total < 1
    assert np.allclose((10 ** m.transition).sum(axis=1), 1)


def test_exchange_separates_words_with_different_neighbours():
    rng = np.random.default_rng(4)
    follows = np.zeros((40, 40))
    for _ in range(6000):  # even units follow odd ones and the other way round
        a = rng.integers(40)
        follows[a, rng.integers(20) * 2 + (1 - a % 2)] += 1
    label = class_model.exchange_classes(follows, 2)
    assert len(set(label[::2])) == 1 and len(set(label[1::2])) == 1 and label[0] != label[1]


def test_exchange_gain_is_the_change_in_likelihood():
    rng = np.random.default_rng(9)
    follows = rng.integers(0, 9, (12, 12)).astype(float)

    def likelihood(label):
        table = np.eye(3)[label].T @ follows @ np.eye(3)[label]
        h = lambda x: (x * np.log(np.maximum(x, 1e-300))).sum()
        return h(table) - h(table.sum(0)) - h(table.sum(1))

    label = class_model.exchange_classes(follows, 3, passes=60)
    best = likelihood(label)
    for unit in range(12):
        for other in range(3):
            moved = label.copy()
            moved[unit] = other
            assert likelihood(moved) <= best + 1e-6


def test_held_out_documents_are_likelier_than_under_single_words(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = class_model.fit(docs.filter(~held_out))
    row = class_model.score_texts(docs.filter(held_out), model).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert row[0] > row[1] + 0.05 * row[2]


def window_words(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(inside)


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = odd_texts() + ["a b c a b c d", "x x x x", "l1 #$\n\nl1 #$\n l1 #$\n \nl1 #$", "\n".join([sentence(rng, 20)] * 4)]
    rows = perplexity_filter.judge_quality(documents(spark, texts)).select("doc_id", "quality.*").collect()
    got = {r.doc_id: r for r in rows}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, r = text or "", got[i]
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        repeated = window_words(words)
        assert (r.n_words, r.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_contexts_are_gathered_across_batches():
    rng = random.Random(4)
    rows = sorted((rng.choice([b"", b"a", b"b", b"bb", b"c"]), rng.randrange(class_model.CLASSES), rng.randint(1, 5)) for _ in range(300))
    parts = [rows[at:at + 7] for at in range(0, len(rows), 7)] + [[]]
    batches = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in part], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int64()))],
                                          ["word", "context", "n"]) for part in parts]
    found = [row for batch in class_model._gather_contexts(iter(batches)) for row in batch.to_pylist()]
    expected = {word: Counter() for word, _, _ in rows}
    for word, context, n in rows:
        expected[word][context] += n
    assert len(found) == len(expected)
    for row in found:
        assert {c["context"]: c["n"] for c in row["contexts"]} == expected[row["word"]] and row["n"] == expected[row["word"]].total()


RUSSIAN = ("время человек дело жизнь день рука раз год работа слово место лицо друг глаз вопрос дом сторона страна мир случай голова ребенок сила конец вид "
           "система часть город отношение женщина деньги земля машина вода отец проблема час право нога решение дверь образ история власть закон война").split()
CHINESE = ("时间 工作 问题 学习 我们 他们 中国 世界 国家 社会 经济 发展 城市 历史 文化 学生 老师 朋友 孩子 生活 音乐 天气 电影 飞机 火车 医院 大学 北京 上海 "
           "今天 明天 昨天 早上 晚上 喜欢 知道 希望 开始 结束 重要 简单 困难 美丽 安静").split()


@pytest.mark.parametrize("words, together", [(RUSSIAN, 1), (CHINESE, 4)])
def test_shuffled_letters_are_rejected_in_other_scripts(spark, words, together):
    """Texts made up from common words stay; the same with the characters of each phrase shuffled go."""
    rng = random.Random(3)
    texts = [["".join(rng.choices(words, k=together)) for _ in range(120)] for _ in range(80)]
    garbled = [["".join(rng.sample(phrase, len(phrase))) for phrase in text] for text in texts[:4]]
    rows = [(i, "x", " ".join(text)) for i, text in enumerate(texts[4:] + garbled)]
    judged = perplexity_filter.judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert {r.doc_id for r in judged.filter("not quality.kept").collect()} == {76, 77, 78, 79}


def test_characters_beyond_ascii_are_two_symbols():
    """Only those beyond the first 65,536 code points are; all others, capitals and digits too, are one of their own."""
    characters = "abAB01 \n.,;#яюЯ时间é"
    symbols = perplexity_filter.symbols_of(characters)
    assert len(symbols) == len(set(symbols)) == len(characters)
    one, other = (perplexity_filter.symbols_of(c) for c in ("\U0001f600", "\U0001f601"))
    assert len(one) == len(other) == 2 and list(one) != list(other)
    mixed = perplexity_filter.symbols_of("aя\U0001f600b")
    assert len(mixed) == 5 and list(mixed[2:4]) == list(one) and mixed[1] == perplexity_filter.symbols_of("я")[0]
    assert list(perplexity_filter.symbols_of("ab")) == [mixed[0], mixed[4]] and mixed.max() < perplexity_filter.SYMBOLS


def test_run_counts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(perplexity_filter, "SLICE", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abя时\U0001f600", k=rng.randrange(120))) for _ in range(60)]
    expected = Counter()
    for text in texts:
        units = [0, 0, 0, *(int.from_bytes(text.encode("utf-16-le")[i:i + 2], "little") for i in range(0, len(text.encode("utf-16-le")), 2))]
        expected.update(tuple(units[i:i + 4]) for i in range(len(units) - 3))
    for most in (2_000_000, 40):
        monkeypatch.setattr(perplexity_filter, "MAX_RUNS", most)
        got = Counter()
        batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
        for part in perplexity_filter._count_runs(iter([batch])):
            for row in part.to_pylist():
                got[tuple(row["run"] >> shift & 0xFFFF for shift in (48, 32, 16, 0))] += row["n"]
        assert got == expected


def test_texts_full_of_special_characters_are_no_examples(spark):
    # Texts and junk are made up for the test.
    rng = random.Random(9)
    good = [sentence(rng, 150, 4000) for _ in range(80)]
    junk = ["### ".join(text.split()) for text in good[:20]]
    docs = spark.createDataFrame([(i, "x", text) for i, text in enumerate(good + junk)], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in perplexity_filter.judge_quality(docs).filter("quality.kept").collect()}
    assert kept == set(range(80))
    # Where all texts are like that, they are the usual ones.
    judged = perplexity_filter.judge_quality(docs.filter("doc_id >= 80"))
    assert judged.filter("quality.kept").count() == 20


def test_rarest_runs_leave_a_model_that_is_too_large(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1, 1, 1, 2, 3, 4, 9])], "run long, n long")
    for most, kept in ((7, 7), (6, 4), (4, 4), (3, 2), (1, 1)):
        assert perplexity_filter.frequent_runs(counts, most).count() == kept


def test_rare_languages_are_judged_too(spark):
    # Texts and garbage are made up for the test.
    rng = random.Random(8)
    garbage = " ".join("".join(rng.choices("#$%&QXZ;!,.", k=5)) for _ in range(150))
    rows = [("en", sentence(rng, 150, 4000)) for _ in range(80)] + [("rare", sentence(rng, 150, 4000)), ("en", garbage), ("odd", garbage)]
    judged = perplexity_filter.judge_quality(spark.createDataFrame(rows, "lang string, text string"))
    got = judged.filter("not quality.base_failed").groupBy("lang").agg(F.sum((~F.col("quality.kept")).cast("int"))).collect()
    assert dict(map(tuple, got)) == {"en": 1, "rare": 0, "odd": 1}


def test_kneser_ney_is_a_distribution():
    text = b"the cat sat on the mat. the hat sat on the cat, and the mat was flat." * 3
    run, count = np.unique(np.concatenate(list(perplexity_filter.runs(text))), return_counts=True)
    model = perplexity_filter.KneserNey(run, count)
    symbols = np.arange(perplexity_filter.SYMBOLS)
    for context in [0, *(run[::9] // perplexity_filter.SYMBOLS), 12345]:
        assert (10 ** model.log_probability(context * perplexity_filter.SYMBOLS + symbols)).sum() == pytest.approx(1)


def test_good_documents_are_kept_and_noise_is_not(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = perplexity_filter.judge_quality(docs.select("doc_id", "lang", "text"), verdict_col="verdict")
    kept = {r[0]: r[1] for r in judged.filter("not verdict.base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("verdict.kept").cast("double"))).collect()}
    assert kept[1] == 1 and kept[0] < 0.6


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert perplexity_filter.judge_quality(nothing).count() == 0
    model = class_model.fit(nothing)
    assert class_model.score_texts(nothing, model).count() == 0
    assert class_model.score_texts(documents(spark, ["some words", None]), model).count() == 2
