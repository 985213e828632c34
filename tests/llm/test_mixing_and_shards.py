"""Source mixtures and shards against their defining properties, worked out in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordweave.llm import mixing, sharding
from tests.llm.rows import documents, odd_texts, sentence


def shared_targets(sizes, weights, total, most):
    """Share by weight, cap, and share the excess again until no target is above its cap."""
    capped = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        left = total - sum(capped.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()} if rest else {}
        over = {s: most * sizes[s] for s in target if target[s] > most * sizes[s]}
        if not over:
            return {**target, **capped}
        capped.update(over)


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 1, 10, 100, 1000]) * rng.randrange(1, 9) for i in range(12)}
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
        rows = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, source_size long, weight double")
        total = 1.5 * sum(sizes.values())
        got = {r.source: r.target for r in mixing.source_targets(rows, F.lit(total)).collect()}
        expected = shared_targets(sizes, weights, total, 2)
        assert all(got[s] == pytest.approx(expected[s]) for s in sizes)


@pytest.mark.parametrize("liked", [False, True])
def test_mix_reaches_targets_and_is_repeatable(spark, liked):
    rng = random.Random(2)
    texts = odd_texts()[:18] + [sentence(rng, rng.randrange(1, 60)) for _ in range(800)]
    docs = documents(spark, texts)
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2)], "source string, weight int")
    preference = F.when(F.col("doc_id") % 5 == 0, 0.2).otherwise(1.0) if liked else None
    rows = mixing.mix_sources(docs, weights, preference=preference, copies_col="times").collect()
    again = mixing.mix_sources(docs.repartition(5), weights, preference=preference, copies_col="times").collect()
    assert {r.doc_id: r.times for r in rows} == {r.doc_id: r.times for r in again}
    assert len(rows) == len(texts) and {r.times for r in rows} <= {0, 1, 2}
    size = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    taken, sizes, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        taken[r.source] += r.times * size[r.doc_id]
        sizes[r.source] += size[r.doc_id]
        longest[r.source] = max(longest[r.source], size[r.doc_id])
    expected = shared_targets(sizes, {"a": 3, "b": 1, None: 2}, 1.5 * sum(sizes.values()), 2)
    for r in rows:
        # documents() also has a column `target`, which the operator's own replaces.
        assert r.source_size == sizes[r.source] and float(r.target) == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= longest[source] / 2 + 1
    if liked:
        share = [sum(r.times for r in rows if r.source == "b" and (r.doc_id % 5 == 0) == rare) /
                 sum(r.source == "b" and (r.doc_id % 5 == 0) == rare for r in rows) for rare in (True, False)]
        assert share[0] < share[1]


def test_mix_of_nothing(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix_sources(documents(spark, []), weights).count() == 0
    rows = mixing.mix_sources(documents(spark, [None, "", " "]), weights).collect()
    assert len(rows) == 3 and all(r.copies in (0, 1, 2) for r in rows)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_in_rows_and_sources(spark, shards):
    texts = odd_texts() + ["more"] * 300
    docs = documents(spark, texts)
    rows = sharding.assign_shards(docs, shards, carry=["text", "source"]).collect()
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs.repartition(7), shards).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    whole = Counter(r.source for r in rows)
    for shard in range(shards):
        here = Counter(r.source for r in rows if r.shard == shard)
        assert all(abs(here[s] - n / shards) <= 2 for s, n in whole.items())


def test_few_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    got = sharding.assign_shards(rows, 8).collect()
    assert sorted((r.doc_id is None, r.slot) for r in got) == [(False, 0), (False, 0), (True, 0)]
    assert len({r.shard for r in got}) == 3
    assert sharding.assign_shards(rows.limit(0), 8).count() == 0
