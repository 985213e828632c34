"""Exact and near copies against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from recordweave.llm import exact_copies, near_copies
from tests.llm.rows import documents, odd_texts, sentence


def folded(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("counters", [2, 10_000])
def test_exact_copies_equal_brute_force(spark, counters):
    texts = odd_texts() + ["the page was not found"] * 200
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(folded(text), []).append(i)
    got = {r.doc_id: r for r in exact_copies.mark_copies(documents(spark, texts), counters=counters).collect()}
    assert len(got) == len(texts)
    for key, members in groups.items():
        for i in members:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(members), len(members), i == max(members))
            assert r.text_sha256 == hashlib.sha256(key).hexdigest()


def test_one_of_fully_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_copies.mark_copies(rows).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False)])


def test_misra_gries_keeps_every_frequent_value():
    rng = random.Random(1)
    values = ["hot"] * 400 + ["warm"] * 250 + [str(rng.random()) for _ in range(1000)]
    rng.shuffle(values)
    summary = exact_copies.frequent((values[i:i + 50] for i in range(0, len(values), 50)), 7)
    assert {"hot", "warm"} <= set(summary) and len(summary) <= 7


def simhash(text, shingle=4):
    words = folded(text).split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """Smallest index reachable over links between values within the radius."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    base = [sentence(rng, 300) for _ in range(6)]
    edited = [" ".join(w if rng.random() > 0.004 else "edit" for w in rng.choice(base).split()) for _ in range(60)]
    texts = odd_texts() + base + edited
    values = [simhash(t) for t in texts]
    expected = components(values, 4)
    got = {r.doc_id: r for r in near_copies.mark_near_copies(documents(spark, texts)).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == values
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(set(values))
    kept = near_copies.keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize("bucket_rows", [3, 4096])
def test_fingerprints_around_few_centres_lose_no_link(spark, bucket_rows):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(40)})
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = near_copies.near_links(spark.createDataFrame(signed, "id long, fingerprint long"), "bigint", 4, bucket_rows)
    root = np.arange(len(values))
    for r in links.collect():
        near_copies._merge(root, np.array([r.src]), np.array([r.dst]))
    assert root.tolist() == components(values, 4)


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_bit_planes_count_like_popcount(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 63, 300, np.uint64)
    values[1::2] = values[::2] ^ np.array([sum(1 << int(b) for b in rng.choice(63, k % 10, replace=False)) for k in range(150)], np.uint64)
    bucket = np.repeat(np.arange(150), 2)
    root = near_copies.link_buckets(values, bucket, radius)
    near = [(int(a) ^ int(b)).bit_count() <= radius for a, b in zip(values[::2], values[1::2])]
    assert (root[1::2] == np.where(near, np.arange(0, 300, 2), np.arange(1, 300, 2))).all()


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert exact_copies.mark_copies(nothing).count() == 0
    assert near_copies.mark_near_copies(nothing).count() == 0
    assert near_copies.keep_one_of_each(nothing).columns == nothing.columns
