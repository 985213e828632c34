"""Row numbering, star edges, connected components and cluster marks on built inputs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordweave.operators import components, linkage
from recordweave.operators.components import connected_components
from recordweave.operators.indexing import dense_index_with_total
from recordweave.operators.linkage import match_tokens, star_edges, token_groups
from recordweave.operators.skew import join_per_key
from recordweave.plans.dedup import ContactSource, cluster_id_text, deduplicate

CODES = ["212", "415", "650"]
CONTACT = "row_no long, first_name string, last_name string, phone string, email string"


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    edges += [(7, 7)]  # a self loop links nothing
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    expected = brute_components([e for e in edges if e[0] != e[1]])
    assert got == expected


def test_components_with_hub_vertices(spark):
    edges = [(0, i) for i in range(1, 40)] + [(39, i) for i in range(40, 70)] + [(100, 101)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_empty_edges(spark):
    df = spark.createDataFrame([], "src long, dst long")
    assert connected_components(df).count() == 0


def test_dense_index_is_gap_free_in_order(spark):
    keys = spark.range(0, 5000, 1, numPartitions=7).select((F.col("id") * 3 + 11).alias("k")).orderBy(F.rand(5))
    numbered, total = dense_index_with_total(keys, ["k"], "idx", start=10)
    rows = sorted((r["k"], r["idx"]) for r in numbered.collect())
    assert total == 5000
    assert [i for _, i in rows] == list(range(10, 5010))


def test_join_per_key_equals_plain_join(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(90)], "i long, key string")
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("i").alias("first"))
    salted = sorted(tuple(r) for r in join_per_key(rows, per_key, ["key"]).collect())
    plain = sorted(tuple(r) for r in rows.join(per_key, "key").select("key", "i", "n", "first").collect())
    assert salted == plain


def test_star_edges_link_to_first_row(spark):
    rows = spark.createDataFrame(
        [(0, "a@x.io", True), (1, "a@x.io", True), (2, "a@x.io", True), (3, "b@x.io", True), (4, "", False)],
        "original_row_index long, clean_email string, is_valid_email boolean")
    tokens = match_tokens(rows, ["email"])
    assert sorted(tuple(r) for r in token_groups(tokens).collect()) == [("email", "a@x.io", 3, 0)]
    assert sorted(tuple(r) for r in star_edges(tokens).collect()) == [(1, 0), (2, 0)]


def test_cluster_id_is_never_cut(spark):
    df = spark.createDataFrame([(1,), (123456,)], "n long")
    assert [r[0] for r in df.select(cluster_id_text(F.col("n"))).collect()] == ["CLUST_00001", "CLUST_123456"]


def test_internal_transitive_cluster(spark):
    rows = [(0, "A", "B", "4155550100", "alice@test.com"), (1, "A", "B", "4155550200", "alice@test.com"),
            (2, "A", "B", "4155550200", "bob@test.com"), (3, "A", "B", "4155550300", "charlie@test.com")]
    df = spark.createDataFrame(rows, CONTACT)
    out = deduplicate([ContactSource(df, "row_no")], area_codes=CODES)
    got = sorted((r.original_row_index, r.cluster_id, r.is_duplicate) for r in out.collect())
    assert got == [(0, "CLUST_00001", False), (1, "CLUST_00001", True), (2, "CLUST_00001", True), (3, None, False)]


def test_cross_marks_only_second_source(spark):
    f1 = spark.createDataFrame([(10, "A", "B", "1", "alice@test.com"), (11, "C", "D", "1", "x@test.com")], CONTACT)
    f2 = spark.createDataFrame([(5, "A", "B", "1", "alice@test.com"), (6, "E", "F", "1", "bob@test.com"),
                                (7, "G", "H", "1", "bob@test.com")], CONTACT)
    out = deduplicate([ContactSource(f1, "row_no"), ContactSource(f2, "row_no")], mode="cross",
                      match_fields=["email"], area_codes=CODES)
    got = sorted((r.source_file, r.original_row_index, r.cluster_id, r.is_duplicate) for r in out.collect())
    # Leads 6 and 7 match each other only: no cluster, no mark.
    assert got == [("File 1", 0, "CLUST_00001", False), ("File 1", 1, None, False),
                   ("File 2", 2, "CLUST_00001", True), ("File 2", 3, None, False), ("File 2", 4, None, False)]


def test_token_held_by_half_the_rows_gives_one_cluster(spark):
    rows = [(i, "X", "Y", "4155550100" if i % 2 else f"41555501{i:02d}", f"u{i % 5}@test.com") for i in range(40)]
    df = spark.createDataFrame(rows, CONTACT)
    out = deduplicate([ContactSource(df, "row_no")], area_codes=CODES)
    got = {r.original_row_index: (r.cluster_id, r.is_duplicate) for r in out.collect()}
    assert all(cid == "CLUST_00001" for cid, _ in got.values())
    assert [i for i, (_, dup) in got.items() if not dup] == [0]


def test_unknown_mode_is_rejected(spark):
    df = spark.createDataFrame([(0, "A", "B", "1", "a@b.co")], CONTACT)
    with pytest.raises(ValueError):
        deduplicate([ContactSource(df, "row_no")], mode="fuzzy", area_codes=CODES)


def test_incremental_update_equals_full_components(spark):
    from recordweave.operators.incremental import update_components

    def tokens(rows):
        return spark.createDataFrame(rows, "original_row_index long, field string, token string")

    # Old rows: two clusters {0,1,2} and {3,4}, singletons 5 and 6. New rows 7..9.
    old = [(0, "email", "a"), (1, "email", "a"), (1, "phone", "p1"), (2, "phone", "p1"),
           (3, "email", "b"), (4, "email", "b"), (5, "email", "c"), (6, "phone", "p9")]
    new = [(7, "email", "c"), (7, "phone", "p1"), (8, "email", "z"), (9, "email", "z"), (9, "phone", "p2")]
    previous = spark.createDataFrame([(0, 0), (1, 0), (2, 0), (3, 3), (4, 3)], "original_row_index long, label long")
    labels, affected = update_components(previous, tokens(old), tokens(new))
    got = {r[0]: r[1] for r in labels.collect()}
    by_token = {}
    for i, f, tok in old + new:
        by_token.setdefault((f, tok), []).append(i)
    edges = [(members[0], m) for members in by_token.values() for m in members[1:]]
    assert got == brute_components(edges)
    assert {r[0] for r in affected.collect()} == {0, 1, 2, 5}


def test_single_field_star_edges_need_no_rounds(spark):
    rows = spark.createDataFrame(
        [(0, "a", True), (1, "a", True), (2, "b", True), (3, "a", True), (4, "b", True), (5, "c", True)],
        "original_row_index long, clean_email string, is_valid_email boolean")
    edges = star_edges(match_tokens(rows, ["email"]))
    direct = {r[0]: r[1] for r in connected_components(edges, already_stars=True).collect()}
    rounds = {r[0]: r[1] for r in connected_components(edges).collect()}
    assert direct == rounds == {0: 0, 1: 0, 3: 0, 2: 2, 4: 2}


def test_domain_tokens_from_malformed_emails_can_be_dropped(spark):
    rows = spark.createDataFrame(
        [(0, "", "n/a", False), (1, "", "n/a", False), (2, "acme.example", "acme.example", False),
         (3, "", "acme.example", True)],
        "original_row_index long, clean_website string, domain_token string, is_valid_email boolean")
    loose = sorted(tuple(r) for r in match_tokens(rows, ["domain"]).collect())
    strict = sorted(tuple(r) for r in match_tokens(rows, ["domain"], require_valid_email_domain=True).collect())
    assert loose == [(0, "domain", "n/a"), (1, "domain", "n/a"), (2, "domain", "acme.example"),
                     (3, "domain", "acme.example")]
    assert strict == [(2, "domain", "acme.example"), (3, "domain", "acme.example")]


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "large_star", lambda edges, f=components.large_star: rounds.append(1) or f(edges))
    chain = spark.range(1, 2000).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    found = components.connected_components(chain).collect()
    assert sorted(found) == [(i, 0) for i in range(2000)] and len(rounds) <= 2


def test_stars_of_held_edges_keep_components():
    hi, lo = components._stars(np.array([9, 9, 7, 5, 3]), np.array([7, 4, 6, 3, 2]))
    assert dict(zip(hi.tolist(), lo.tolist())) == {9: 4, 7: 4, 6: 4, 5: 2, 3: 2}


def test_token_links_move_a_shared_token_once_per_task(spark, monkeypatch):
    """However many rows of a task share a token, one of them carries it to the other tasks; the components stay the same."""
    rng = random.Random(12)
    rows = [(i, f, "hot" if rng.random() < 0.3 else f"t{rng.randrange(400)}") for i in range(1500) for f in ("email", "phone") if rng.random() < 0.4]
    rng.shuffle(rows)
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["original_row_index", "field", "token"])
    (linked,) = linkage._link_held(iter([batch]))
    carried = [(r["field"], r["token"]) for r in linked.to_pylist() if r["token"] is not None]
    assert sorted(carried) == sorted({(f, t) for _, f, t in rows})

    tokens = spark.createDataFrame(rows, "original_row_index long, field string, token string").repartition(5)
    expected = sorted(map(tuple, connected_components(star_edges(tokens)).collect()))
    assert sorted(map(tuple, connected_components(linkage.token_links(tokens)).collect())) == expected
    assert linkage.token_links(tokens.filter("token = 'none'")).count() == 0


def test_only_links_between_pieces_go_through_rounds(spark, monkeypatch):
    """Vertices with one centre in all tasks stay out of the rounds, and follow their centre afterwards."""
    in_rounds, solve = [], components.star_forest
    monkeypatch.setattr(components, "star_forest", lambda edges, *ends: in_rounds.append(edges.count()) or solve(edges, *ends))
    # Tasks hold a hundred pairs each, and the last edge joins a pair of the first task to one of the last.
    pairs = [(2 * i + 1, 2 * i) for i in range(400)]
    df = spark.createDataFrame(spark.sparkContext.parallelize([*pairs, (799, 1)], 4), "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == brute_components([*pairs, (799, 1)])
    assert len(in_rounds) == 1 and in_rounds[0] <= 2
