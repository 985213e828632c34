"""Connected components of an edge table: pieces that tasks find alone, joined by large-star and small-star rounds.

Every task first solves the edges that it holds, which gives a star around the smallest vertex of each piece of a component. Pieces of
different tasks belong together where they share a vertex. Most vertices are in one piece only or have the same centre in all, so the links
between centres are few, and only they go through rounds. Each vertex then follows the centre of its piece.

The rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014) rewire
edges so that every vertex ends up pointing at the smallest vertex of its component, in
O(log^2 n) rounds. Before a round's edges are written, every task solves the edges that it holds again, which
saves most rounds. Each round attaches a per-vertex minimum to every edge twice, with the edges of
a hub vertex (a token group's first row with millions of members) spread over many tasks. Every
round is written to the checkpoint folder, which keeps the plan short and lets a lost executor
recompute one round instead of the whole history.

The loop stops when the edges form a star forest: each vertex has at most one smaller neighbour
and no smaller end is itself the larger end of another edge. Large-star and small-star leave such
a graph unchanged, and its star centres are the component minima, so the test is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.operators.skew import with_group_min
from recordweave.session import cut_lineage, cut_lineage_at, drop_written

# Edges that a task solves at once; more are solved one lot after the other.
EDGES_AT_ONCE = 4_000_000


def _stars(hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same pieces as stars: every vertex but the smallest of its piece, and that smallest one."""
    vertices, ends = np.unique(np.concatenate([hi, lo]), return_inverse=True)
    a, b = ends[:len(hi)], ends[len(hi):]
    least = np.arange(len(vertices))
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
        a, b = least[a], least[b]
        a, b = a[a != b], b[a != b]
    linked = least != np.arange(len(vertices))
    return vertices[linked], vertices[least[linked]]


def _solve_held(batches: Iterator[pa.RecordBatch], with_centres: bool = False) -> Iterator[pa.RecordBatch]:
    held, n = [], 0

    def solved() -> pa.RecordBatch:
        hi, lo = _stars(*[np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)])
        if with_centres:
            centres = np.unique(lo)
            hi, lo = np.concatenate([hi, centres]), np.concatenate([lo, centres])
        return pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo)], ["hi", "lo"])

    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= EDGES_AT_ONCE:
            yield solved()
            held, n = [], 0
    if n:
        yield solved()


def with_held_edges_solved(edges: DataFrame, with_centres: bool = False) -> DataFrame:
    """``edges(hi, lo)`` with the same components, where the edges in each task are stars around their smallest vertices.

    ``with_centres`` adds an edge from each centre to itself, so that every vertex of a task is a ``hi`` there once.
    """
    return edges.select(F.col("hi").cast("long"), F.col("lo").cast("long")).mapInArrow(
        partial(_solve_held, with_centres=with_centres), "hi long, lo long")


def _oriented(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .filter(F.col("hi") != F.col("lo"))
            .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of each vertex to the smallest vertex of its neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    with_min = with_group_min(both, "u", "v", "_mv", "_deg")
    # v > u >= m, so every rewired edge is already oriented; repeats are removed by the small star.
    return (with_min.filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.least(F.col("u"), F.col("_mv")).alias("lo")))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of those neighbours."""
    with_min = with_group_min(edges, "hi", "lo", "m", "_deg")
    to_min = with_min.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = with_min.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _oriented(to_min.unionByName(centre), "a", "b")


def is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour, which is not itself linked lower."""
    ends = edges.select(F.col("hi").alias("v"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        edges.select(F.col("lo").alias("v"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))
    per_vertex = ends.groupBy("v").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    bad = F.count(F.when((F.col("h") > 1) | ((F.col("h") == 1) & (F.col("l") == 1)), 1))
    return per_vertex.agg(bad.alias("bad")).first()["bad"] == 0


def star_forest(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rewire ``edges`` until each component is a star around its smallest vertex: ``(hi, lo)``."""
    spark = edges.sparkSession
    current, path = cut_lineage_at(with_held_edges_solved(_oriented(edges, src, dst)))
    while not is_star_forest(current):
        previous = path
        current, path = cut_lineage_at(with_held_edges_solved(small_star(large_star(current))))
        # The previous round's table is no longer read by anything: free the space.
        drop_written(spark, previous)
    return current


def centres_of_pieces(edges: DataFrame) -> DataFrame:
    """``(original_row_index, label, linked)``: the smallest centre that a task found for each vertex of ``edges(hi, lo)``.

    A vertex has one more row for every other centre, which is then in ``linked``: it belongs to the same component as ``label``.
    """
    # A vertex has a row per task that holds edges of it (or lot of a task), however many edges it has.
    of_vertex = Window.partitionBy("hi").orderBy("lo")
    return (with_held_edges_solved(edges, with_centres=True)
            .withColumns({"label": F.first("lo").over(of_vertex), "place": F.row_number().over(of_vertex)})
            .filter("place = 1 or lo <> label")
            .select(F.col("hi").alias("original_row_index"), "label", F.when(F.col("place") > 1, F.col("lo")).alias("linked")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         already_stars: bool = False) -> DataFrame:
    """``(original_row_index, label)`` for every vertex in an edge, label = smallest vertex reachable.

    ``already_stars`` says the edges are known to form a star forest with ``dst`` the smaller end
    (star edges of a single match field: every row is in one token group), so nothing is left to solve. Otherwise the result is written.
    """
    if already_stars:
        stars = edges.select(F.col(src).alias("hi"), F.col(dst).alias("lo"))
        members = stars.select(F.col("hi").alias("original_row_index"), F.col("lo").alias("label"))
        centres = stars.select(F.col("lo").alias("original_row_index"), F.col("lo").alias("label")).distinct()
        return members.unionByName(centres)
    held, path = cut_lineage_at(centres_of_pieces(
        edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).filter("hi <> lo")))
    members, links = held.filter("linked is null").select("original_row_index", "label"), held.filter("linked is not null")
    if links.isEmpty():
        return members
    merged = star_forest(links, "linked", "label").select(F.col("hi").alias("label"), F.col("lo").alias("merged"))
    # The centre of a huge piece is the label of many rows; adaptive execution deals them to several tasks.
    labels = cut_lineage(members.join(merged, "label", "left").select("original_row_index", F.coalesce("merged", "label").alias("label")))
    drop_written(edges.sparkSession, path)
    return labels
