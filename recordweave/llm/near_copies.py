"""Near copies by SimHash fingerprints, compared bit by bit in columns.

Every text becomes a 64-bit fingerprint of its word shingles. Two fingerprints that differ in at most
``radius`` bits agree on at least two of ``radius + 2`` bands, so fingerprints only meet in the buckets of
their band pairs. Inside a bucket the bits are stored vertically: one long integer per bit position. A shifted
copy of those integers compares every fingerprint with its neighbour ``d`` places on at once; carry-save
counters add up the differing bits, and the comparison stops as soon as every pair is over the radius.

Equal fingerprints are one row before any comparison, a crowded bucket is cut into tiles that meet pairwise
in separate tasks, and a task returns links to a common root instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.columns import free_name, utf8
from recordweave.operators.components import connected_components
from recordweave.session import cut_lineage

BITS = 64
SEED = 42
# Shingles whose bits are added up at once, and fingerprints compared at once.
SHINGLE_BATCH = 1 << 16
BUCKET_ROWS = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is 1 when more than half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    starts, ends = starts[:len(starts) - last], ends[last:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), SHINGLE_BATCH):
        spans = zip(starts[i:i + SHINGLE_BATCH].tolist(), ends[i:i + SHINGLE_BATCH].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` with the fingerprint as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(text, shingle) for text in utf8(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


def band_pairs(radius: int) -> list[int]:
    """Masks (as signed numbers) of every pair of ``radius + 2`` bands of the 64 bits."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _beyond(planes: list[int], shift: int, pairs: int, radius: int) -> int:
    """The pairs (row i with row i + shift) that differ in more than ``radius`` of the bit planes."""
    # counters[k] holds bit k of every pair's count of differing bits; a carry out of the last is kept in `over`.
    counters = [0] * (radius.bit_length() + 1)
    over = 0
    for at in range(0, len(planes), 2):
        x, y = planes[at], planes[at + 1]
        x, y = x ^ (x >> shift), y ^ (y >> shift)
        # A full adder takes two planes into the lowest counter; its carry ripples up.
        low = counters[0]
        half = low ^ x
        carry = (low & x) | (half & y)
        counters[0] = half ^ y
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if at % 8 == 6:
            larger, equal = over, pairs
            for k in range(len(counters) - 1, -1, -1):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    larger |= equal & counters[k]
                    equal &= ~counters[k]
            if not pairs & ~larger:
                return pairs
    return larger


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; every element's root is the smallest of its set."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root[:] = further


def link_buckets(values: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket, each row's root: the first row that it reaches over links in its bucket."""
    root = np.arange(len(values))
    at = np.arange(len(values))
    sizes = np.bincount(bucket)[bucket] if len(bucket) else bucket
    shift = 1
    while True:
        # Only buckets with more than `shift` rows have pairs left; the others leave the planes.
        stay = sizes[at] > shift
        if not stay.any():
            return root
        if stay.mean() < 0.8 or shift == 1:
            at = at[stay]
            bits = np.unpackbits(values[at].astype(">u8").view(np.uint8)).reshape(-1, BITS)
            planes = [_to_int(bits[:, k]) for k in range(BITS)]
        here = bucket[at]
        pairs = _to_int(here[:-shift] == here[shift:])
        near = pairs & ~_beyond(planes, shift, pairs, radius)
        if near:
            found = np.unpackbits(np.frombuffer(near.to_bytes((len(at) + 7) // 8, "little"), np.uint8),
                                  bitorder="little").nonzero()[0]
            _merge(root, at[found], at[found + shift])
        shift += 1


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        held = None  # the last bucket so far, which the next batch may go on with

        def linked(rows: pa.Table) -> pa.RecordBatch:
            keys = np.stack([rows.column(c).to_numpy() for c in ("mask", "key", "tile")])
            bucket = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
            root = link_buckets(rows.column("fingerprint").to_numpy().view(np.uint64), bucket, radius)
            moved = (root != np.arange(len(root))).nonzero()[0]
            ids = rows.column("id").combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))],
                                              ["src", "dst"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            schema = table.schema
            rows = table if held is None else pa.concat_tables([held, table])
            last = [rows.column(c)[-1] for c in ("mask", "key", "tile")] if rows.num_rows else None
            if last is None:
                continue
            keys = np.stack([rows.column(c).to_numpy() for c in ("mask", "key", "tile")])
            cut = int((keys == np.array([v.as_py() for v in last])[:, None]).all(axis=0).argmax())
            held = rows.slice(cut)
            if cut:
                yield linked(rows.slice(0, cut))
        if schema is not None and held is not None and held.num_rows:
            yield linked(held)
    return run


def near_links(values: DataFrame, id_type: str, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(src, dst)`` links that join all of ``values(id, fingerprint)`` within ``radius`` bits, without all pairs."""
    masks = F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(band_pairs(radius))])
    keyed = values.select("id", "fingerprint", F.explode(masks).alias("at")).select("id", "fingerprint", "at.*")
    crowded = cut_lineage(keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("rows"))
                          .filter(F.col("rows") > bucket_rows)
                          .select("mask", "key", F.ceil(F.col("rows") / bucket_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Every two parts of a crowded bucket meet in one tile.
    tile = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                                 lambda other: F.least(own, other) * parts + F.greatest(own, other))).alias("tile")
    return (keyed.join(crowded, ["mask", "key"], "left").select("mask", "key", tile, "fingerprint", "id")
            .repartition("mask", "key", "tile").sortWithinPartitions("mask", "key", "tile")
            .mapInArrow(_links(radius), f"src {id_type}, dst {id_type}").distinct())


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     radius: int = 4) -> DataFrame:
    """One row per document: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is a signed 64-bit number. Documents whose fingerprints differ in at most ``radius`` bits
    are linked, and ``component_id`` is the smallest id that a document reaches over links, itself included. A
    text with fewer words than ``shingle`` is one shingle; an empty or null text has fingerprint 0 and links
    like any other. Rows with a null id have no component and link nothing. Other columns are not read.
    """
    marks = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    id_type = marks.schema["id"].dataType.simpleString()
    distinct = cut_lineage(marks.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    labels = connected_components(near_links(distinct, id_type, radius))
    members = cut_lineage(distinct.join(labels, distinct["id"] == labels["original_row_index"], "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("label", "id").alias("component_id")))
    return (marks.join(members, marks["fingerprint"] == members["of"], "left")
            .select(F.col("id").alias(id_col), "fingerprint",
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest id.

    Rows that repeat an id count as one document and stay or go together; rows with a null id stay.
    """
    marks = mark_near_copies(docs, id_col, text_col, shingle, radius)
    gone = free_name(docs, "removed_id")
    removed = marks.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(gone))
    return docs.join(removed, docs[id_col] == removed[gone], "left_anti")
