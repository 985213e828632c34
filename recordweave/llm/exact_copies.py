"""Exact copies, with frequent texts settled before the shuffle.

A text that fills a large part of a corpus (an error page, an empty body) would send all its rows to one
task if copies were simply grouped. So a Misra-Gries sketch first finds the digests that may be frequent,
one pass counts exactly those and picks their survivor, and the winners (at most ``counters`` rows) are
broadcast: their copies are marked where they lie. Only the other digests are shuffled, and none of them
can hold more than ``2 / counters`` of all rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from recordweave.llm.columns import utf8
from recordweave.session import cut_lineage

COUNTERS = 10_000


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text after lower-casing A-Z."""
    return pa.array([hashlib.sha256(text.lower()).digest() for text in utf8(texts)], pa.binary())


def frequent(values: Iterator[list], counters: int) -> Counter:
    """Misra-Gries summary: every value with more than ``1 / (counters + 1)`` of the total is in it."""
    summary: Counter = Counter()
    for batch in values:
        summary.update(batch)
        if len(summary) > counters:
            spare = sorted(summary.values(), reverse=True)[counters]
            summary = Counter({v: n - spare for v, n in summary.items() if n > spare})
    return summary


def _sketch(counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = frequent((b.column(0).to_pylist() for b in batches), counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["digest", "n"])
    return run


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. Of equal
    texts the row with the largest id stays. A null id is smaller than any other, and of rows that repeat
    both id and text exactly one stays. An empty table gives an empty result; other columns are not read.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
                       .withColumn("row", F.monotonically_increasing_id()))
    survivor = F.max(F.struct("id", "row")).alias("keep")
    candidates = (rows.select("digest").mapInArrow(_sketch(counters), "digest binary, n long")
                  .groupBy("digest").agg(F.sum("n").alias("n"))
                  .orderBy(F.desc("n"), "digest").limit(counters).select("digest"))
    # Both broadcasts hold at most `counters` digests.
    winners = cut_lineage(rows.join(F.broadcast(candidates), "digest")
                          .groupBy("digest").agg(survivor, F.count(F.lit(1)).alias("group_size"))
                          .filter("group_size > 1"))
    marked = rows.join(F.broadcast(winners), "digest", "left")
    same_text = Window.partitionBy("digest")
    rest = marked.filter("group_size is null").select(
        "digest", "id", "row", F.max(F.struct("id", "row")).over(same_text).alias("keep"),
        F.count(F.lit(1)).over(same_text).alias("group_size"))
    return marked.filter("group_size is not null").select(rest.columns).unionByName(rest).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
