"""Shards that all have the corpus's mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked, and a row's rank divided by the size of its
source says how far into the source it stands. Sorting all rows by that fraction interleaves the sources in
proportion, so any cut of the sorted rows holds every source in its share, and equal cuts are the shards.

Both rankings number rows over a range-partitioned sort (see ``recordweave.operators.indexing``), so a source
with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.operators.indexing import dense_index, dense_index_with_total


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 1,
                  carry: Sequence[str] = ()) -> DataFrame:
    """``id_col`` and the columns in ``carry``, with ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards differ by at most one row, and each holds every source in proportion, to within a row or two. The same
    rows and seed give the same shards. Null is a source of its own; rows that repeat an id are placed each for
    itself, in any order among themselves. With fewer rows than shards some shards stay empty.
    """
    kept = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"), *kept)
    by_source = dense_index(rows, ["source", "shuffled", "id"], "place")
    # One row per source: its rows, and how many stand before it in the order of sources.
    sizes = (by_source.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
             .withColumnRenamed("source", "of"))
    placed = by_source.join(sizes, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "fraction", (F.col("place") - F.col("first") + 0.5) / F.col("rows"))
    mixed, total = dense_index_with_total(
        placed.select("id", "fraction", "place", *[f"carried_{i}" for i in range(len(carry))]), ["fraction", "place"], "at")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"(at * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return (mixed.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
            .select(F.col("id").alias(id_col), *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)],
                    F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows from ``assign_shards`` as one folder per shard; its files follow one another in slot order."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
