"""Dense, gap-free numbering of rows in a sort order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. Instead the
keys are range-partitioned and sorted, the sorted result is written so its partitions are fixed, and
each row's number is its position inside its partition plus the number of rows in all earlier
partitions. Only the per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.session import cut_lineage

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def dense_index_with_total(keys: DataFrame, order: Sequence[Column | str], out_col: str, start: int = 0,
                           transform: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``keys`` from ``start`` in ``order`` (a total order on them).

    Returns ``keys``' columns (or those of ``transform(keys)``) plus ``out_col``, and the number of
    rows. ``transform`` is a row-wise projection applied after the sort, so it runs spread over the
    range partitions instead of in however few tasks read the input. Meant for narrow tables; join
    the result back to wide rows on the keys.
    """
    # The partition count is stated, so that adaptive execution keeps the sort (and the transform
    # after it) spread out instead of merging small shuffle partitions.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    if transform is not None:
        ordered = transform(ordered)
    out_cols = ordered.columns
    # Partition id and position are taken inside the sorting job and written with the rows, so
    # the numbering does not depend on how the written table is split when it is read back.
    positioned = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(_PARTITION_SHIFT)))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    # One row per partition of the sort, so its size is bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), "_pid").select(
        *out_cols, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(out_col))
    return numbered, positioned.count()


def dense_index(keys: DataFrame, order: Sequence[Column | str], out_col: str, start: int = 0) -> DataFrame:
    """``dense_index_with_total`` without the row count."""
    return dense_index_with_total(keys, order, out_col, start)[0]
