"""Changes to a table, kept apart from the table until someone merges them.

A set of changes holds whole rows by key and has a name. Saving a set again under its name replaces it, so a job that is run
again adds nothing twice. Readers lay the sets over the table; the table itself is never written, and what a change costs depends on
the change alone. Sets are published like the results of runs: by one small file that lists them. One job at a time may save changes to a folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordweave.session import join_path
from recordweave.sources.snapshot import put_notice, read_metadata


def save_changes(rows: DataFrame, folder: str, name: str, key: str, replaces_all: bool = False) -> None:
    """Write ``rows`` as the newest set of changes; ``replaces_all`` retires the sets before it."""
    spark, path, span = rows.sparkSession, join_path(folder, "sets", uuid.uuid4().hex), Observation()
    rows.observe(span, F.min(key).alias("first"), F.max(key).alias("last")).write.parquet(path)
    others = {} if replaces_all else {n: s for n, s in read_metadata(spark, folder).items() if n != name}
    put_notice(spark, folder, others | {name: {"rows": path, "first": span.get.get("first"), "last": span.get.get("last")}})


def changed_rows(spark: SparkSession, folder: str, key: str) -> DataFrame | None:
    """The newest version of every changed row, or None when nothing has changed."""
    sets = [s for s in read_metadata(spark, folder).values() if s["first"] is not None]
    if len(sets) < 2:
        return spark.read.parquet(sets[0]["rows"]) if sets else None
    versions = reduce(DataFrame.unionByName, [spark.read.parquet(s["rows"]).withColumn("_set", F.lit(i)) for i, s in enumerate(sets)])
    row = F.struct(*[c for c in versions.columns if c != "_set"])
    return versions.groupBy(F.col(key).alias("_key")).agg(F.max_by(row, "_set").alias("row")).select("row.*")


def merge_changes(spark: SparkSession, folder: str, key: str) -> None:
    """Write all sets as one, which keeps reading fast after many small changes."""
    changes = changed_rows(spark, folder, key)
    if changes is not None:
        save_changes(changes, folder, "merged", key, replaces_all=True)


def with_changes(table: DataFrame, folder: str, key: str) -> DataFrame:
    """``table`` with changed rows in place of its own and new rows added.

    Only rows between the smallest and the largest changed key are compared with the changes. For rows that were
    appended these are none, and the scan skips the files.
    """
    spark = table.sparkSession
    changes = changed_rows(spark, folder, key)
    if changes is None:
        return table
    sets = [s for s in read_metadata(spark, folder).values() if s["first"] is not None]
    near = F.col(key).between(min(s["first"] for s in sets), max(s["last"] for s in sets))
    kept = table.filter(near).join(changes.select(key), key, "left_anti").select(table.columns)
    return table.filter(~near).unionByName(kept).unionByName(changes)
