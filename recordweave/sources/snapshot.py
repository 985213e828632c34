"""Published results of runs, and exports.

A run's result is written to a folder of its own and then published by one small file, its notice, which names that
folder. Readers follow the newest notice, so they see a result whole or not at all, and running again with the same run
folder replaces what they see. Tables that were read earlier stay readable, because nothing is overwritten.

The notice also holds the run's mode and headers, counts that were taken while the rows were written, and the first and last row
index of every file. Rows are in index order over the files, so a page of rows opens only the files that hold it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordweave.operators.metrics import run_counts
from recordweave.session import join_path
from recordweave.sources.files import file_names, put_file, read_file

INDEX = "original_row_index"
ROWS_PER_FILE = 100_000

# Raw values are written as they are, outer white space included; timestamps as text in a fixed format.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_snapshot(df: DataFrame, folder: str, mode: str, file1_cols: Sequence[str],
                   file2_cols: Sequence[str] = ()) -> DataFrame:
    """Write the result ``df`` of a run and publish it as the newest of ``folder``; returns the written rows.

    ``df`` is in row order already, about ``ROWS_PER_FILE`` rows to a partition, and each partition becomes a file.
    """
    spark, rows = df.sparkSession, join_path(folder, "results", uuid.uuid4().hex)
    counts = Observation()
    df.observe(counts, *[c.alias(name) for name, c in run_counts().items()]).write.option("compression", "zstd").parquet(rows)
    # One line per file of the result.
    files = (spark.read.parquet(rows).groupBy(F.col("_metadata.file_name").alias("name"))
             .agg(F.min(INDEX).alias("first"), F.max(INDEX).alias("last")).orderBy("first").collect())
    notice = {"rows": rows, "mode": mode, "file1_cols": list(file1_cols), "file2_cols": list(file2_cols),
              "counts": {name: counts.get.get(name) or 0 for name in run_counts()}, "files": [list(f) for f in files]}
    put_notice(spark, folder, notice)
    return spark.read.parquet(rows)


def put_notice(spark: SparkSession, folder: str, notice: dict) -> None:
    """Make ``notice`` the newest of ``folder``."""
    number = len(file_names(spark, join_path(folder, "notices")))
    put_file(spark, join_path(folder, "notices"), f"{number:010d}-{uuid.uuid4().hex}.json", json.dumps(notice))


def read_metadata(spark: SparkSession, folder: str) -> dict:
    """The newest notice of a run folder: ``rows, mode, file1_cols, file2_cols, counts, files``; empty when nothing is published."""
    names = file_names(spark, join_path(folder, "notices"))
    return json.loads(read_file(spark, join_path(folder, "notices", names[-1]))) if names else {}


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest published result of a run folder."""
    about = read_metadata(spark, folder)
    if not about:
        raise FileNotFoundError(f"no finished run in {folder}")
    return spark.read.parquet(about["rows"])


def read_row_range(spark: SparkSession, about: dict, first: int, last: int) -> DataFrame:
    """Rows ``first`` to ``last`` of a published result in order, from the files that hold them; ``about`` is its notice."""
    held = [join_path(about["rows"], name) for name, low, high in about["files"] if low <= last and high >= first]
    rows = spark.read.parquet(*held) if held else spark.read.parquet(about["rows"]).limit(0)
    return rows.filter(F.col(INDEX).between(first, last)).orderBy(INDEX)


def in_row_order(spark: SparkSession, rows: str) -> DataFrame:
    """The table in folder ``rows``, whose files follow each other in row order, with its partitions in that order too.

    Spark deals the files of one read to tasks by size; here each file is a read of its own, so lists can be written in order
    without sorting again.
    """
    schema = spark.read.parquet(rows).schema
    parts = [spark.read.schema(schema).parquet(join_path(rows, name)) for name in file_names(spark, rows)]
    # In pairs, so that the plan of many files isn't deep.
    while len(parts) > 1:
        parts = [parts[i].unionAll(parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with a header to a new folder, sorted by ``order_by`` across the part files.

    A range-partitioned sort keeps the write parallel; part files are in order by name. They are compressed (``.csv.gz``),
    since contact lists as plain text take several times the room of the table that they come from.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.option("header", True).option("compression", "gzip").options(**CSV_FORMAT).csv(path)
