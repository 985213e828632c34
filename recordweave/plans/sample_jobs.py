"""Generated sample lists for trying runs end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.plans.inputs import ContactTables
from recordweave.session import join_path
from recordweave.sources.generator import planted_lists
from recordweave.sources.snapshot import write_csv


def planted_duplicate_lists(spark: SparkSession, folder: str, planted: int = 4, seed: int = 7) -> DataFrame:
    """Two synthetic lists sized like the master and the leads, with planted cross-list pairs.

    Both lists are written as CSV files (list 1 as the master, list 2 as the target) and returned
    stacked, with ``planted_pair`` naming the pair a planted row belongs to.
    """
    t = ContactTables(spark, folder)
    n1, n2 = t.master.count(), t.leads.count()
    lists = planted_lists(t.master, n1, n2, t.area_codes, planted, seed)
    base = t.run_folder("planted_duplicate_lists")
    written = join_path(base, "lists")
    lists.write.mode("overwrite").parquet(written)
    stacked = spark.read.parquet(written)
    contact = ["first_name", "last_name", "phone", "email", "website", "company"]
    for list_no, name in ((1, "master_list"), (2, "target_list")):
        write_csv(stacked.filter(F.col("list_no") == list_no).select("row_no", *contact),
                  join_path(base, name), ["row_no"])
    return stacked
