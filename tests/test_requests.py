"""Request runs, incremental re-clustering and generated sample lists, checked by brute force."""

import os

from pyspark.sql import functions as F

from recordweave.operators import selection
from recordweave.plans import dedup, sample_jobs
from recordweave.plans.inputs import ContactTables


def test_planted_pairs_are_found_and_invalid_share(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lists = sample_jobs.planted_duplicate_lists(spark, folder, planted=4)
    one = lists.filter("list_no = 1").drop("list_no", "planted_pair")
    two = lists.filter("list_no = 2").drop("list_no", "planted_pair")
    codes = ContactTables(spark, folder).area_codes
    out = dedup.deduplicate([dedup.ContactSource(one, "row_no"), dedup.ContactSource(two, "row_no")],
                            "cross", ["email", "phone"], codes)
    clusters = {}
    for r in out.filter("cluster_id IS NOT NULL").collect():
        clusters.setdefault(r.cluster_id, set()).add((r.source_file, r.row_no))
    for k in range(4):
        assert any({("File 1", k), ("File 2", k)} <= members for members in clusters.values())
    share = out.agg(F.avg((~F.col("is_valid_phone")).cast("double"))).first()[0]
    assert 0.05 < share < 0.15


def test_a_list_of_many_rows(spark):
    rows = spark.range(300_000).withColumnRenamed("id", "original_row_index")
    picked = set(range(0, 300_000, 3)) | {32_767, 32_768, 299_999}
    text = ",".join(map(str, picked)) + ",abc, 7.5,-3,999999999,5 5"
    marked = selection.with_picked(rows, selection.bitmaps(selection.rows_in_text(spark, text)), "picked")
    assert {r[0] for r in marked.filter("picked").collect()} == picked and marked.count() == 300_000
