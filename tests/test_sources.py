"""Reading contact lists from CSV files with their own headers (rows made up for the test)."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from recordweave.operators import resolve
from recordweave.plans.dedup import ContactSource, deduplicate
from recordweave.sources.snapshot import in_row_order, write_csv
from recordweave.sources.tables import read_contacts_csv, row_estimate, with_file_order


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_csv_master_and_leads_by_file_order(spark):
    folder = tempfile.mkdtemp(prefix="recordweave-csv-")
    master = write(folder, "master.csv", [
        "First Name,Last Name,Phone Number,Email Address,Company Name",
        "Ana,Holt,+1 (415) 555-0101,ana@acme.example,Acme Inc",
        "Bo,Lind,0042,\"bo@lind.example\",\"Lind, Co.\"",
        "Cy,Moss,212-555-0199,cy@moss.example,Moss LLC",
    ])
    leads = write(folder, "leads.txt", [
        "fname,lname,mobile,mail,org",
        "ana,holt,4155550101,ANA+web@Acme.example,Acme",
        "Di,Park,650 555 0100,di@park.example,Park",
    ])
    m = with_file_order(read_contacts_csv(spark, master))
    le = with_file_order(read_contacts_csv(spark, leads))
    assert m.schema["Phone Number"].dataType.simpleString() == "string"
    out = deduplicate([ContactSource(m, "file_order"), ContactSource(le, "file_order")], mode="cross",
                      area_codes=["415", "212", "650"])
    got = sorted((r.original_row_index, r.source_file, r.clean_phone, r.cluster_id, r.is_duplicate)
                 for r in out.collect())
    assert got == [
        (0, "File 1", "4155550101", "CLUST_00001", False),
        (1, "File 1", "0042", None, False),
        (2, "File 1", "2125550199", None, False),
        (3, "File 2", "4155550101", "CLUST_00001", True),
        (4, "File 2", "6505550100", None, False),
    ]
    assert row_estimate(m).first()["approx_rows"] == 3


def test_csv_export_keeps_raw_values(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="recordweave-csv-"), "out")
    rows = [(1, "  Ana\t"), (2, 'say "hi", Bo'), (3, "two\nlines "), (4, None)]
    write_csv(spark.createDataFrame(rows, "row_no long, first_name string"), folder, ["row_no"])
    back = (spark.read.options(header=True, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False,
                               ignoreTrailingWhiteSpace=False).csv(folder))
    assert sorted((int(r.row_no), r.first_name) for r in back.collect()) == rows


def test_file_order_keeps_every_row_when_splits_change(spark):
    folder = tempfile.mkdtemp(prefix="recordweave-csv-")
    path = write(folder, "many.csv", ["email,phone", *[f"u{i}@x.example,{i}" for i in range(3000)]])
    keyed = with_file_order(read_contacts_csv(spark, path))
    first = keyed.select("file_order", "email").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert keyed.join(spark.createDataFrame(first, keyed.select("file_order", "email").schema), ["file_order", "email"]).count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lists_of_a_saved_result_keep_row_order_without_a_sort(spark, tmp_path):
    saved, lists = str(tmp_path / "rows"), tmp_path / "csv"
    # Later rows are longer, and Spark reads large files first.
    index = F.col("original_row_index")
    rows = spark.range(3000).select(
        F.col("id").alias("original_row_index"), F.when(F.col("id") % 10 == 0, F.floor(F.col("id") / 100).cast("string")).alias("cluster_id"),
        F.when(F.col("id") > 1000, F.sha2(F.col("id").cast("string"), 512)).alias("notes"))
    rows.repartitionByRange(4, index).sortWithinPartitions(index).write.parquet(saved)
    write_csv(resolve.kept_rows(in_row_order(spark, saved), "keep_newest").select(index), str(lists))
    written = [int(line) for part in sorted(lists.glob("part-*")) for line in gzip.open(part, "rt").read().split()[1:]]
    assert written == [i for i in range(3000) if i % 10 or i % 100 == 90]
