"""Results of runs as readers see them: replaced by reruns, opened by exports and pages, and counted while written."""

import os

import pytest
from pyspark.sql import functions as F

from recordweave.plans import dedup_jobs, export_jobs
from recordweave.plans.inputs import ContactTables
from recordweave.session import output_root
from recordweave.sources.files import file_names, fingerprint, put_file
from recordweave.sources.snapshot import read_metadata

CONTACTS = "row_no long, first_name string, last_name string, phone string, email string, website string, company string"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up contacts: rows 1 and 3 share an e-mail, 2 and 4 a phone, and every phone but row 5's is valid."""
    rows = [(1, "Ana", "Holt", "4155550101", "ana@acme.example", None, None), (2, "Bo", "Lind", "4155550102", "bo@lind.example", None, None),
            (3, "Ana", "H", "4155550103", "ANA@acme.example", None, None), (4, "B", "Lind", "(415) 555-0102", None, None, None),
            (5, "Cy", "Moss", "12", "cy@moss.example", None, None)]
    spark.createDataFrame(rows, CONTACTS).write.parquet(str(tmp_path / "crm_master.parquet"))
    spark.createDataFrame([("415", "CA")], "code string, zone string").write.parquet(str(tmp_path / "area_code_list.parquet"))
    spark.createDataFrame([("free.example", "x")], "domain string, provider string").write.parquet(str(tmp_path / "free_mail_domains.parquet"))
    return str(tmp_path)


def test_a_rerun_replaces_the_result_and_leaves_open_tables_readable(spark, folder):
    t = ContactTables(spark, folder)
    first = dedup_jobs.dedup_master_internal(spark, folder)
    before = dedup_jobs.MASTER_RUN.published(t)
    assert dedup_jobs.MASTER_RUN.published(t) == before
    dedup_jobs.dedup_master_internal(spark, folder)
    after = dedup_jobs.MASTER_RUN.published(ContactTables(spark, folder))
    assert after["rows"] != before["rows"] and first.count() == 5


def test_a_result_without_a_notice_is_not_seen(spark, folder):
    t = ContactTables(spark, folder)
    dedup_jobs.MASTER_RUN.published(t)
    where = dedup_jobs.MASTER_RUN.folder(t)
    # What a run leaves that stopped while writing.
    spark.range(3).write.parquet(os.path.join(where, "results", "unfinished"))
    put_file(spark, os.path.join(where, "notices"), ".half.json", "{")
    assert read_metadata(spark, where)["counts"]["total_rows"] == 5


def test_exports_of_an_existing_run(spark, folder):
    t = ContactTables(spark, folder)
    dedup_jobs.MASTER_RUN.published(t)
    notices = os.path.join(dedup_jobs.MASTER_RUN.folder(t), "notices")
    published = file_names(spark, notices)

    def row_nos(df):
        return sorted(r.row_no for r in df.collect())

    assert row_nos(export_jobs.export_clean_keep_oldest(spark, folder)) == [1, 2, 5]
    assert row_nos(export_jobs.export_clean_keep_newest(spark, folder)) == [3, 4, 5]
    assert row_nos(export_jobs.export_clean_keep_all(spark, folder)) == [1, 2, 3, 4, 5]
    assert row_nos(export_jobs.export_duplicates_keep_oldest(spark, folder)) == [3, 4]
    assert row_nos(export_jobs.export_duplicates_keep_all(spark, folder)) == []
    invalid, clusters = export_jobs.export_invalid_rows(spark, folder), export_jobs.export_cluster_rows(spark, folder)
    assert row_nos(invalid) == [4, 5] and row_nos(clusters) == [1, 2, 3, 4]
    flags = ["is_valid_phone", "is_valid_email", "cluster_id", "is_duplicate", "is_altered_phone"]
    raw = ["row_no", "first_name", "last_name", "phone", "email", "website", "company", "source_file", "original_row_index"]
    assert invalid.columns == clusters.columns == raw + flags
    assert export_jobs.export_full_snapshot(spark, folder).count() == 5
    assert file_names(spark, notices) == published


def test_default_output_folder_outlives_the_session(spark):
    own = spark.conf.get("recordweave.output.dir")
    spark.conf.unset("recordweave.output.dir")
    try:
        # Spark adds a folder for each session to the configured checkpoint folder.
        session_folder = spark.sparkContext.getCheckpointDir()
        assert output_root(spark) == os.path.join(os.path.dirname(session_folder), "runs")
    finally:
        spark.conf.set("recordweave.output.dir", own)
