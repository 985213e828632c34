"""Jobs over the sample tables compared with their reference SQL run in DuckDB."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from recordweave.plans import dedup_jobs, export_jobs
from recordweave.plans.sql import REFERENCE_SQL

TABLES = ["crm_master", "lead_submissions", "dedup_requests", "area_code_list", "free_mail_domains", "pages"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_sort_key)


def test_exports_partition_the_master(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kept = {r.row_no for r in export_jobs.export_clean_custom(spark, folder).collect()}
    removed = {r.row_no for r in export_jobs.export_duplicates_custom(spark, folder).collect()}
    total = spark.read.parquet(os.path.join(folder, "crm_master.parquet")).count()
    assert not kept & removed and len(kept | removed) == total


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r.field: r.approx_distinct for r in dedup_jobs.approx_distinct_tokens(spark, folder).collect()}
    tokens = dedup_jobs.match_tokens(spark, folder)
    exact = {r.field: r.n for r in tokens.groupBy("field").agg(F.count_distinct("token").alias("n")).collect()}
    for field, n in exact.items():
        assert abs(approx[field] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["dedup_match_phone", "dedup_match_company", "dedup_cross_master_leads"])
def test_skewed_tables_match_reference_sql(spark, data_dir, name):
    """One account's shared number, mailbox and company hold a tenth of the rows."""
    folder = os.path.join(data_dir, "sf0.01")
    job = getattr(dedup_jobs, name)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=_sort_key)
    _, expected = duck(folder, REFERENCE_SQL[name])
    assert got == expected
