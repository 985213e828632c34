"""Review jobs checked row by row against the runs that they describe."""

import os
from collections import Counter, defaultdict

import pytest

from recordweave.plans import dedup_jobs, review_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Rows of the default run in order, and its clusters."""
    rows = [r.asDict() for r in dedup_jobs.dedup_master_internal(spark, folder).orderBy("original_row_index").collect()]
    clusters = defaultdict(list)
    for row in rows:
        if row["cluster_id"]:
            clusters[row["cluster_id"]].append(row)
    return rows, clusters


def test_golden_records(spark, folder, run):
    rows, clusters = run
    usable = {"phone": lambda r: r["is_valid_phone"], "email": lambda r: r["is_valid_email"],
              "website": lambda r: r["clean_website"] != "", "company": lambda r: r["clean_company"] != ""}
    expected = {}
    for row in rows:
        if row["is_duplicate"]:
            continue
        members, filled, values = clusters.get(row["cluster_id"], [row]), [], []
        for column, ok in usable.items():
            source = next((m for m in [row, *members] if ok(m)), row)
            values.append(source[column])
            if source is not row:
                filled.append(column)
        expected[row["row_no"]] = (*values, len(members), filled)
    found = {r["row_no"]: (r["phone"], r["email"], r["website"], r["company"], r["merged_rows"], r["filled"])
             for r in review_jobs.master_golden_records(spark, folder).collect()}
    assert found == expected
    assert any(value[-1] for value in found.values())


def test_false_merges(spark, folder, run):
    expected = {}
    for cluster, members in run[1].items():
        names = {m["clean_name"] for m in members} - {""}
        if len(names) < 2:
            continue
        shared = Counter([("email", m["clean_email"]) for m in members if m["is_valid_email"]]
                         + [("phone", m["clean_phone"]) for m in members if m["is_valid_phone"]])
        (field, token), n = min(shared.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1].encode()))
        at_risk = sum(m["clean_name"] not in ("", members[0]["clean_name"]) for m in members[1:])
        expected[cluster] = (len(members), len(names), at_risk, field, token, n)
    found = {r[0]: tuple(r[1:]) for r in review_jobs.false_merge_audit(spark, folder).collect()}
    assert found == expected and found


def test_match_field_impact(spark, folder, run):
    found = {r["field"]: r for r in review_jobs.match_field_impact(spark, folder).collect()}
    assert set(found) == set(dedup_jobs.ALL_FIELDS)
    assert found["email"]["added_duplicates"] == found["phone"]["added_duplicates"] == 0
    assert found["email"]["largest_cluster"] == max(map(len, run[1].values()))
    company = dedup_jobs.dedup_match_company(spark, folder)
    assert found["company"]["alone_duplicates"] == company.filter("is_duplicate").count()
    assert found["company"]["alone_clusters"] == company.filter("cluster_id is not null and not is_duplicate").count()


def test_cross_reviews(spark, folder):
    grid = review_jobs.review_grid_cross(spark, folder).collect()
    assert {r["source_file"] for r in grid if r["state"] == "Duplicate"} == {"File 2"}
    assert {r["source_file"] for r in grid if r["state"] == "Keep Master"} == {"File 1"}
    assert all(r["mobile_phone"] is None if r["source_file"] == "File 1" else r["phone"] is None for r in grid)
    domains = defaultdict(set)
    for r in review_jobs.dedup_cross_website_domain(spark, folder).filter("cluster_id is not null").collect():
        domains[r["cluster_id"]].add(r["domain_token"])
    assert domains and all(len(d) == 1 for d in domains.values())


def test_earlier_results_stay_readable(spark, folder):
    first = dedup_jobs.dedup_master_internal(spark, folder)
    dedup_jobs.dedup_master_internal(spark, folder)
    assert first.count() == spark.read.parquet(os.path.join(folder, "crm_master.parquet")).count()


def test_field_impact_solves_the_default_run_once(spark, tmp_path, monkeypatch):
    # Contacts are made up for the test.
    tables = {
        "crm_master": ([(0, "Ann", "Lee", "4155550101", "a@x.com", None, "Acme"), (1, "Ann", "Lee", "(415) 555-0101", "b@y.org", None, None),
                        (2, "Bob", "Ray", None, "b@y.org", None, "Acme"), (3, "Cid", "Fox", None, "c@z.net", None, "Acme Inc"),
                        (4, "Dee", "Fox", None, "d@free.com", None, None)],
                       "row_no long, first_name string, last_name string, phone string, email string, website string, company string"),
        "area_code_list": ([("415", "west")], "code string, zone string"),
        "free_mail_domains": ([("free.com", "free")], "domain string, provider string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    solved, solve = [], review_jobs.connected_components
    monkeypatch.setattr(review_jobs, "connected_components", lambda *a, **k: solved.append(a) or solve(*a, **k))
    found = {r[0]: tuple(r)[1:] for r in review_jobs.match_field_impact(spark, str(tmp_path)).collect()}
    assert found == {"email": (1, 1, 0, 3), "phone": (1, 1, 0, 3), "website": (0, 0, 0, 3), "company": (1, 2, 1, 4),
                     "name": (1, 1, 0, 3), "domain": (1, 1, 0, 3)}
    assert len(solved) == 5
