"""Exports of a run: cleaned rows, removed rows, invalid rows, clusters, the full snapshot, pages
and the review grid.

Each export opens the published result of its run (the run starts only if the tables as they are have none), applies the
selection rule and projection, and writes CSV with a header in row order. The returned DataFrame
holds the exported rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordweave.functions.headers import map_columns
from recordweave.operators import resolve
from recordweave.plans.dedup_jobs import CROSS_RUN, MASTER_RUN
from recordweave.plans.inputs import ContactTables
from recordweave.plans.saved_runs import published_page
from recordweave.session import join_path
from recordweave.sources.snapshot import in_row_order, write_csv

INDEX = "original_row_index"


def _export(t: ContactTables, job: str, rows: DataFrame, order_by: list[str] = ()) -> DataFrame:
    write_csv(rows, join_path(t.run_folder(job), "csv"), order_by)
    return rows


def _master_export(spark: SparkSession, folder: str, job: str, kind: str, selection: str,
                   exclude_text: str | None = None) -> DataFrame:
    t = ContactTables(spark, folder)
    export = resolve.clean_export if kind == "clean" else resolve.duplicates_export
    # The saved rows are in order, and the rules leave them so.
    return _export(t, job, export(in_row_order(spark, MASTER_RUN.published(t)["rows"]), "internal", selection, exclude_text))


def _cross_export(spark: SparkSession, folder: str, job: str, kind: str, selection: str) -> DataFrame:
    t = ContactTables(spark, folder)
    about = CROSS_RUN.published(t)
    export = resolve.clean_export if kind == "clean" else resolve.duplicates_export
    return _export(t, job, export(in_row_order(spark, about["rows"]), "cross", selection, None, about["file2_cols"]))


# Reviewer-ticked row indexes used by the custom exports when none are given: plain and padded
# indexes plus junk items ('abc', '7.5') that the parser skips.
CUSTOM_EXCLUDE = "0, 5,abc,7.5, 12"


def export_clean_keep_oldest(spark: SparkSession, folder: str) -> DataFrame:
    """Master list without duplicates, keeping each cluster's oldest row."""
    return _master_export(spark, folder, "export_clean_keep_oldest", "clean", "keep_oldest")


def export_clean_keep_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Master list without duplicates, keeping each cluster's newest row."""
    return _master_export(spark, folder, "export_clean_keep_newest", "clean", "keep_newest")


def export_clean_keep_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every master row without the helper columns."""
    return _master_export(spark, folder, "export_clean_keep_all", "clean", "keep_all")


def export_clean_custom(spark: SparkSession, folder: str, exclude_text: str | None = CUSTOM_EXCLUDE) -> DataFrame:
    """Master list minus the rows a reviewer ticked by index."""
    return _master_export(spark, folder, "export_clean_custom", "clean", "custom", exclude_text)


def export_duplicates_keep_oldest(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows removed by keep-oldest."""
    return _master_export(spark, folder, "export_duplicates_keep_oldest", "duplicates", "keep_oldest")


def export_duplicates_keep_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows removed when each cluster's newest row is kept."""
    return _master_export(spark, folder, "export_duplicates_keep_newest", "duplicates", "keep_newest")


def export_duplicates_keep_all(spark: SparkSession, folder: str) -> DataFrame:
    """Removed rows under keep-all: none, with the export's columns."""
    return _master_export(spark, folder, "export_duplicates_keep_all", "duplicates", "keep_all")


def export_duplicates_custom(spark: SparkSession, folder: str,
                             exclude_text: str | None = CUSTOM_EXCLUDE) -> DataFrame:
    """Master rows a reviewer ticked for removal."""
    return _master_export(spark, folder, "export_duplicates_custom", "duplicates", "custom", exclude_text)


def export_clean_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Leads not already in the master list, in the leads' own columns."""
    return _cross_export(spark, folder, "export_clean_cross", "clean", "keep_oldest")


def export_clean_cross_keep_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Leads under keep-newest in cross mode: each cross cluster lets its newest lead through."""
    return _cross_export(spark, folder, "export_clean_cross_keep_newest", "clean", "keep_newest")


def export_duplicates_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Leads already in the master list, with their cluster."""
    return _cross_export(spark, folder, "export_duplicates_cross", "duplicates", "keep_oldest")


def export_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows whose phone or e-mail fails validation, with their flags."""
    t = ContactTables(spark, folder)
    return _export(t, "export_invalid_rows", resolve.invalid_export(MASTER_RUN.result(t)), ["row_no"])


def export_cluster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clustered master rows grouped by cluster for review."""
    t = ContactTables(spark, folder)
    return _export(t, "export_cluster_rows", resolve.cluster_export(MASTER_RUN.result(t)), ["cluster_id", INDEX])


def export_full_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The whole processed master, raw and cleansed side by side, read back from the saved snapshot."""
    t = ContactTables(spark, folder)
    return _export(t, "export_full_snapshot", MASTER_RUN.result(t), [INDEX])


def records_page(spark: SparkSession, folder: str, page_no: int = 0, limit: int = 100) -> DataFrame:
    """One page of processed rows in row order, with the total count and the page count."""
    return published_page(spark, MASTER_RUN.published(ContactTables(spark, folder)), page_no, limit)


def review_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The side-by-side review view of the default run."""
    t = ContactTables(spark, folder)
    snapshot = MASTER_RUN.result(t)
    return resolve.review_grid(snapshot, map_columns(t.master.columns))
