"""Survivorship rules and export projections over a run's result.

A result has one row per input row with ``original_row_index`` (unique), ``source_file``,
``cluster_id`` (null when unclustered) and ``is_duplicate``. Rules pick the rows to keep or the rows
removed; the "newest" rule finds each cluster's largest index with an aggregate and hands these rows out as bitmaps, so a huge
cluster never lands in one task. No rule shuffles the result's rows or changes their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.operators.cleansing import DERIVED_COLUMNS, HELPER_COLUMNS
from recordweave.operators.selection import bitmaps, rows_in_text, with_picked

INDEX = "original_row_index"

# Columns an audit export (invalid rows, cluster rows) leaves out.
AUDIT_DROPPED = ("clean_phone", "clean_email", "clean_website", "clean_company", "clean_name",
                 "email_domain", "domain_token", "is_valid_phone_length", "is_valid_area_code")
# Columns the duplicates export leaves out in internal mode.
DUPLICATES_DROPPED = (*DERIVED_COLUMNS, "is_altered_phone")


def newest_rows(df: DataFrame) -> DataFrame:
    """The row index of the largest-index row of each cluster."""
    return df.filter("cluster_id is not null").groupBy("cluster_id").agg(F.max(INDEX).alias(INDEX)).select(INDEX)


def _with_newest(df: DataFrame) -> DataFrame:
    return with_picked(df, bitmaps(newest_rows(df)), "_newest")


def _picked(df: DataFrame, exclude_text: str) -> DataFrame:
    return with_picked(df, bitmaps(rows_in_text(df.sparkSession, exclude_text)), "_picked")


def kept_rows(df: DataFrame, selection: str, exclude_text: str | None = None) -> DataFrame:
    """Rows that survive ``selection``; unknown rules and a custom rule without a list keep the oldest."""
    if selection == "keep_all":
        return df
    if selection == "custom" and exclude_text:
        return _picked(df, exclude_text).filter("not _picked").drop("_picked")
    if selection == "keep_newest":
        return _with_newest(df).filter("cluster_id is null or _newest").drop("_newest")
    return df.filter(~F.col("is_duplicate"))


def removed_rows(df: DataFrame, selection: str, exclude_text: str | None = None) -> DataFrame:
    """Rows that ``selection`` removes (the complement of ``kept_rows`` within the result)."""
    if selection == "keep_all":
        return df.filter(F.lit(False))
    if selection == "custom" and exclude_text:
        return _picked(df, exclude_text).filter("_picked").drop("_picked")
    if selection == "keep_newest":
        return _with_newest(df).filter("cluster_id is not null and not _newest").drop("_newest")
    return df.filter(F.col("is_duplicate"))


def clean_columns(df: DataFrame, mode: str, file2_cols: Sequence[str] = ()) -> list[str]:
    """What a clean list holds: no helper columns, and in cross mode the second source's own columns."""
    if mode == "cross":
        return [c for c in file2_cols if c in df.columns]
    return [c for c in df.columns if c not in HELPER_COLUMNS]


def duplicates_columns(df: DataFrame, mode: str, file2_cols: Sequence[str] = ()) -> list[str]:
    """What a list of removed rows holds: raw values, the cluster and the row's place."""
    if mode == "cross":
        return [*clean_columns(df, mode, file2_cols), "cluster_id", INDEX, "source_file"]
    return [c for c in df.columns if c not in DUPLICATES_DROPPED]


def in_scope(df: DataFrame, mode: str) -> DataFrame:
    """The rows that a run decides on: in cross mode those of the second source."""
    return df.filter(F.col("source_file") == "File 2") if mode == "cross" else df


def clean_export(df: DataFrame, mode: str, selection: str, exclude_text: str | None = None,
                 file2_cols: Sequence[str] = ()) -> DataFrame:
    """Rows to deliver: internal mode drops the helper columns; cross mode keeps second-source rows
    in the second source's own columns."""
    return in_scope(kept_rows(df, selection, exclude_text), mode).select(*clean_columns(df, mode, file2_cols))


def duplicates_export(df: DataFrame, mode: str, selection: str, exclude_text: str | None = None,
                      file2_cols: Sequence[str] = ()) -> DataFrame:
    """Removed rows for review: cross mode gives second-source rows with their cluster."""
    return in_scope(removed_rows(df, selection, exclude_text), mode).select(*duplicates_columns(df, mode, file2_cols))


def invalid_export(df: DataFrame) -> DataFrame:
    """Rows whose phone or e-mail fails validation (a missing value fails), once each."""
    return df.filter(~F.col("is_valid_phone") | ~F.col("is_valid_email")).drop(*AUDIT_DROPPED)


def cluster_export(df: DataFrame) -> DataFrame:
    """Clustered rows, for ordering by ``cluster_id`` then row index."""
    return df.filter(F.col("cluster_id").isNotNull()).drop(*AUDIT_DROPPED)


def row_state(df: DataFrame) -> F.Column:
    """'Duplicate', 'Keep Master' for the surviving clustered row, or 'Unique'."""
    return (F.when(F.col("is_duplicate"), "Duplicate")
            .when(F.col("cluster_id").isNotNull(), "Keep Master").otherwise("Unique"))


def value_status(phone: F.Column, email: F.Column) -> tuple[F.Column, F.Column]:
    """Status labels of a row's raw phone and e-mail: 'Invalid', 'Cleansed' (phones only) or null."""
    present_phone = phone.isNotNull() & (phone != "")
    present_email = email.isNotNull() & (email != "")
    return (F.when(~F.col("is_valid_phone") & present_phone, "Invalid")
            .when(F.col("is_altered_phone") & F.col("is_valid_phone"), "Cleansed"),
            F.when(~F.col("is_valid_email") & present_email, "Invalid"))


def review_grid(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Side-by-side review rows: state, raw and cleansed values, and cell status labels."""
    def raw(field: str) -> F.Column:
        name = mapping.get(field)
        return F.col(name).cast("string") if name else F.lit(None).cast("string")

    phone, email = raw("phone"), raw("email")
    phone_status, email_status = value_status(phone, email)
    return df.select(
        INDEX, "source_file", "cluster_id", row_state(df).alias("state"),
        phone.alias("phone"), "clean_phone", phone_status.alias("phone_status"),
        email.alias("email"), "clean_email", email_status.alias("email_status"),
        raw("website").alias("website"), "clean_website",
        raw("company").alias("company"), "clean_company")
