"""Run summaries: counts, invariants and breakdowns, each a single aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def run_counts() -> dict[str, F.Column]:
    """What is counted of a run's result; none of it needs more than one look at each row.

    Clusters are numbered without gaps, so the highest number is how many there are.
    """
    bad_phone, bad_email = ~F.col("is_valid_phone"), ~F.col("is_valid_email")
    return {"total_rows": F.count(F.lit(1)), "invalid_phone_count": _count_if(bad_phone), "invalid_email_count": _count_if(bad_email),
            "duplicate_count": _count_if(F.col("is_duplicate")),
            "unique_clusters": F.coalesce(F.max(F.regexp_extract("cluster_id", r"(\d+)", 1).cast("long")), F.lit(0).cast("long")),
            "invalid_rows": _count_if(bad_phone | bad_email)}


def run_metrics(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Rows, invalid phones and e-mails, duplicates, clusters, and both invalid totals, from the counts of a published run.

    ``invalid_total`` counts a row failing both checks twice; ``invalid_rows`` counts it once.
    """
    row = counts | {"invalid_total": counts["invalid_phone_count"] + counts["invalid_email_count"]}
    columns = ("total_rows", "invalid_phone_count", "invalid_email_count", "duplicate_count", "unique_clusters", "invalid_total", "invalid_rows")
    return spark.createDataFrame([tuple(row[c] for c in columns)], ", ".join(f"{c} long" for c in columns))


def cluster_summary(df: DataFrame) -> DataFrame:
    """Per cluster: rows, surviving rows (not duplicate) and duplicate rows."""
    return (df.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("size"),
                 _count_if(~F.col("is_duplicate")).alias("masters"),
                 _count_if(F.col("is_duplicate")).alias("duplicates")))


def qa_checks(result: DataFrame, counts: dict[str, int], input_rows: int) -> DataFrame:
    """The four invariants of a published run as one row of booleans; ``result`` is read for its clusters only."""
    return cluster_summary(result).agg(
        F.lit(counts["total_rows"] == input_rows).alias("rows_match_input"),
        F.lit(counts["duplicate_count"] >= counts["unique_clusters"]).alias("duplicates_at_least_clusters"),
        F.coalesce(F.bool_and(F.col("masters") == 1), F.lit(True)).alias("one_master_per_cluster"),
        F.coalesce(F.bool_and(F.col("duplicates") >= 1), F.lit(True)).alias("every_cluster_has_duplicate"))


def invalid_reason_breakdown(cleansed: DataFrame) -> DataFrame:
    """Rows per combination of validation failures that occurs."""
    return (cleansed.groupBy(
        (F.col("clean_phone") == "").alias("phone_missing"),
        (~F.col("is_valid_phone_length")).alias("bad_length"),
        (~F.col("is_valid_area_code")).alias("bad_area_code"),
        (F.col("clean_email") == "").alias("email_missing"),
        (~F.col("is_valid_email")).alias("bad_email"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows")))


def metrics_by_source(df: DataFrame) -> DataFrame:
    """Validity and duplication counted per source file."""
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        _count_if(~F.col("is_valid_phone")).alias("invalid_phone_count"),
        _count_if(~F.col("is_valid_email")).alias("invalid_email_count"),
        _count_if(F.col("is_duplicate")).alias("duplicate_count"),
        _count_if(F.col("cluster_id").isNotNull()).alias("clustered_rows"))


def domain_rollup(df: DataFrame, free_domains: list[str]) -> DataFrame:
    """Contacts, clusters, duplicates and invalid phones per usable company domain."""
    usable = F.col("domain_token") != ""
    if free_domains:
        usable = usable & ~F.col("domain_token").isin(free_domains)
    return (df.filter(usable).groupBy("domain_token").agg(
        F.count(F.lit(1)).cast("long").alias("contacts"),
        F.count_distinct("cluster_id").cast("long").alias("clusters"),
        _count_if(F.col("is_duplicate")).alias("duplicates"),
        _count_if(~F.col("is_valid_phone")).alias("invalid_phones")))


def cluster_profile(df: DataFrame) -> DataFrame:
    """Per cluster: size, oldest and newest index, rows per source, distinct valid e-mails and phones."""
    valid_email = F.when(F.col("is_valid_email") & (F.col("clean_email") != ""), F.col("clean_email"))
    valid_phone = F.when(F.col("is_valid_phone") & (F.col("clean_phone") != ""), F.col("clean_phone"))
    return (df.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("long").alias("size"),
        F.min("original_row_index").alias("master_index"),
        F.max("original_row_index").alias("newest_index"),
        _count_if(F.col("source_file") == "File 1").alias("master_rows"),
        _count_if(F.col("source_file") == "File 2").alias("lead_rows"),
        F.count_distinct(valid_email).cast("long").alias("distinct_emails"),
        F.count_distinct(valid_phone).cast("long").alias("distinct_phones")))
