"""Cleansing and validation jobs over the contact tables.

Each job takes the session and the folder holding the tables and returns a DataFrame. They are
row-level projections (one scan, no shuffle) except where a dense row number is part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions import cleanse as C
from recordweave.functions.headers import map_columns
from recordweave.operators import metrics
from recordweave.operators.cleansing import cleanse
from recordweave.operators.cleansing import DERIVED_COLUMNS
from recordweave.operators.indexing import dense_index_with_total
from recordweave.plans.dedup import ContactSource, number_rows
from recordweave.plans.inputs import ContactTables
from recordweave.session import join_path
from recordweave.sources import tables as T


def clean_phone_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every master phone and its match form."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", "phone", C.clean_phone("phone").alias("clean_phone"))


def clean_email_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every master e-mail and its match form."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", "email", C.clean_email("email").alias("clean_email"))


def clean_website_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every master website and its host form."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", "website", C.clean_website("website").alias("clean_website"))


def pages_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page URL reduced to the host form used for website and domain matching."""
    pages = T.read_table(spark, folder, "pages")
    return pages.select("page_id", "url", C.clean_website("url").alias("host"))


def clean_company_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every master company name without punctuation and legal-form words."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", "company", C.clean_company("company").alias("clean_company"))


def clean_name_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every master contact's name key: first and last name, lower case, no white space."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", C.clean_name("first_name", "last_name").alias("clean_name"))


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domain part of every cleansed master e-mail."""
    m = ContactTables(spark, folder).master
    ce = C.clean_email("email")
    return m.select("row_no", ce.alias("clean_email"), C.email_domain(ce).alias("email_domain"))


def domain_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each master row's company domain token and whether it may link rows."""
    t = ContactTables(spark, folder)
    free = t.free_domains
    token = C.domain_token(C.clean_website("website"), C.email_domain(C.clean_email("email")))
    is_free = F.col("domain_token").isin(free) if free else F.lit(False)
    return (t.master.select("row_no", token.alias("domain_token"))
            .withColumn("is_free_host", is_free)
            .withColumn("usable_domain", (F.col("domain_token") != "") & ~F.col("is_free_host")))


def phone_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Phone checks per master row, and whether cleansing changed more than formatting."""
    t = ContactTables(spark, folder)
    codes = t.area_codes
    out = t.master.select("row_no", C.clean_phone("phone").alias("clean_phone"),
                          C.raw_digits("phone").alias("raw_digits"))
    return out.select(
        "row_no", "clean_phone",
        C.is_valid_phone_length("clean_phone").alias("is_valid_phone_length"),
        C.is_valid_area_code("clean_phone", codes).alias("is_valid_area_code"),
        (C.is_valid_phone_length("clean_phone") & C.is_valid_area_code("clean_phone", codes)).alias("is_valid_phone"),
        "raw_digits",
        (F.col("raw_digits") != F.col("clean_phone")).alias("is_altered_phone"))


def email_validation(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail validity of every master row."""
    m = ContactTables(spark, folder).master
    return m.select("row_no", C.clean_email("email").alias("clean_email")).withColumn(
        "is_valid_email", C.is_valid_email("clean_email"))


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Which header of each contact table holds each standard field (header names only)."""
    t = ContactTables(spark, folder)
    rows = []
    for name in (T.MASTER, T.LEADS):
        for fld, col in map_columns(t.table(name).columns).items():
            rows.append((name, fld, col))
    return spark.createDataFrame(rows, "table_name string, field string, source_column string")


def _cleanse_with_index(source: ContactSource, label: str, codes: list[str]) -> DataFrame:
    """Raw rows plus source, dense row number and cleansed columns (one wide join on the order column)."""
    indexed, _, _ = number_rows([source], codes)
    narrow = indexed[0]
    raw = source.rows
    out = raw.join(narrow, raw[source.order_by] == narrow["_key"], "inner").drop("_key")
    return out.select(*raw.columns, F.lit(label).alias("source_file"), "original_row_index", *DERIVED_COLUMNS)


def cleanse_master(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with row number, cleansed values and flags, written as the cleansed master table."""
    t = ContactTables(spark, folder)
    out = _cleanse_with_index(t.master_source(), "File 1", t.area_codes)
    target = join_path(t.run_folder("cleanse_master"), "table")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cleanse_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed leads (headers mapped by name) with cleansed values and flags, written as a table."""
    t = ContactTables(spark, folder)
    out = _cleanse_with_index(t.leads_source(), "File 2", t.area_codes)
    target = join_path(t.run_folder("cleanse_leads"), "table")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def invalid_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows per combination of validation failures."""
    t = ContactTables(spark, folder)
    return metrics.invalid_reason_breakdown(cleanse(t.master, t.area_codes))


def upload_row_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Row estimate of each contact table as the upload step reports it, capped at one million."""
    t = ContactTables(spark, folder)
    parts = [T.row_estimate(t.table(name)).select(F.lit(name).alias("table_name"), "approx_rows")
             for name in (T.MASTER, T.LEADS)]
    return parts[0].unionByName(parts[1])


def schema_union(spark: SparkSession, folder: str) -> DataFrame:
    """Master and leads stacked by column name, tagged by source and numbered densely in file order."""
    t = ContactTables(spark, folder)
    sources = [t.master_source(), t.leads_source()]
    parts, start = [], 0
    for src, label in zip(sources, ("File 1", "File 2")):
        keys = src.rows.select(F.col(src.order_by).alias("_key"))
        numbered, total = dense_index_with_total(keys, ["_key"], "original_row_index", start=start)
        start += total
        raw = src.rows.withColumn("source_file", F.lit(label))
        parts.append(raw.join(numbered, raw[src.order_by] == numbered["_key"], "inner").drop("_key"))
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    raw_cols = list(sources[0].rows.columns)
    raw_cols += [c for c in sources[1].rows.columns if c not in raw_cols]
    return out.select(*raw_cols, "source_file", "original_row_index")
