"""Reading contact tables and the fixed lookup lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.session import cut_lineage, join_path

MASTER = "crm_master"
LEADS = "lead_submissions"
REQUESTS = "dedup_requests"
AREA_CODES = "area_code_list"
FREE_MAIL = "free_mail_domains"

# A lookup list is inlined into expressions as a constant set; past this size it is not a lookup list.
MAX_LOOKUP_ITEMS = 100_000

# File order of each contact table: the column whose ascending order is the row order.
ORDER_COLUMN = {MASTER: "row_no", LEADS: "ingest_seq"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_contacts_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A contact list in CSV (or comma-separated TXT) with a header row; every column is read as text.

    Reading as text keeps leading zeros and exact spelling. ``multi_line`` allows quoted line
    breaks but makes each file a single split.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multi_line).csv(path))


def with_file_order(df: DataFrame, out_col: str = "file_order") -> DataFrame:
    """Add a sortable key giving each row's position in its files: (file path, split start, position).

    For sources without an order column, such as uploaded CSV files. Rows of one split keep their
    order in the key's last part, so sorting by the key reproduces the order of lines in the files. How
    files are split can change between reads, so the keyed rows are written once and read from there.
    """
    return cut_lineage(df.withColumn(out_col, F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"))))


def lookup_values(df: DataFrame, column: str, max_items: int = MAX_LOOKUP_ITEMS) -> list[str]:
    """Distinct non-null values of a small fixed lookup table, checked against ``max_items``."""
    values = [r[0] for r in df.select(F.col(column).cast("string")).where(F.col(column).isNotNull())
              .distinct().limit(max_items + 1).collect()]
    if len(values) > max_items:
        raise ValueError(f"lookup column {column} has more than {max_items} values")
    return sorted(values)


def area_codes(spark: SparkSession, folder: str) -> list[str]:
    return lookup_values(read_table(spark, folder, AREA_CODES), "code")


def free_mail_domains(spark: SparkSession, folder: str) -> list[str]:
    return lookup_values(read_table(spark, folder, FREE_MAIL), "domain")


def row_estimate(df: DataFrame, cap: int = 1_000_000) -> DataFrame:
    """One row: the table's row count, capped at ``cap`` as the upload step reports it."""
    return df.agg(F.least(F.count(F.lit(1)), F.lit(cap).cast("long")).alias("approx_rows"))
