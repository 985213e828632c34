"""Synthetic pairs of contact lists with planted cross-list duplicates, for trying out runs.

List sizes, names and companies come from a real master table: list 1 has as many rows as the
master, list 2 as many as the leads table, and each generated row borrows the name and company of a
master row picked by a seeded hash (a join on the master's row number, so nothing passes through
the driver). Phones are random numbers with a listed area code, except about one in ten, which get
an area code starting with 0 and so fail validation. The first ``planted`` rows of list 2 are
re-formatted copies of list 1 rows (another phone layout, a '+tag' and upper case in the e-mail,
another website form), so a cross run must find exactly those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.operators.indexing import dense_index_with_total

INVALID_SHARE = 0.10


def _unit(seed: int, salt: str, idx: Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) per row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), idx), F.lit(1_000_000)) / F.lit(1_000_000.0)


def _pick(seed: int, salt: str, idx: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), idx), F.lit(n)).cast("long")


def _digits(seed: int, salt: str, idx: Column, width: int) -> Column:
    return F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), idx), F.lit(10 ** width)).cast("string"), width, "0")


def _contacts(spark, n: int, names: DataFrame, n_names: int, codes: list[str], seed: int, list_no: int) -> DataFrame:
    idx = F.col("row_no")
    area_codes = F.array(*[F.lit(c) for c in codes])
    area = F.element_at(area_codes, (_pick(seed, f"area{list_no}", idx, len(codes)) + 1).cast("int"))
    bad_area = F.concat(F.lit("0"), _digits(seed, f"bad{list_no}", idx, 2))
    invalid = _unit(seed, f"invalid{list_no}", idx) < F.lit(INVALID_SHARE)
    line = F.concat(_digits(seed, f"ex{list_no}", idx, 3), F.lit("-"), _digits(seed, f"ln{list_no}", idx, 4))
    rows = spark.range(n).select(F.col("id").alias("row_no")).withColumn(
        "_pick", _pick(seed, f"name{list_no}", idx, max(n_names, 1)))
    rows = rows.join(names, rows["_pick"] == names["_name_idx"], "left")
    company = F.coalesce(F.col("company"), F.lit("Example Trading Co"))
    host = F.concat(F.regexp_replace(F.lower(company), "[^a-z0-9]", ""), F.lit(".example"))
    first = F.coalesce(F.col("first_name"), F.lit("Alex"))
    last = F.coalesce(F.col("last_name"), F.lit("Morgan"))
    return rows.select(
        "row_no", first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lit("("), F.when(invalid, bad_area).otherwise(area), F.lit(") "), line).alias("phone"),
        F.concat(F.lower(F.regexp_replace(first, r"\s", "")), F.lit("."),
                 F.lower(F.regexp_replace(last, r"\s", "")), F.col("row_no").cast("string"),
                 F.lit(f"@list{list_no}.example")).alias("email"),
        F.concat(F.lit("https://www."), host).alias("website"), company.alias("company"))


def planted_lists(master: DataFrame, n1: int, n2: int, codes: list[str], planted: int = 4,
                  seed: int = 7) -> DataFrame:
    """Two generated lists stacked: ``list_no`` (1 or 2), contact columns and ``planted_pair``."""
    spark = master.sparkSession
    names_src = master.select("row_no", "first_name", "last_name", "company")
    names, n_names = dense_index_with_total(names_src, ["row_no"], "_name_idx")
    names = names.drop("row_no")
    first = _contacts(spark, n1, names, n_names, codes, seed, 1).withColumn("list_no", F.lit(1))
    second = _contacts(spark, n2, names, n_names, codes, seed, 2).withColumn("list_no", F.lit(2))
    planted = min(planted, n1, n2)
    # Copies of list 1 rows in another layout; cleansing maps them back to the same tokens.
    copies = (first.filter(F.col("row_no").isin(list(range(planted)))).select(
        F.col("row_no").alias("planted_pair"), "first_name", "last_name",
        F.regexp_replace(F.regexp_replace("phone", r"[()\s-]", ""), r"\A", "1").alias("phone"),
        F.regexp_replace(F.upper("email"), "@", "+copy@").alias("email"),
        F.regexp_replace("website", r"\Ahttps://www\.", "http://").alias("website"),
        F.concat("company", F.lit(" LLC")).alias("company")))
    second = (second.join(copies, second["row_no"] == copies["planted_pair"], "left")
              .select("row_no", *[F.coalesce(copies[c], second[c]).alias(c) for c in
                                  ("first_name", "last_name", "phone", "email", "website", "company")],
                      "list_no", "planted_pair"))
    first = first.withColumn("planted_pair", F.when(F.col("row_no") < planted, F.col("row_no")))
    return first.unionByName(second).select(
        "list_no", "row_no", "first_name", "last_name", "phone", "email", "website", "company", "planted_pair")
