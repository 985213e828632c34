"""Lists of rows that someone picked, as bitmaps over the dense row index.

A picked row is one bit, and a bitmap covers 32,768 rows. So a list of any length takes an eighth of a byte per row of
the table at most, and meets the table in a join on the bitmap's number, in which no key has more rows than that.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.cleanse import WHITE_SPACE

INDEX = "original_row_index"
_BUCKET, _BITS = "_bitmap_no", "_bitmap"


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit character and its ASCII digit, built from the Unicode database."""
    digits = {chr(code): str(unicodedata.decimal(chr(code))) for code in range(0x80, 0x110000) if unicodedata.decimal(chr(code), None) is not None}
    return "".join(digits), "".join(digits.values())


def stripped(c: Column) -> Column:
    return F.regexp_replace(c, rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def listed_rows(text: Column) -> Column:
    """The row indexes in a comma list: items that are all decimal digits, of any script, after trimming."""
    chars, digits = _decimal_digit_table()
    items = F.transform(F.split(text, ",", -1), lambda x: F.translate(stripped(x), chars, digits))
    return F.transform(F.filter(items, lambda x: x.rlike(r"\A[0-9]+\z")), lambda x: x.try_cast("long"))


def rows_in_text(spark: SparkSession, text: str) -> DataFrame:
    """The row indexes of one comma list as a table."""
    return spark.createDataFrame([(text,)], "text string").select(F.explode(listed_rows(F.col("text"))).alias(INDEX))


def bitmaps(listed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One bitmap per ``keys`` and 32,768 rows from a table with ``keys`` and row indexes; repeats and nulls don't matter."""
    # Spark numbers bits from 1.
    place = F.col(INDEX) + 1
    return (listed.filter(F.col(INDEX) >= 0).groupBy(*keys, F.bitmap_bucket_number(place).alias(_BUCKET))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias(_BITS)))


def with_picked(rows: DataFrame, picked: DataFrame, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a boolean column ``out``: whether the row's bit is set in its bitmap of ``picked``.

    A single list (no ``keys``) goes to every task, an eighth of a byte per row of the table, so that ``rows`` stay where they are.
    """
    picked = picked if keys else F.broadcast(picked)
    place = F.col(INDEX) + 1
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col(_BITS), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn(_BUCKET, F.bitmap_bucket_number(place)).join(picked, [*keys, _BUCKET], "left")
            .withColumn(out, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).select(*rows.columns, out))
