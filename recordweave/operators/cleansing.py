"""The cleansing projection: raw contact rows in, the same rows plus match values and flags out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.functions import cleanse as C
from recordweave.functions.headers import map_columns

# Columns the cleansing step adds, in output order.
DERIVED_COLUMNS = (
    "clean_phone", "clean_email", "clean_website", "clean_company", "clean_name",
    "is_valid_phone_length", "is_valid_area_code", "email_domain",
    "is_valid_phone", "is_valid_email", "domain_token",
)
CLUSTER_COLUMNS = ("cluster_id", "is_duplicate", "is_altered_phone")
TRACKING_COLUMNS = ("source_file", "original_row_index")
HELPER_COLUMNS = TRACKING_COLUMNS + DERIVED_COLUMNS + CLUSTER_COLUMNS


def cleansed_texts(mapping: dict[str, str]) -> dict[str, Column]:
    """Expressions for the match values of a table whose fields have these headers.

    Fields without a mapped header give ''. The name key joins first and last name when both are
    mapped to different headers, else uses a full-name header.
    """
    phone, email = mapping.get("phone"), mapping.get("email")
    website, company = mapping.get("website"), mapping.get("company")
    first, last, full = mapping.get("first_name"), mapping.get("last_name"), mapping.get("name")

    blank = F.lit("")
    clean_phone = C.clean_phone(phone) if phone else blank
    clean_email = C.clean_email(email) if email else blank
    clean_website = C.clean_website(website) if website else blank
    clean_company = C.clean_company(company) if company else blank
    if first and last and first != last:
        clean_name = C.clean_name(first, last)
    elif full:
        clean_name = C.clean_name(full)
    else:
        clean_name = blank
    return {
        "clean_phone": clean_phone,
        "clean_email": clean_email,
        "clean_website": clean_website,
        "clean_company": clean_company,
        "clean_name": clean_name,
    }


def cleansed_columns(columns: list[str], area_codes: Iterable[str],
                     mapping: dict[str, str] | None = None) -> dict:
    """Expressions for the derived columns of a table with these headers."""
    mapping = map_columns(columns) if mapping is None else mapping
    phone = mapping.get("phone")
    return {
        **cleansed_texts(mapping),
        "_raw_phone_digits": C.raw_digits(phone) if phone else None,
        "_codes": sorted(set(area_codes)),
    }


def cleanse(df: DataFrame, area_codes: Iterable[str], mapping: dict[str, str] | None = None,
            with_altered_flag: bool = False) -> DataFrame:
    """Add the cleansed values and validity flags to every row; raw columns are left untouched.

    One projection; no shuffle. The inner columns are computed once and referenced by the flags.
    """
    exprs = cleansed_columns(df.columns, area_codes, mapping)
    codes = exprs.pop("_codes")
    digits = exprs.pop("_raw_phone_digits")
    out = df.withColumns(exprs)
    out = out.withColumns({
        "is_valid_phone_length": C.is_valid_phone_length("clean_phone"),
        "is_valid_area_code": C.is_valid_area_code("clean_phone", codes),
        "email_domain": C.email_domain("clean_email"),
    })
    out = out.withColumns({
        "is_valid_phone": F.col("is_valid_phone_length") & F.col("is_valid_area_code"),
        "is_valid_email": C.is_valid_email("clean_email"),
        "domain_token": C.domain_token("clean_website", "email_domain"),
    })
    if with_altered_flag:
        altered = (digits != F.col("clean_phone")) if digits is not None else F.lit(False)
        out = out.withColumn("is_altered_phone", altered)
    return out
