"""Cleansing expressions and header detection on small hand-made rows (all values invented)."""

import pytest
from pyspark.sql import functions as F

from recordweave.functions import cleanse as C
from recordweave.functions.headers import map_columns
from recordweave.operators.selection import rows_in_text

NBSP = " "


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("x")).first()["x"]


def test_header_mapping_of_common_names():
    mapping = map_columns(["first_name", "last_name", "phone_number", "email_address", "company_name"])
    assert mapping["first_name"] == "first_name"
    assert mapping["last_name"] == "last_name"
    assert mapping["phone"] == "phone_number"
    assert mapping["email"] == "email_address"
    assert mapping["company"] == "company_name"


def test_header_mapping_prefix_rule_and_name_fallback():
    mapping = map_columns(["Full Name", "Mobile Phone", "E-Mail", "URL", "org"])
    assert mapping["name"] == "Full Name"
    assert mapping["first_name"] == "Full Name"
    assert mapping["phone"] == "Mobile Phone"
    assert mapping["website"] == "URL"
    assert mapping["company"] == "org"
    assert "email" not in mapping  # 'e-mail' keeps its hyphen after normalising


@pytest.mark.parametrize("raw, clean", [
    ("+1 (415) 555-0199", "4155550199"),
    ("14155550199", "4155550199"),
    ("415.555.0199", "4155550199"),
    ("415-555-0199", "4155550199"),
    (f"415{NBSP}555 0199 x1", "4155550199x1"),
    ("415abcdefg", "415abcdefg"),
    ("[415]\t555 0199", "4155550199"),
    (None, ""),
])
def test_clean_phone(spark, raw, clean):
    assert one(spark, C.clean_phone, raw) == clean


@pytest.mark.parametrize("raw, clean", [
    (" John.Doe+marketing@Gmail.com ", "john.doe@gmail.com"),
    ("a+b@c+d@e.com", "a@c+d@e.com"),
    ("n/a", "n/a"),
    ("no+tag", "no+tag"),
    (f"{NBSP}X@Y.ORG\t", "x@y.org"),
    (None, ""),
])
def test_clean_email(spark, raw, clean):
    assert one(spark, C.clean_email, raw) == clean


@pytest.mark.parametrize("raw, clean", [
    ("https://www.Google.com/about", "google.com"),
    ("google.com?q=1", "google.com?q=1"),
    ("HTTP://WWW.X.COM:80/", "x.com:80"),
    ("https://https://x.com/", "https:"),
    ("www.badurl", "badurl"),
    (None, ""),
])
def test_clean_website(spark, raw, clean):
    assert one(spark, C.clean_website, raw) == clean


@pytest.mark.parametrize("raw, clean", [
    ("Google LLC", "google"),
    ("Acme Inc Holdings", "acme  holdings"),
    ("Smith & Co.", "smith"),
    ("Brown Company", "brown company"),
    ("Bad Co", "bad"),
    ("Éco Co", "éco"),
    ("Coco Corp.", "coco"),
    ("\tLark, Robotics East Inc.", "lark robotics east"),
    (None, ""),
])
def test_clean_company(spark, raw, clean):
    assert one(spark, C.clean_company, raw) == clean


def test_clean_name_joins_and_drops_space(spark):
    df = spark.createDataFrame([("Ana Lía", "Holt"), ("analía", " holt"), (None, None), ("O'Rooke", None)],
                               "f string, l string")
    got = [r[0] for r in df.select(C.clean_name("f", "l")).collect()]
    assert got == ["analíaholt", "analíaholt", "", "o'rooke"]


def test_validity_and_domain(spark):
    rows = [("john.doe@gmail.com",), ("bob@bademail",), ("a b@c.de",), ("n/a",), ("",), ("x@.com",), ("x@y.",)]
    df = spark.createDataFrame(rows, "e string")
    got = [(r[0], r[1]) for r in df.select(C.is_valid_email("e"), C.email_domain("e")).collect()]
    assert got == [(True, "gmail.com"), (False, "bademail"), (True, "c.de"), (False, "n/a"), (False, ""),
                   (False, ".com"), (False, "y.")]


def test_phone_flags(spark):
    rows = [("+1 (415) 555-0199",), ("0123456789",), ("415-555-0199",), (None,), ("415 555 0199 x1",),
            ("415abcdefg",)]
    df = spark.createDataFrame(rows, "p string").select(
        C.clean_phone("p").alias("cp"), C.raw_digits("p").alias("rd"))
    out = df.select(C.is_valid_phone_length("cp").alias("len_ok"),
                    C.is_valid_area_code("cp", ["415", "212"]).alias("code_ok"),
                    (F.col("rd") != F.col("cp")).alias("altered")).collect()
    assert [tuple(r) for r in out] == [
        (True, True, True), (True, False, False), (True, True, False), (False, False, False),
        (False, True, True), (True, True, True)]


def test_row_lists(spark):
    assert [r[0] for r in rows_in_text(spark, "0, 5,abc,7.5, 12,-3,,٣").collect()] == [0, 5, 12, 3]
    assert rows_in_text(spark, "").count() == 0


def test_optional_website_and_company_forms(spark):
    assert one(spark, lambda c: C.clean_website(c, strip_query=True), "google.com?q=1") == "google.com"
    assert one(spark, lambda c: C.clean_website(c, strip_query=True), "HTTP://WWW.X.COM:80/#top") == "x.com:80"
    assert one(spark, lambda c: C.clean_company(c, collapse_spaces=True), "Acme Inc Holdings") == "acme holdings"
    assert one(spark, lambda c: C.clean_company(c, collapse_spaces=True), "Smith & Co.") == "smith"


def test_the_plain_list_of_spaces_is_the_pattern(spark):
    chars = spark.createDataFrame([(chr(i),) for i in range(1, 0x3100)], "c string")
    assert {r.c for r in chars.filter(F.col("c").rlike(f"[{C.WHITE_SPACE}]")).collect()} == set(C.SPACES)
