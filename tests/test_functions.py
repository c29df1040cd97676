"""Hand-written cases for the cleansing expressions, one per rule and branch."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    conform_id,
    int_to_date,
    marital_status,
    product_line,
    repair_order_date,
    split_key_category,
    split_key_sales,
    standardize_country,
    standardize_gender,
    title_case,
    trim_spaces,
)
from strata.functions.dates import try_int_to_date


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_spaces_only(spark):
    assert _one(spark, ["  Ada ", "   ", "\tAda", None], trim_spaces) == ["Ada", "", "\tAda", None]


def test_marital_status_is_case_sensitive(spark):
    assert _one(spark, ["S", " M ", "s", "Single", "", None], marital_status) == [
        "Single", "Married", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_product_line(spark):
    assert _one(spark, ["R ", "M", "S", "T", "r", None], product_line) == [
        "Road", "Mountain", "Sport", "Touring", "Unknown product line", "Unknown product line"]


def test_gender(spark):
    assert _one(spark, [" F", "M", "f", "MALE", "n/a", " ", None], standardize_gender) == [
        "Female", "Male", "F", "Male", "N/A", None, None]


def test_country(spark):
    assert _one(spark, ["us", " USA ", "de", "UK", "guinea-bissau", " ", None], standardize_country) == [
        "United States", "United States", "Germany", "Uk", "Guinea-Bissau", None, None]


def test_title_case_any_script(spark):
    assert _one(spark, ["élan VITAL", "o'neil", "3rd-place", "", None], title_case) == [
        "Élan Vital", "O'Neil", "3rd-Place", "", None]


def test_split_product_key(spark):
    df = spark.createDataFrame([("AB-CD-P-17",), ("ABC",), (None,)], "k string")
    rows = df.select(split_key_category("k"), split_key_sales("k")).collect()
    assert [tuple(r) for r in rows] == [("AB-CD", "P-17"), ("ABC", ""), (None, None)]


def test_conform_detail_ids(spark):
    assert _one(spark, ["ERPCUST-00042", "CK00012345"], lambda c: conform_id(c, 9)) == [42, 45]
    with pytest.raises(Exception, match="cannot conform"):
        _one(spark, ["SHORT"], lambda c: conform_id(c, 9))


def test_conform_location_ids(spark):
    assert _one(spark, ["LOCID-00042", "LOCID-42"], lambda c: conform_id(c, 7)) == [42, 42]
    with pytest.raises(Exception, match="cannot conform"):
        _one(spark, ["LOCID-x"], lambda c: conform_id(c, 7))


def test_numbers_are_dates_when_the_calendar_has_them(spark):
    def real(n):
        try:
            return dt.date(n // 10_000, n // 100 % 100, n % 100)
        except ValueError:
            return None

    numbers = [y * 10_000 + m * 100 + d for y in (1000, 1899, 1900, 2000, 2023, 2024, 9999) for m in range(14) for d in range(33)]
    numbers += [0, -20240101, 999_1231, 100_000_101]
    got = spark.createDataFrame([(n,) for n in numbers], "n int").select("n", try_int_to_date("n")).collect()
    assert {n: date for n, date in got} == {n: real(n) if 10_000_000 <= n <= 99_999_999 else None for n in numbers}


def test_int_dates(spark):
    assert _one(spark, [20240229, None], int_to_date, "int") == [dt.date(2024, 2, 29), None]
    for bad in (20230230, 0):
        with pytest.raises(Exception, match="invalid"):
            _one(spark, [bad], int_to_date, "int")


def test_repair_order_date(spark):
    df = spark.createDataFrame(
        [(20240301, 20240305), (0, 20240305), (5489, 20240305), (-20240301, 20240305), (None, 20240305), (0, None)],
        "o int, s int",
    )
    got = [r[0] for r in df.select(repair_order_date("o", int_to_date("s"))).collect()]
    assert got == [dt.date(2024, 3, 1)] + [dt.date(2024, 2, 27)] * 4 + [None]
    bad = spark.createDataFrame([(20230230, 20240305)], "o int, s int")
    with pytest.raises(Exception, match="invalid"):
        bad.select(repair_order_date("o", int_to_date("s"))).collect()


def test_fill_missing_price(spark):
    df = spark.createDataFrame([(None,), (Decimal("-5"),), (Decimal("12.75"),)], "p decimal(18,4)")
    got = [r[0] for r in df.select(F.coalesce("p", F.lit(0)).cast("decimal(18,4)")).collect()]
    assert got == [Decimal("0"), Decimal("-5"), Decimal("12.75")]


def test_dataframe_helpers(spark):
    from strata.functions import fill_missing, trim_columns
    from strata.operators.dedup import dedup_by_key, drop_null_keys, keep_open_records

    df = spark.createDataFrame([(1, " a ", None, None), (1, " a ", Decimal("2"), None), (None, "b", None, dt.date(2024, 1, 1))],
                               "k int, s string, c decimal(18,4), e date")
    assert [r.s for r in trim_columns(df, ["s"]).collect()] == ["a", "a", "b"]
    assert sorted(str(r.c) for r in fill_missing(df, {"c": 0}).collect()) == ["0.0000", "0.0000", "2.0000"]
    assert drop_null_keys(df, ["k"]).count() == 2 and keep_open_records(df, "e").count() == 2
    assert dedup_by_key(df, ["k"]).count() == 2


def test_ids_with_a_trailing_newline_are_no_ids(spark):
    with pytest.raises(Exception, match="cannot conform"):
        _one(spark, ["LOCID-12\n"], lambda c: conform_id(c, 7))


def test_cleaning_sales_dates_compiles(spark, capsys):
    """The JVM runs methods over 8000 bytes of code without compiling them."""
    from strata.functions.dates import bad_sales_date
    from strata.plans.silver import sales_lines
    from strata.schemas import BRONZE

    raw = spark.createDataFrame([], BRONZE["crm_sales_details"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sales_lines(raw.filter(~bad_sales_date("sls_order_dt", "sls_ship_dt", "sls_due_dt"))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
