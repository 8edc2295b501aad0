"""Column expressions on small rows built here, including odd values.  All
values (names, codes, dirty text with control characters) are made up for the
test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carryover import functions as cf
from carryover.operators import diagnose


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def apply(spark, values, expr, type_="string"):
    df = one_column(spark, values, type_)
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_control(spark):
    assert apply(spark, ["a\x00\tb", "x\x1b\x7fy\r\n", None], cf.strip_control) == \
        ["a\tb", "x\x7fy\r\n", None]


def test_restrict_charset_windows_874(spark):
    assert apply(spark, ["aก€é中…", "😀ok ", None], cf.restrict_charset) == \
        ["aก€…", "ok ", None]


def test_clean_text_cuts_code_points(spark):
    out = apply(spark, ["ก" * 150, "a\x01b"], lambda c: cf.clean_text(c, 100, "windows-874"))
    assert out == ["ก" * 100, "ab"]


def test_coerce_numeric(spark):
    values = [" 12.5 ", "", "abc", "Infinity", "NaN", "1e3", "0x10", "<0.1", ".5", "-2", "1e999", None]
    assert apply(spark, values, cf.coerce_numeric) == \
        [12.5, None, None, None, None, 1000.0, None, None, 0.5, -2.0, None, None]


def test_guarded_priority(spark):
    values = ["0", " 1", "1.0", "-1", "x", "", None, "2"]
    assert apply(spark, values, cf.guarded_priority) == [1, 2, 1, 1, 1, 1, 1, 3]


def test_guarded_date(spark):
    values = ["2024-02-29", "2024-03-01 10:00:00", "01/02/2567", "null", "", None, " 2023-01-05 "]
    assert apply(spark, values, cf.guarded_date) == \
        [dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None, None, None, dt.date(2023, 1, 5)]


def test_scaled_whole_weight(spark):
    assert apply(spark, ["3.2567", "-1", ".5", "1.005"], lambda c: cf.scaled_whole(c, 1000)) == \
        [3256, None, None, 1005]


def test_split_pair(spark):
    df = one_column(spark, ["120/80", "120", None])
    rows = df.orderBy("i").select(cf.split_pair("v", "/", 1), cf.split_pair("v", "/", 2)).collect()
    assert [tuple(r) for r in rows] == [("120", "80"), ("120", None), (None, None)]


def test_concat_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "a string, b string, c string")
    assert [r[0] for r in df.select(cf.concat_key("a", "b", "c")).collect()] == ["ac", ""]


def test_first_non_empty(spark):
    df = spark.createDataFrame([("", "v"), (" ", "v"), (None, None)], "an string, vn string")
    assert [r[0] for r in df.select(cf.first_non_empty("an", "vn")).collect()] == ["v", " ", None]


def test_default_if_empty_unicode_blank(spark):
    values = [None, "", " \t", "　", "A1", " x "]
    assert apply(spark, values, lambda c: cf.default_if_empty(c, "999")) == \
        ["999", "999", "999", "999", "A1", " x "]


def test_visit_and_admission_number(spark):
    df = spark.createDataFrame([("1", dt.datetime(2024, 5, 1, 9), "167000123"),
                                ("0", dt.datetime(2023, 1, 1), "12345678901234"),
                                ("1", None, None)], "t string, ts timestamp_ntz, vn string")
    rows = df.select(cf.visit_number("ts", "vn"), cf.admission_number("t", "vn")).collect()
    assert [tuple(r) for r in rows] == [("240167000123", "670000123"), ("231234567890", None),
                                        (None, None)]


def test_shift_bucket(spark):
    times = [dt.datetime(2024, 1, 1, 7, 59, 59), dt.datetime(2024, 1, 1, 8),
             dt.datetime(2024, 1, 1, 16, 0, 0, 900000), dt.datetime(2024, 1, 1, 16, 0, 1), None]
    assert apply(spark, times, cf.shift_bucket, "timestamp_ntz") == ["2", "1", "1", "2", "2"]


def test_normalize_era(spark):
    times = [dt.datetime(2567, 3, 5, 10, 0, 0, 123), dt.datetime(2024, 3, 5, 10, 0, 0, 999999),
             dt.datetime(2399, 12, 31, 23, 59, 59), None]
    assert apply(spark, times, cf.normalize_era, "timestamp_ntz") == [
        dt.datetime(2024, 3, 5, 10), dt.datetime(2024, 3, 5, 10), dt.datetime(2399, 12, 31, 23, 59, 59),
        None]


def test_normalize_era_clamps_leap_day(spark):
    # 2564 is a leap year, 2021 is not: 29 February becomes the 28th.
    out = apply(spark, [dt.datetime(2564, 2, 29, 12)], cf.normalize_era, "timestamp_ntz")
    assert out == [dt.datetime(2021, 2, 28, 12)]


def test_escape_free_text(spark):
    assert apply(spark, ["a'b\"c&d<e>f", None], cf.escape_free_text) == \
        ["a b c and dน้อยกว่าeมากกว่าf", None]


def test_normalize_icd10(spark):
    assert apply(spark, ["J06.9", "J069", " j06.9 ", None], cf.normalize_icd10) == \
        ["J069", "J069", "j069", None]


def test_recode_appointment_status(spark):
    from carryover.functions.recode import APPOINTMENT_STATUS
    values = ["0", "1", "4", "6", "2", "5", "3", " 6", None, "9"]
    out = apply(spark, values, lambda c: cf.recode(c, APPOINTMENT_STATUS, "1"))
    assert out == ["1", "1", "1", "2", "3", "3", "4", "1", "1", "1"]


def test_line_and_void_amount(spark):
    df = spark.createDataFrame([(Decimal("2.50"), Decimal("3.10"), "1"), (None, Decimal("1.00"), "0")],
                               "q decimal(10,2), p decimal(12,2), a string")
    rows = df.select(cf.line_amount("q", "p"), cf.void_amount("a", "p"), cf.void_status("a")).collect()
    assert [tuple(r) for r in rows] == [(Decimal("7.7500"), Decimal("3.1000"), "OK"),
                                        (None, Decimal("0.0000"), "ABORT")]


def test_guid_is_repeatable(spark):
    df = spark.createDataFrame([("123",)], "id string")
    g = df.select(cf.guid32("ovst", "id").alias("g"), cf.braced_guid(cf.guid32("ovst", "id")).alias("b")).first()
    import hashlib
    expected = hashlib.md5(b"ovst:123").hexdigest().upper()
    assert g["g"] == expected
    assert g["b"] == "{" + "-".join([expected[:8], expected[8:12], expected[12:16], expected[16:20],
                                     expected[20:]]) + "}"


def test_split_area_code(spark):
    df = spark.createDataFrame([("103302",), (None,)], "c string")
    rows = df.select(*cf.split_area_code("c")).collect()
    assert [tuple(r) for r in rows] == [("10", "33", "02"), (None, None, None)]


@pytest.mark.parametrize("value,expected", [("16:00:00", True), ("16:00:01", False)])
def test_shift_bounds_are_inclusive(spark, value, expected):
    ts = dt.datetime.fromisoformat("2024-01-01T" + value)
    assert (apply(spark, [ts], cf.shift_bucket, "timestamp_ntz") == ["1"]) is expected


def test_blamed_column_of_each_form_of_message(spark):
    # messages made up in the form of the two databases
    cases = [("Column 'hn' cannot be null", "hn"), ("Data too long for column `icd 10` at row 1", "icd 10"),
             ('null value in column "vn" of relation "ovst" violates not-null constraint', "vn"),
             ('duplicate key value violates "u" Key (vn, icd10)=(1, column x) already exists', "vn, icd10"),
             ('duplicate key value Key (lower(code))=(a) already exists', "lower(code)"),
             ("deadlock detected", None), (None, None)]
    df = spark.createDataFrame(cases, "message string, want string")
    assert [r[0] for r in df.select(diagnose.blamed_column("message")).collect()] == [w for _, w in cases]


def test_text_constraints_judge_type_and_range_apart(spark):
    df = spark.createDataFrame(
        [("a", " 7 ", "2024-02-29"), ("b", "x", "2023-02-29"), ("c", "256", "2024-01-01 23:59:59"),
         ("d", "-1", "2024-01-01 24:00:00"), ("e", "9" * 50, ""), ("f", None, None), ("g", "1.0", " 2024-01-01 ")],
        "id string, n string, day string")
    checked = diagnose.validate_rows(df, [diagnose.WholeNumber("n"), diagnose.NumberRange("n", 0, 255),
                                          diagnose.CalendarDate("day")])
    got = {r["id"]: [v["reason"] for v in r["violations"]] for r in checked.collect()}
    assert got == {"a": [], "b": ["type:n", "type:day"], "c": ["range:n"], "d": ["range:n", "type:day"],
                   "e": ["range:n", "type:day"], "f": [], "g": ["type:n"]}
