# Every customer, name, phone and address in this file is made up for the test.

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import (
    age_on, city_of, first_bracket, first_name, hour_start, in_month_day_window, initials,
    item_of, keypad_number, norm_name, phone_digits, replace_first, split_exact, surname, trim_space,
)


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_keypad_number(spark):
    got = one_col(spark, ["Fitzgerald", "Park", "Smith-Park", None, "fitzgerald", ""], keypad_number)
    assert got == ["348-943-7253", "", None, None, "348-943-7253", ""]


def test_surname_is_second_single_space_token(spark):
    got = one_col(spark, ["Cher", "Ann Marie Fitzgerald", "Dana  Smith", "Dana Smith", None], surname)
    assert got == [None, "Marie", "", "Smith", None]


def test_initials_every_nonempty_token(spark):
    got = one_col(spark, ["dana smith", "Dana Smith Jr.", "Dana  Smith", "łukasz nowak", None], initials)
    assert got == ["DS", "DSJ", "DS", "ŁN", None]


def test_first_name(spark):
    assert one_col(spark, ["Jon Smith", "Cher", " Lead", None], first_name) == ["Jon", "Cher", "", None]


def test_first_bracket_and_item(spark):
    values = ["Powered Fan", "Lamp (red)", "Lamp ()", "Jersey (a (b) c)", "Lamp (Red) (x)"]
    assert one_col(spark, values, first_bracket) == [None, "red", "", "a (b", "Red"]
    assert one_col(spark, values, item_of) == ["Powered Fan", "Lamp", "Lamp", "Jersey", "Lamp"]


def test_replace_first_and_split_exact(spark):
    assert one_col(spark, ["a) b)", "none", None], lambda c: replace_first(c, ")")) == ["a b)", "none", None]
    df = spark.createDataFrame([("a (b (c",), ("a",)], "v string")
    got = [tuple(r) for r in df.select(*split_exact("v", " (", 1)).collect()]
    assert got == [("a", "b"), ("a", None)]


def test_age_is_rounded_not_completed_years(spark):
    got = one_col(spark, [dt.date(1969, 5, 1), None, dt.date(2024, 6, 1)], lambda c: age_on(c, "2023-12-15"), "date")
    assert got == [55, None, -0]


def test_month_day_window_wraps(spark):
    days = [dt.date(2000, 6, 21), dt.date(2000, 6, 22), dt.date(2000, 7, 22), dt.date(2000, 7, 23)]
    assert one_col(spark, days, lambda c: in_month_day_window(c, (6, 22), (7, 22)), "date") == [False, True, True, False]
    assert one_col(spark, [dt.date(2000, 1, 1), dt.date(2000, 2, 1)],
                   lambda c: in_month_day_window(c, (12, 22), (1, 19)), "date") == [True, False]


def test_hour_start_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, [dt.datetime(2017, 3, 12, 2, 30)], lambda c: F.hour(c), "timestamp_ntz")
        start = one_col(spark, [dt.datetime(2017, 3, 12, 2, 30)], hour_start, "timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [2]
    assert start == [dt.datetime(2017, 3, 12, 2, 0)]


def test_city_phone_and_names(spark):
    assert one_col(spark, ["Staten Island, NY 10301", " Bronx , NY", "Nowhere"], city_of) == [
        "Staten Island", "Bronx", "Nowhere"]
    assert one_col(spark, ["(212) 555-0100", "2125550100", "555-0100", None], phone_digits) == [
        "2125550100", "2125550100", None, None]
    assert one_col(spark, ["  Dana   SMITH ", "Zoë\tKay"], norm_name) == ["dana smith", "zoë kay"]
    assert one_col(spark, ["\t Jon  "], trim_space) == ["Jon"]
