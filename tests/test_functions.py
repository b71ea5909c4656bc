"""Edge cases of the column functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.classify import (
    app_label_set,
    branch_token,
    line_adjustments,
    order_day,
    payment_label,
    possible_labels,
    sale_type,
)
from tillroll.functions.dates import iso_weekday, month_days, picked_yearmonth, week_start
from tillroll.functions.text import is_blank, is_numeral, name_key, strip_apostrophes, truncated_int


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


@pytest.mark.parametrize("journal,label", [
    ("Card or Cash", "Cash"),
    ("Installment Card", "Card|Insta"),
    ("Talabat", "Talabat"),
    ("cash", ""),
    ("Credit Card", "Credit"),
    ("Talabat Credit", "Credit|Talabat"),
    ("Bank Transfer", ""),
    ("Credit Note", "Credit|Note"),
])
def test_payment_label(spark, journal, label):
    assert one(spark, payment_label(F.col("v")), journal) == label


def test_label_set_is_closed():
    labels = possible_labels()
    assert len(labels) == 52 and len(set(labels)) == 52 and "" in labels
    assert len(app_label_set()) == 49


@pytest.mark.parametrize("category,label,expected", [
    ("Grooming Service", "Credit|Talabat", "Grooming"),
    ("All / Grooming Service", "Cash", "Product"),
    ("Food", "Credit|Note", "Product"),
    ("Food", "", ""),
])
def test_sale_type(spark, category, label, expected):
    df = spark.createDataFrame([(category, label)], "c string, l string")
    assert df.select(sale_type("c", "l").alias("o")).first().o == expected


@pytest.mark.parametrize("price,qty,product,category,loyalty,discount,refund", [
    ("-2", -1, "Promo", "All / Discount", "0", "-2", "0"),
    ("-2", 1, "Loyalty", "Food", "0", "2", "0"),
    ("-2", 1, "Loyalty Reward", "All / Discount", "2", "0", "0"),
    ("10", -1, "Dog Food", "Food", "0", "0", "10"),
])
def test_line_adjustments(spark, price, qty, product, category, loyalty, discount, refund):
    df = spark.createDataFrame(
        [(Decimal(price), qty, product, category, Decimal(0), Decimal(0))],
        "p decimal(14,3), q int, pr string, c string, pct decimal(7,4), fx decimal(14,3)",
    )
    lo, di, re = line_adjustments("p", "q", "pr", "c", "pct", "fx")
    r = df.select(lo.alias("lo"), di.alias("di"), re.alias("re")).first()
    assert (r.lo, r.di, r.re) == (Decimal(loyalty), Decimal(discount), Decimal(refund))


@pytest.mark.parametrize("text,expected", [("2.9", 2), ("0.9996", 0), ("-0.5", 0), ("-2.5", -2), ("7", 7)])
def test_truncation(spark, text, expected):
    assert one(spark, truncated_int(F.col("v")), text) == expected


@pytest.mark.parametrize("text,ok", [("'-1.5", True), ("1,200.5", False), ("12", True), ("1.", False), ("-", False)])
def test_numerals(spark, text, ok):
    assert one(spark, is_numeral(strip_apostrophes(F.col("v"))), text) is ok


@pytest.mark.parametrize("text,blank", [(None, True), ("", True), ("N/A", True), ("#N/A N/A", True), ("-nan", True),
                                         (" ", False), ("n/a ", False), ("none", False)])
def test_blank(spark, text, blank):
    assert one(spark, is_blank(F.col("v")), text) is blank


def test_branch_and_day(spark):
    assert one(spark, branch_token(F.col("v")), "North East 1") == "North"
    assert one(spark, branch_token(F.col("v")), " North") == ""
    assert one(spark, branch_token(F.col("v")), "West") == "West"
    assert one(spark, order_day(F.col("v")), "09/07/2021 10:00") is None
    assert str(one(spark, order_day(F.col("v")), "2021-07-09 10:00:00")) == "2021-07-09"
    assert one(spark, order_day(F.col("v")), "2021-02-30 10:00:00") is None


def test_months(spark):
    assert len(one(spark, month_days(F.col("v")), "2020-02")) == 29
    assert len(one(spark, month_days(F.col("v")), "2021-02")) == 28
    df = spark.createDataFrame([("FEB", "2024"), ("XYZ", "2024")], "m string, y string")
    assert [r.o for r in df.select(picked_yearmonth("m", "y").alias("o")).collect()] == ["2024-02", None]


def test_weeks(spark):
    # 2024-01-03 is a Wednesday; 2024-01-07 a Sunday.
    df = spark.createDataFrame([("2024-01-03",), ("2024-01-07",)], "d string").select(F.to_date("d").alias("d"))
    got = df.select(week_start("d").alias("w"), iso_weekday("d").alias("k")).collect()
    assert [(str(r.w), r.k) for r in got] == [("2024-01-01", 3), ("2024-01-01", 7)]


def test_name_key(spark):
    # Made-up names with mixed spacing and case.
    assert one(spark, name_key(F.col("v")), "  Ammar \t KAVO ") == "ammar kavo"
    assert one(spark, name_key(F.col("v")), "Ammar Kavo") == "ammar kavo"
