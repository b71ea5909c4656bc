"""Export files with different column orders, odd names and numbers that do not fit (all made up here)."""

from __future__ import annotations

import os

import pytest

from tillroll.operators.repair import mark_rows
from tillroll.rules import EXPORT_HEADERS


def write(folder, name: str, fields: list[str], values: dict[str, str]) -> None:
    names = {v: k for k, v in EXPORT_HEADERS.items()}
    text = ",".join(names[f] for f in fields) + "\n" + ",".join(values[f] for f in fields) + "\n"
    (folder / name).write_text(text, encoding="utf-8")


@pytest.mark.parametrize("field,value", [("unit_price", "123456789012.5"), ("quantity", "3000000000"), ("discount_pct", "1000")])
def test_numbers_that_do_not_fit_are_quarantined(spark, root, field, value):
    raw = spark.read.parquet(os.path.join(root, "pos_export_rows.parquet"))
    row = {c: None for c in raw.columns} | {"export_id": 1, "row_no": 1, "subtotal": "1.0", field: value}
    got = mark_rows(spark.createDataFrame([row], raw.schema)).first()
    assert (got.reason, got.field) == ("bad_number", field)


def test_a_number_with_a_line_break_is_quarantined(spark, root):
    raw = spark.read.parquet(os.path.join(root, "pos_export_rows.parquet"))
    row = {c: None for c in raw.columns} | {"export_id": 1, "row_no": 1, "subtotal": "5.0\n"}
    got = mark_rows(spark.createDataFrame([row], raw.schema)).first()
    assert (got.reason, got.field) == ("bad_number", "subtotal")
