"""Golden rows: a 13-row export worked through by hand.

All names, amounts and journals below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.lines import classify_lines
from tillroll.operators.repair import mark_rows, repaired_rows
from tillroll.sources.tables import EXPORT_ROW_COLUMNS

# order_id, order_ts, pos_name, salesperson, customer, status, order_total, journal,
# product, category, unit_price, quantity, discount_pct, discount_fixed, subtotal
GOLDEN = [
    ("o1", "2021-07-01 09:15:00", "North Till 1", "Clerk A", "Cust 1", "Paid", "22.0", "Cash (North)", "Dog Food", "Food", "10.0", "2.0", "10.0", None, "18.0"),
    (None, None, None, None, None, None, None, None, "Loyalty Reward", "All / Discount", "'-2.0", "1.0", None, None, "'-2.0"),
    (None, None, None, None, None, None, None, None, "Full Groom", "Grooming Service", "7.0", "1.0", None, "1.0", "6.0"),
    ("o2", "2021-07-01 11:00:00", "North Till 2", "Clerk B", None, "Paid", "27.0", "Card (North)", "Gift-Coupon 20", "Gifts", "20.0", "1.0", None, None, "20.0"),
    (None, None, None, None, None, None, None, None, "Cat Litter", "Supplies", "4.0", "2.5", "20.0", None, "8.0"),
    (None, None, None, None, None, None, None, None, "Promo", "All / Discount", "'-1.0", "1.0", None, None, "'-1.0"),
    ("o3", "2021-07-03 10:00:00", "North Till 1", "Clerk A", "Cust 2", "Paid", "'-9.0", "Credit Note", "Dog Food", "Food", "10.0", "'-1.0", "10.0", None, "'-9.0"),
    ("o4", "2021-07-03 12:00:00", "North Till 1", "Clerk A", "Cust 3", "Paid", "17.0", "Talabat Credit", "Bird Seed", "Food", "3.0", "3.0", None, None, "9.0"),
    (None, None, None, None, None, None, None, None, "Nail Trim", "Grooming Service", "8.0", "1.0", None, None, "8.0"),
    (None, None, None, None, None, None, None, "Cash (North)", None, None, None, None, None, None, None),
    ("o5", "2021-07-31 23:59:59", "South Mall", None, "Cust 4", "Paid", "17.0", "Bank Transfer", "Leash", "Supplies", "5.0", "1.0", None, None, "5.0"),
    (None, None, None, None, None, None, None, None, "Bath Pass", "All / Service-Bathclub", "12.0", "1.0", None, None, "12.0"),
    ("o6", "2021-08-01 00:00:00", "West", "Clerk C", "Cust 5", "Paid", "4.0", "Credit Card", "Toy", "Supplies", "4.0", "1.0", None, None, "4.0"),
]

EXPECTED_LINES = [
    (1, "North", "2021-07-01", "Clerk A", "Cash", "Product", 2, "18", "0", "2", "0"),
    (2, "North", "2021-07-01", "Clerk A", "Cash", "Product", 1, "-2", "2", "0", "0"),
    (3, "North", "2021-07-01", "Clerk A", "Cash", "Grooming", 1, "6", "0", "1", "0"),
    (5, "North", "2021-07-01", "Clerk B", "Card", "Product", 2, "8", "0", "1.6", "0"),
    (6, "North", "2021-07-01", "Clerk B", "Card", "Product", 1, "-1", "0", "1", "0"),
    (7, "North", "2021-07-03", "Clerk A", "Credit|Note", "Product", -1, "-9", "0", "-1", "10"),
    (8, "North", "2021-07-03", "Clerk A", "Credit|Talabat", "Credit|Talabat", 3, "9", "0", "0", "0"),
    (9, "North", "2021-07-03", "Clerk A", "Credit|Talabat", "Grooming", 1, "8", "0", "0", "0"),
    (11, "South", "2021-07-31", "Clerk A", "", "", 1, "5", "0", "0", "0"),
    (13, "West", "2021-08-01", "Clerk C", "Credit", "Credit", 1, "4", "0", "0", "0"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(1, i + 1, *r) for i, r in enumerate(GOLDEN)]
    schema = ", ".join(f"{c} {'bigint' if c in ('export_id', 'row_no') else 'string'}" for c in EXPORT_ROW_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def lines(golden):
    return classify_lines(repaired_rows(mark_rows(golden))).cache()


def test_lines_match_hand_worked_rows(lines):
    got = sorted(
        (r.row_no, r.branch, str(r.date), r.salesperson, r.payment_type, r.sale_type, r.quantity,
         Decimal(r.subtotal), Decimal(r.loyalty), Decimal(r.discount), Decimal(r.refund))
        for r in lines.collect()
    )
    want = [(*e[:7], *[Decimal(x) for x in e[7:]]) for e in EXPECTED_LINES]
    assert got == want


def test_quarantine_reasons(golden):
    q = mark_rows(golden).filter(F.col("reason").isNotNull()).select("row_no", "reason").collect()
    assert [(r.row_no, r.reason) for r in q] == [(10, "no_subtotal")]
