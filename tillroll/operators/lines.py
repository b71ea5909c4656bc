"""Classification of repaired rows into report lines, and current lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.classify import (
    branch_token,
    is_excluded,
    line_adjustments,
    order_day,
    payment_label,
    sale_type,
)
from tillroll.rules import DEFAULT_RULES, Rules

LINE_COLUMNS: tuple[str, ...] = (
    "export_id", "row_no", "order_id", "order_ts", "customer", "status", "branch", "date",
    "salesperson", "payment_type", "sale_type", "product", "category", "unit_price",
    "quantity", "subtotal", "loyalty", "discount", "refund",
)


def classify_lines(repaired: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Repaired rows to classified lines, without gift coupons and bath-club services."""
    kept = repaired.filter(~is_excluded("product", "category", rules))
    loyalty, discount, refund = line_adjustments(
        "unit_price", "quantity", "product", "category", "discount_pct", "discount_fixed", rules
    )
    label = payment_label("journal", rules)
    out = kept.withColumns(
        {
            "branch": branch_token("pos_name"),
            "date": order_day("order_ts"),
            "payment_type": label,
            "loyalty": loyalty,
            "discount": discount,
            "refund": refund,
        }
    ).withColumn("sale_type", sale_type("category", "payment_type", rules))
    return out.select(*LINE_COLUMNS)


def current_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """One current version of every order across overlapping exports.

    The owner of an order id is the export with the latest upload time among
    the exports that have lines of it (ties to the larger export id); only the
    owner's lines are kept. A window over the order id finds the owner in the
    same shuffle that groups the order's lines, so the lines are read once;
    an order has a few lines per upload, which bounds each window group.
    The upload table joins by key and is broadcast by its measured size.
    """
    keyed = lines.filter(F.col("order_id").isNotNull()).join(
        uploads.select("export_id", "uploaded_at"), "export_id", "left"
    )
    owner = F.max(F.struct("uploaded_at", "export_id")).over(Window.partitionBy("order_id"))["export_id"]
    return keyed.withColumn("_owner", owner).filter(F.col("export_id") == F.col("_owner")).select(*LINE_COLUMNS)
