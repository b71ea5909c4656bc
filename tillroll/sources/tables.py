"""Readers for the tables the engine works on.

Every table is a Parquet dataset named `<root>/<name>.parquet`. Columns are
selected explicitly, so a scan reads only the columns the plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.rules import EXPORT_COLUMNS

EXPORT_ROW_COLUMNS: tuple[str, ...] = ("export_id", "row_no", *EXPORT_COLUMNS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw export rows: export_id, row_no and the 15 export fields as text."""
    return read_table(spark, root, "pos_export_rows").select(*EXPORT_ROW_COLUMNS)


def uploads(spark: SparkSession, root: str) -> DataFrame:
    """Upload records: export_id, uploaded_at, file_name, month_select, year_select."""
    return read_table(spark, root, "pos_uploads").select(
        "export_id", "uploaded_at", "file_name", "month_select", "year_select"
    )


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def branch_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "branch_targets")


def payment_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount paid, as text, on each export row that records a payment."""
    return read_table(spark, root, "pos_payment_amounts").select("export_id", "row_no", "amount")
