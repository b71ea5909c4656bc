"""Repeated rows and repeated uploads are found without moving more rows than needed."""

from __future__ import annotations

import pytest

from tillroll.plans.quality import duplicate_line_detection, duplicate_upload_detection
from tillroll.rules import EXPORT_COLUMNS


def write_rows(spark, root, rows):
    """Made-up export rows: (export_id, row_no, product), all other cells empty."""
    cells = {c: "CAST(NULL AS string)" for c in EXPORT_COLUMNS} | {"product": "product"}
    df = spark.createDataFrame(rows, "export_id bigint, row_no bigint, product string")
    df.selectExpr("export_id", "row_no", *[f"{v} AS {c}" for c, v in cells.items()]).write.parquet(f"{root}/pos_export_rows.parquet")


@pytest.mark.parametrize("block_rows", [1, 2, 3, 100])
def test_repeated_lines_are_found_across_blocks(spark, tmp_path, block_rows):
    write_rows(spark, tmp_path, [(1, 1, "a"), (1, 2, "a"), (1, 3, "a"), (1, 5, "a"), (1, 6, None), (1, 7, None), (2, 8, "a")])
    got = duplicate_line_detection(spark, str(tmp_path), block_rows).collect()
    assert sorted((r.export_id, r.row_no) for r in got) == [(1, 2), (1, 3)]


def plan_of(df):
    assert df.collect() is not None
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_repeated_lines_move_rows_once(spark, small_root):
    plan = plan_of(duplicate_line_detection(spark, small_root))
    assert sum("FileScan parquet" in line for line in plan.splitlines()) == 1


def test_only_rows_of_like_uploads_move(spark, small_root):
    assert "BroadcastHashJoin [first_id" in plan_of(duplicate_upload_detection(spark, small_root))
