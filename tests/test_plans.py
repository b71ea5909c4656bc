"""Properties of the results and of the physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import month_days
from tillroll.operators.fill import forward_fill
from tillroll.plans import analytics, base, quality
from tillroll.rules import EXPORT_COLUMNS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
                                 analytics.order_reconstruction, quality.null_counts])
def test_no_python_in_core_plans(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_fill_window_is_partitioned_by_block(spark, small_root):
    text = plan_text(base.repaired(spark, small_root))
    assert "hashpartitioning(export_id" in text and "_fill_block" in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns(spark, small_root):
    text = plan_text(quality.journal_label_map(spark, small_root))
    assert "ReadSchema: struct<journal:string>" in text


def test_small_blocks_change_nothing(spark, small_root):
    raw = base.tables.export_rows(spark, small_root)
    from tillroll.operators.repair import mark_rows, repaired_rows

    a = repaired_rows(mark_rows(raw, block_rows=97))
    b = repaired_rows(mark_rows(raw))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quantiles_within_rank_error(spark, small_root):
    q = analytics.approx_order_value_quantiles(spark, small_root).collect()
    orders = analytics.order_reconstruction(spark, small_root).filter(
        F.col("date").isNotNull() & F.col("branch").isNotNull()
    ).withColumn("ym", F.date_format("date", "yyyy-MM")).collect()
    groups = {}
    for o in orders:
        groups.setdefault((o.branch, o.ym), []).append(o.amount)
    for r in q:
        vals = groups[(r.branch, r.yearmonth)]
        n = len(vals)
        assert r.orders == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vals) <= (p + 0.01) * n
            assert sum(x > v for x in vals) <= (1 - p + 0.01) * n


def test_forward_fill_handles_one_huge_partition(spark):
    rows = [(1, i, "v" if i % 1000 == 1 else None) for i in range(1, 20001)]
    df = spark.createDataFrame(rows, "p bigint, pos bigint, a string")
    out = forward_fill(df, ["a"], ["p"], "pos", block_rows=512)
    assert out.filter(F.col("a").isNull()).count() == 0


def test_month_days_cover_leap_years(spark):
    got = spark.range(1).select(F.size(month_days(F.lit("2024-02"))).alias("n")).first().n
    assert got == 29


def test_preview_sorts_only_rows_near_the_start_of_exports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "PREVIEW_STRETCH", 4)
    places = [(1, i) for i in range(1, 40)] + [(2, 7), (2, 7), (2, 900), (2, 901), (3, 5), *[(4, 3 * i) for i in range(20)]]
    rows = spark.createDataFrame([(e, n, *[f"{e}-{n}"] * 15) for e, n in places], ["export_id", "row_no", *EXPORT_COLUMNS])
    rows.write.parquet(f"{tmp_path}/pos_export_rows.parquet")
    df = quality.export_preview(spark, str(tmp_path), 3)
    got = sorted((r.export_id, r.row_no) for r in df.collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 7), (2, 7), (2, 900), (3, 5), (4, 0), (4, 3), (4, 6)]
    plan = plan_text(df).split("== Initial Plan ==")[0].splitlines()
    sorts = [i for i, node in enumerate(plan) if re.search(r"Sort \[export_id#\d+L[^,]*, row_no", node)]
    assert sorts and max(sorts) < next(i for i, node in enumerate(plan) if "BroadcastHashJoin" in node)
