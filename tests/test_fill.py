"""The block forward fill equals a plain sequential fill for any block size."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators.fill import forward_fill


def sequential_fill(rows):
    out, last = [], {}
    for part, pos, a, b in sorted(rows):
        key = part
        prev = last.setdefault(key, [None, None])
        if a is not None:
            prev[0] = a
        if b is not None:
            prev[1] = b
        out.append((part, pos, prev[0], prev[1]))
    return sorted(out)


def run_fill(spark, rows, block_rows):
    df = spark.createDataFrame(rows, "part bigint, pos bigint, a string, b string")
    got = forward_fill(df, ["a", "b"], ["part"], "pos", block_rows).collect()
    return sorted((r.part, r.pos, r.a, r.b) for r in got)


cell = st.one_of(st.none(), st.sampled_from(["x", "y", "z", "w"]))


@settings(max_examples=15, deadline=None)
@given(
    cells=st.lists(st.tuples(st.integers(1, 3), cell, cell), min_size=1, max_size=60),
    block_rows=st.integers(1, 9),
)
def test_block_fill_matches_sequential(spark, cells, block_rows):
    counters = {}
    rows = []
    for part, a, b in cells:
        counters[part] = counters.get(part, 0) + 1
        rows.append((part, counters[part], a, b))
    assert run_fill(spark, rows, block_rows) == sequential_fill(rows)


def test_fill_never_crosses_partitions(spark):
    rows = [(1, 1, "a", "b"), (2, 1, None, None), (2, 2, "c", None)]
    got = run_fill(spark, rows, 1)
    assert got == [(1, 1, "a", "b"), (2, 1, None, None), (2, 2, "c", None)]


def test_carry_skips_empty_blocks(spark):
    random.seed(3)
    rows = [(1, i, "first" if i == 1 else None, None) for i in range(1, 40)]
    rows[-1] = (1, 39, None, "late")
    got = run_fill(spark, rows, 4)
    assert all(r[2] == "first" for r in got)
    assert got[-1][3] == "late" and got[-2][3] is None


def test_fill_keeps_cells_that_hold_its_marks(spark):
    # Made-up cells with the separators that the fill puts between cells.
    rows = [(1, 1, "a\x1fb", "\x1e"), (1, 2, None, ""), (1, 3, "\x1e", None), (1, 4, "", "c")]
    got = run_fill(spark, rows, 2)
    assert got == [(1, 1, "a\x1fb", "\x1e"), (1, 2, "a\x1fb", ""), (1, 3, "\x1e", ""), (1, 4, "", "c")]


def test_rows_are_sorted_once_and_before_their_cells_are_taken_apart(spark):
    rows = spark.createDataFrame([(1, 1, "x", None), (1, 2, None, "y")], "export_id long, row_no long, a string, b string")
    plan = forward_fill(rows, ["a", "b"], ["export_id"], "row_no")._jdf.queryExecution().executedPlan().toString().split("\n")
    sorts = [i for i, node in enumerate(plan) if "Sort [_fill_block" in node]
    assert sorts and all("Exchange hashpartitioning" in plan[i + 1] for i in sorts)
