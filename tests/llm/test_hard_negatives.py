"""Hard negatives against scoring every pair, on vectors made up for this test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<float>, score string, query int, place int"


def plain_negatives(rows: list[tuple], every: int, share: int = 80) -> set[tuple]:
    usable = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor]
        for high, positive, _ in sorted(x for x in scores if x[2] == label)[:5]:
            fits = sorted(x for x in scores if x[2] != label and share * -high <= 100 * -x[0] <= 100 * -high)
            out |= {(anchor, positive, n, i, -high, -s) for n, (s, i, _) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("dims, scale, spread", [(12, 1, 0), (12, 1, 3), (5, 3000, 2), (3, 3e6, 1)])
def test_equals_scoring_every_pair(spark, monkeypatch, dims, scale, spread):
    monkeypatch.setattr(hn, "BLOCK", 16)
    monkeypatch.setattr(hn, "SAMPLE", 40)
    monkeypatch.setattr(hn, "TILE", 64)
    random = np.random.default_rng(dims)
    weights = scale * np.exp(-spread * np.arange(dims) / 4)
    vectors = (random.normal(0.05, 0.2, (600, dims)) * weights).astype(np.float32)
    vectors[100:140] = vectors[7]  # ties
    rows = [(i, int(random.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * dims), (1030, 1, [math.inf] * dims), (1040, 2, [math.nan] * dims)]
    rows += [(None, 1, rows[0][2]), (1050, 99, rows[3][2]), rows[20], rows[20]]
    table = spark.createDataFrame([(*r, "own", 1, 1) for r in rows], SCHEMA)
    found = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_negatives(rows, 10)
    assert found


def test_without_rows_or_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [0.5], "", 0, 0), (2, 1, [], "", 0, 0)], SCHEMA)
    assert hn.hard_negatives(one, F.lit(True)).count() == 0
    assert hn.hard_negatives(one, F.lit(False)).count() == 0
