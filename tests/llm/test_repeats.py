"""Repeated passages against comparing every stretch of bytes, on texts made up for this test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import repeats

SCHEMA = "doc_id long, text string, kept string, doc string, start int, n_spans string"


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(3)

    def words(n: int) -> str:
        return " ".join("".join(random.choice(list("abcdefgé漢"), 5)) for _ in range(n))

    passage, other = words(90), words(400)
    texts = [None, "", "short", words(300), "x" * 399, "y" * 401, "ab" * 700, "same line again\n" * 60]
    texts += [words(int(random.integers(0, 80))) + passage + words(int(random.integers(0, 80))) for _ in range(12)]
    texts += [other, other, other[:1200] + "!" + other[1200:], other[5:-5].replace("a", "b", 3), passage[:300], "y" * 401]
    return texts + [other[:700] + words(50) + other[300:900], passage[1:] + passage[:-1]]


def plain_kept(texts: list[str]) -> list[tuple[int, bytes]]:
    data = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    times = Counter(t[i : i + n] for t in data for i in range(len(t) - n + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - n + 1):
            if times[t[i : i + n]] > 1:
                gone[i : i + n] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("many, chunk", [(2048, 1 << 19), (3, 1000)])
def test_kept_bytes_equal_comparing_every_stretch(spark, monkeypatch, many, chunk):
    monkeypatch.setattr(repeats, "MANY", many)
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "own", "own", 0, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = repeats.remove_repeats(table.drop("kept", "n_spans")).collect()
    assert {r.doc_id: (r.n_spans, bytes(r.kept)) for r in rows} == dict(enumerate(plain_kept(texts)))
    assert len(rows) == len(texts)


def test_groups_hold_all_occurrences(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "", "", 0, "") for i, t in enumerate(texts)], SCHEMA)
    rows, strings, wider = repeats.repeated_passages(table).collect(), {}, {}
    for r in rows:
        strings.setdefault(r.group, texts[r.doc_id].encode()[r.start : r.start + r.length])
        wider[r.group] = r.wider or wider.get(r.group)
    members: dict[int, set] = {}
    for r in rows:
        group = r.group
        while group in strings:
            assert texts[r.doc_id].encode()[r.start :].startswith(strings[group])
            members.setdefault(group, set()).add((r.doc_id, r.start))
            group = wider[group]
    assert members and all(len(x) > 1 for x in members.values())


def test_repeated_rows_and_no_rows(spark):
    text = "".join(map(str, range(400)))
    rows = [(None, text, "", "", 0, ""), (1, text[:500], "", "", 0, ""), (1, "other" + text[600:], "", "", 0, ""), (2, None, "", "", 0, "")]
    table = spark.createDataFrame([*rows, rows[3]], SCHEMA).select("doc_id", "text")
    kept = {(r.doc_id, r.text): bytes(r.kept) for r in repeats.remove_repeats(table).collect()}
    assert kept == {(None, text): text[500:600].encode(), (1, text[:500]): b"", (1, rows[2][1]): b"other", (2, None): b""}
    assert repeats.remove_repeats(table.where(F.lit(False))).count() == 0


def test_interval_tree_finds_maximal_groups_only():
    suffixes = [b"aaab", b"aaac", b"aaac", b"aab", b"b"]
    found = list(repeats.maximal_groups(suffixes, [1, 2, 2, 3, 1], 2))
    assert found == [(0, 3, 3), (0, 4, 2)]
