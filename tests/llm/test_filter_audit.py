"""The filter audit against applying the filters one after another, on texts made up for this test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from tillroll.llm.filter_audit import FILTERS, audit_filters

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    None, "", "few words", LONG, LONG, "same " * 300, "SAME " * 300, LONG.upper(), LONG + " 5% | &", "same " * 300,
    LONG + "\x85 É　ß", "\t\r\n\x0b\x0c " + LONG, "漢字 " * 201, LONG + " #", LONG, "few words",
]
DOCS = "doc_id long, text string, lang string, failed string, part int, digest string"
LABELS = "doc_id long, quality int, toxic int, kept int"


def fails(doc_id: int, text: str, texts: list[tuple[int, str]]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(i < doc_id and t == text for i, t in texts),
    }
    return {x for x, failed in tests.items() if failed}


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    texts = [(d[0], d[1] or "") for d in docs]
    out = {}
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], fails(d[0], d[1] or "", texts)) for d in docs if (d[2] or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in x for _, x in rows) - len(gone), sum(x == {f} for _, x in rows),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), f,
                )
        for key in [k for k in out if k[0] == part]:
            out[key] = (*out[key][:-1], shapley[out[key][-1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    docs = [(i, t, ["en", None, "de"][i % 3], "own", 1, "own") for i, t in enumerate(TEXTS)]
    docs += [docs[3], docs[12]]  # repeated rows
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(14)}
    table = spark.createDataFrame([*docs, (None, "lost", "en", "", 0, "")], DOCS)
    marks = spark.createDataFrame([(i, q, t, 0) for i, (q, t) in labels.items()] * 2 + [(15, None, 1, None)], LABELS)
    labels[15] = (0, 1)
    rows = audit_filters(table, marks).collect()
    found = {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in rows
    }
    assert len(rows) == len(found) == 3 * 120 * 5
    assert found == plain_audit(docs, labels)


def test_no_documents_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
