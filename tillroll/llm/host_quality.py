"""Quality rules judged with their host: weak failures count only where a host fails often."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.storage import broadcast_if_small, staged

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])


@dataclass(frozen=True)
class Limits:
    """Shares of a text's words in symbols and repeats, and of its lines in dup_lines.

    Over a weak limit, a document fails that rule; over a firm limit, it is
    rejected on any host.
    """

    weak: tuple[float, float, float] = (0.02, 0.34, 0.1)
    firm: tuple[float, float, float] = (0.1, 0.6, 0.2)
    #: A host is strict for a rule if its shrunken failure rate is above this.
    host_rate: float = 0.5


def measure_text(text: str | None) -> dict[str, int]:
    """Words are runs of anything but ASCII white space; a null text has none."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    covered = 0
    if len(set(windows)) < len(windows):
        found, free = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered += i + WINDOW - max(free, i)
                free = i + WINDOW
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(data) - len(data.translate(None, b" \t\n\v\f\r"))),
        "n_symbols": len(data) - len(data.translate(None, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": covered,
        "n_lines": len(lines),
    }


@arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """The measures of each text as one struct."""
    return pa.array([measure_text(t.as_py()) for t in texts], _TYPE)


def over(m: Column, symbols: float, dup_lines: float, repeats: float) -> dict[str, Column]:
    """Per rule, whether the measures m exceed that share of words (dup_lines: of lines)."""
    return {
        "symbols": m.n_symbols > symbols * m.n_words,
        "dup_lines": m.n_dup_lines > dup_lines * m.n_lines,
        "repeats": m.n_repeat_words > repeats * m.n_words,
    }


def host_verdicts(measured: DataFrame, limits: Limits) -> DataFrame:
    """One row per host with, for each rule, whether the host is strict for it.

    A host's failure rate is shrunk to the rate over all hosts by a beta prior
    whose strength comes from how much hosts differ (method of moments), so a
    host with few documents is judged mostly like an average one.
    """
    rules = over(F.col("measures"), *limits.weak)
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(x.cast("long")).alias(name) for name, x in rules.items())
    )
    hosts = staged(hosts, "hosts")
    rates = {name: F.col(name) / F.col("n") for name in rules}
    prior = hosts.agg(
        *(F.avg(x).alias(f"{name}_mean") for name, x in rates.items()),
        *(F.var_pop(x).alias(f"{name}_var") for name, x in rates.items()),
    ).first()
    shrunk = []
    for name in rules:
        mean, spread = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var"] or 0.0
        weight = max(1.0, mean * (1 - mean) / spread - 1) if spread else 100.0
        rate = (F.col(name) + mean * weight) / (F.col("n") + weight)
        shrunk.append((rate > limits.host_rate).alias(name))
    return hosts.select("host", *shrunk)


def judged(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per document: doc (its row as a struct), measures, base_failed and kept.

    The host is the source column. The base rule rejects texts under 10 words
    and texts with over a fifth of their words in repeated 5-word windows.
    Other documents go if they pass a firm limit, or fail a rule for which
    their host is strict. A document that fails no rule is kept on any host,
    and a null source is never a strict host. An empty or null text fails the
    base rule. Repeated rows are judged alike.
    """
    narrow = docs.select(F.col("source").alias("host"), measures("text").alias("measures"))
    strict = host_verdicts(narrow, limits).where("symbols OR dup_lines OR repeats")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("host"), measures("text").alias("measures"))
    rows = rows.join(broadcast_if_small(strict, 100), "host", "left")
    m = F.col("measures")
    base = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    firm = reduce(or_, over(m, *limits.firm).values())
    hosted = reduce(or_, (x & F.coalesce(name, F.lit(False)) for name, x in over(m, *limits.weak).items()))
    return rows.select("doc", "measures", base.alias("base_failed"), (~base & ~firm & ~hosted).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the measures, whether the base rule fails, and whether it is kept."""
    rows = judged(docs.select("doc_id", "source", "text"))
    return rows.select("doc.doc_id", *(f"measures.{x}" for x in MEASURES[:5]), "base_failed", "kept", "measures.n_lines")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return judged(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
