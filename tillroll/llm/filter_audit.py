"""What each quality filter removes, in every order of applying the filters.

Each filter's failing documents are stored as a table of ids. Semi and anti
joins with these tables split the documents by exactly which filters they
fail; what a filter removes after any others follows from those counts.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tillroll.llm.storage import broadcast_if_small, new_path, small_batches, staged

#: Under 200 words; few distinct words; many capitals; symbols; copy of an earlier text.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def failed_filters(text: bytes, characters: int) -> str:
    """The letters of those filters that a text fails by itself."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 3 * characters,
        "D": len(text.translate(None, _SYMBOLS)) < len(text),
    }
    return "".join(name for name, failed in fails.items() if failed)


@arrow_udf(StringType())
def _own_failures(texts: pa.Array) -> pa.Array:
    characters = pc.utf8_length(texts).to_pylist()
    return pa.array([failed_filters(t.as_py(), n) for t, n in zip(texts.cast(pa.binary()), characters)], pa.string())


def later_copies(digests: DataFrame) -> DataFrame:
    """doc_id of each document whose digest an earlier doc_id has too."""
    shared = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = staged(shared.select("digest", "first"), "shared-texts")
    return digests.join(broadcast_if_small(shared, 80), "digest").where("doc_id > first").select("doc_id")


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """For each filter, a stored table with the ids of the documents that fail it."""
    small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    measured = docs.where("doc_id IS NOT NULL").select(
        "doc_id", _own_failures(text).alias("failed"), F.sha2(text, 256).alias("digest")
    )
    measured = staged(measured, "measured")
    own = measured.select("doc_id", F.explode(F.split("failed", "")).alias("filter")).where("filter != ''")
    copies = later_copies(measured.select("doc_id", "digest")).withColumn("filter", F.lit("E"))
    path = new_path(docs.sparkSession, "failing-ids")
    own.unionByName(copies).write.partitionBy("filter").parquet(path)
    table = docs.sparkSession.read.schema("doc_id long, filter string").parquet(path)
    return {name: table.where(F.col("filter") == name).select("doc_id") for name in FILTERS}


def split_by_failures(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """docs with `failed`: bit i is set if the document is in the i-th table."""
    docs = docs.withColumn("failed", F.lit(0))
    for i, ids in enumerate(failing.values()):
        removed = docs.join(ids, "doc_id", "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        docs = staged(removed.unionByName(docs.join(ids, "doc_id", "left_anti")), "split")
    return docs


def _all_steps(names: str) -> Column:
    """An array with a struct for each step of each order of the filters."""
    steps = [
        f"named_struct('filter_order', '{''.join(order)}', 'step', {k + 1}, "
        f"'own', {1 << names.index(name)}, 'before', {sum(1 << names.index(x) for x in order[:k])})"
        for order in permutations(names) for k, name in enumerate(order)
    ]
    return F.expr(f"array({', '.join(steps)})")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents.

    A part is a `lang` (null: empty). After a step, `kept` documents remain; the
    step's filter `removed` some, others that fail it were `redundant`, as
    removed earlier, and `unique_fails` fail no other filter. `good_lost` and
    `toxic_lost` count removed documents with those labels, and `shapley` sums
    what the filter removes over all orders. A null text is an empty one. Rows
    without doc_id are left out; a repeated row counts each time, and is no
    copy of itself. Of labels that repeat a doc_id, the highest count. Without
    documents there are no parts, so no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    parts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("lang", F.lit("")).alias("part"))
    split = split_by_failures(parts.join(marks, "doc_id", "left"), failing_ids(docs))
    groups = split.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    # At most 32 groups a part, so these rows do not grow with the documents.
    steps = groups.withColumn("at", F.explode(_all_steps(FILTERS))).select("*", "at.*")
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counts = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return counts.withColumn("shapley", shapley).drop("own")


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
