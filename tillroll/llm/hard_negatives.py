"""Hard negatives: for each anchor and positive, the closest rows of other labels just below the positive.

A search finds, for each query vector, its k best rows with a score between two
bounds. Rows are indexed by their leading dimensions only: those left out have
so small a norm that they cannot lift a score to the bound. Partial scores and
the remaining norms then say which pairs are worth an exact score. Searches
begin with a high lower bound, taken from a sample, and lower it for the
queries whose windows it did not fill.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import new_path, staged

#: Anchors searched for in one pass over the rows; more anchors take more passes.
BLOCK = 1 << 14
#: Rows whose scores give the first lower bounds.
SAMPLE = 1 << 12
#: Dimensions that are indexed or left out together.
STEP = 4
#: Queries and rows that are scored together.
TILE = 1024


@dataclass(frozen=True)
class Vectors:
    """Rows as arrays: ids, labels, and whole numbers as components."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dims: int) -> Vectors:
        if isinstance(table, pa.Table):
            table = table.combine_chunks()
        column = table["vector"]
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        flat = column.flatten().to_numpy(zero_copy_only=False)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), flat.reshape(len(table["vec_id"]), dims))

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


@dataclass(frozen=True)
class Queries:
    """What to search for: scores from `low` to `high`, in rows of the same or of other labels."""

    vectors: Vectors
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def take(self, rows: np.ndarray) -> Queries:
        return replace(self, vectors=self.vectors.take(rows), low=self.low[rows], high=self.high[rows])


def norms_from(values: np.ndarray) -> np.ndarray:
    """For each row, the norm of what follows each dimension; a column more than dimensions."""
    squares = np.cumsum(values[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest type in which no score is rounded: a score and its partial sums stay below the norms' product."""
    most = np.sqrt((queries.astype(np.float64) ** 2).sum(1).max() * (rows.astype(np.float64) ** 2).sum(1).max())
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def matches(queries: np.ndarray, low: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of every pair whose score is at least the query's lower bound."""
    kind, dims = exact_type(queries, rows), rows.shape[1]
    row_norms, query_norms = norms_from(rows), norms_from(queries)
    # A row's dimensions are indexed up to where its remaining norm can no longer reach any bound alone.
    needed = (row_norms[:, :dims] * query_norms[:, 0].max() >= low.min()).sum(1)
    indexed = np.minimum(-(-needed // STEP) * STEP, dims)
    order = np.argsort(-indexed, kind="stable")
    rows, row_norms, indexed = rows[order], row_norms[order], indexed[order]
    q, x = queries.astype(kind), rows.astype(kind)
    partial = np.zeros((len(q), len(x)), kind)
    cuts = np.unique(indexed)
    for first, last in zip([0, *cuts], cuts):
        listed = np.searchsorted(-indexed, -last, "right")
        partial[:, :listed] += q[:, first:last] @ x[:listed, first:last].T
    # Norms and sums of them are rounded; exact scores follow.
    found, hair = [], 1e-3 + 1e-14 * query_norms.max() * row_norms.max()
    for cut in cuts:
        a, b = np.searchsorted(-indexed, [-cut, 1 - cut])
        rest = np.outer(query_norms[:, cut], row_norms[a:b, cut]) if cut < dims else 0
        i, j = np.nonzero(partial[:, a:b] + rest >= low[:, None] - hair)
        left_out = np.einsum("ij,ij->i", queries[i, cut:], rows[a + j, cut:])
        score = partial[i, a + j].astype(np.int64) + left_out
        kept = score >= low[i]
        found.append((i[kept], order[a + j[kept]], score[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < k]


def kth_score(found: tuple, queries: int, k: int, otherwise: np.ndarray) -> np.ndarray:
    """Each query's k-th best score, or the given one if fewer are found."""
    top = best(*found, k)
    query, score = found[0][top], found[2][top]
    lowest = np.full(queries, np.iinfo(np.int64).max)
    np.minimum.at(lowest, query, score)
    return np.where(np.bincount(query, minlength=queries) >= k, np.maximum(lowest, otherwise), otherwise)


def search_rows(queries: Queries, batches: Iterable[Vectors], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vec_id, score) of the k best rows in each query's window."""
    found, low = tuple(np.zeros(0, np.int64) for _ in range(3)), queries.low
    for batch in batches:
        for b in range(0, len(batch.ids), TILE):
            rows, fresh = batch.take(slice(b, b + TILE)), [found]
            for a in range(0, len(low), TILE):
                i, j, score = matches(queries.vectors.values[a : a + TILE], low[a : a + TILE], rows.values)
                i += a
                same = queries.vectors.labels[i] == rows.labels[j]
                fits = (same == queries.same_label) & (score <= queries.high[i]) & (queries.vectors.ids[i] != rows.ids[j])
                fresh.append((i[fits], rows.ids[j[fits]], score[fits]))
            found = tuple(np.concatenate(x) for x in zip(*fresh))
            top = best(*found, k)
            found = tuple(x[top] for x in found)
            # Once a query has k rows, only others as good matter.
            low = kth_score(found, len(low), k, low)
    return found


def search_pass(rows: DataFrame, queries: Queries, numbers: np.ndarray, k: int) -> DataFrame:
    """query, vec_id and score of rows in the queries' windows: from each task, the k best."""
    dims = queries.vectors.values.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, ids, score = search_rows(queries, (Vectors.of(x, dims) for x in batches), k)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[query]), pa.array(ids), pa.array(score)], ["query", "vec_id", "score"])

    return rows.select("vec_id", "label", "vector").mapInArrow(search, "query long, vec_id long, score long")


def search(rows: DataFrame, sample: Vectors, queries: Queries, k: int) -> DataFrame:
    """query, vec_id, score and place (from 1) of the k best rows, or all if fewer, in each query's window."""
    seen = search_rows(queries, [sample], k)
    # At first only rows as good as the sample's best count, then as its k-th best, then the whole window.
    bounds = [kth_score(seen, len(queries.low), n, queries.low) for n in (1, k)] + [queries.low]
    left, high, held, passes = np.arange(len(queries.low)), queries.high, np.zeros(len(queries.low), np.int64), []
    for low in bounds:
        part = replace(queries, low=low, high=high).take(left)
        found = staged(search_pass(rows, part, left, k), "found")
        passes.append(found)
        held += np.bincount(found.select("query").toArrow()["query"].to_numpy(), minlength=len(held))
        left = left[(held[left] < k) & (low[left] > queries.low[left])]
        high = np.minimum(high, low - 1)
        if not len(left):
            break
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.unionByName, passes).withColumn("place", place).where(F.col("place") <= k)


def usable_vectors(vectors: DataFrame, scale: int = 256) -> tuple[DataFrame, int]:
    """vec_id, label and vector with whole numbers floor(scale * x), all of one length; and that length."""
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double") * float(scale**2))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(
        # Not so for null, infinite and undefined components, and for scores beyond a long.
        F.coalesce(squares < float(2**62), F.lit(False))
    )
    rows = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
    rows = staged(rows.select("vec_id", "row.*"), "vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    return rows.withColumn("vector", padded), dims


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has vec_id, label and vector; `anchors` is a condition on them that
    anchors meet. A score is the inner product of components in 256ths, rounded
    down. An anchor's positives are its best other rows of the same label. The
    negatives of a positive are the best rows of other labels that score from
    `share` percent of the positive's score up to that score; a positive with a
    negative score has none. Ties go to the smaller vec_id.

    Rows without vec_id, label or vector, or with a null, infinite or undefined
    component, take no part, nor do vectors so long that a score would not fit
    a long. Of rows that repeat a vec_id, one counts. Shorter vectors are
    filled up with zeros. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows, dims = usable_vectors(vectors)
    mixed = F.xxhash64("vec_id", F.lit(5))
    sample = Vectors.of(rows.orderBy(mixed).limit(SAMPLE).toArrow(), dims)
    chosen = rows.where(anchors)
    blocks = -(-chosen.count() // BLOCK)
    path, schema = new_path(spark, "negatives"), (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        batch = Vectors.of(chosen.where(F.pmod(mixed, F.lit(blocks)) == block).toArrow(), dims)
        if not len(batch.ids):
            continue
        reach = np.full(len(batch.ids), np.iinfo(np.int64).max)
        near = search(rows, sample, Queries(batch, -reach, reach, True), positives).where("score >= 0").toArrow()
        if not len(near):
            continue
        anchor, high = near["query"].to_numpy(), near["score"].to_numpy()
        low = high // 100 * share - (high % 100 * -share // 100)  # rounded up, without a product beyond a long
        windows = Queries(batch.take(anchor), low, high, False)
        names = pa.table({
            "query": np.arange(len(near)), "anchor_id": batch.ids[anchor], "positive_id": near["vec_id"], "positive_score": high,
        })
        # As many rows as a block's anchors have positives.
        below = search(rows, sample, windows, negatives).join(F.broadcast(spark.createDataFrame(names)), "query")
        below.select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
