"""Documents whose 5-word shingle sets are alike (Jaccard), found by MinHash bands.

Documents with equal sets form a class first. Classes that share a band bucket
meet once, with their whole sets, in tiles of bounded size; there every pair is
compared, and only one row per class leaves the tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType
from xxhash import xxh3_128_digest

from tillroll.llm.grams import mixed, shingles
from tillroll.llm.storage import broadcast_if_small, staged

#: Classes in a tile's half; a larger bucket is cut into several tiles.
HALF = 512
_SEEDS = np.random.default_rng(11).integers(1, 2**63, 4096).astype(np.uint64)


def choose_bands(similarity: float, recall: float = 0.999, rows: int = 5) -> int:
    """Fewest bands of that many rows in which a pair of that similarity meets with that probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A bucket key for each band of the set's MinHash signature."""
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
    seeds = _SEEDS[: bands * rows, None]
    for i in range(0, len(grams), 2048):
        lowest = np.minimum(lowest, mixed(grams[None, i : i + 2048] ^ seeds).min(axis=1))
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in lowest.reshape(bands, rows).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, set_id (equal for equal shingle sets; null without words) and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for text in batch["text"]:
                grams = shingles(text.as_py())
                ids.append(xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                keys.append(band_keys(grams, bands, rows) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "set_id", "keys"]
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_id binary, keys array<long>")


@arrow_udf(BinaryType())
def packed_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(x.as_py()).tobytes() for x in texts], pa.binary())


def tiles(classes: DataFrame) -> DataFrame:
    """Per class that shares a bucket: doc_id, copies, buckets and the tiles it belongs to.

    Buckets with the same members become one. A tile is (bucket, i, j): blocks i
    and j of that bucket's members.
    """
    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    ).where("size > 1")
    member = keyed.join(shared, "key").select("doc_id", F.xxhash64("members", "size").alias("bucket"), "size").distinct()
    blocks = F.ceil(F.col("size") / HALF)
    member = member.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(3)), "blocks"))
    in_tiles = F.expr(
        "transform(sequence(0, blocks - 1), x -> struct(bucket, least(x, block) AS i, greatest(x, block) AS j, block))"
    )
    return member.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bucket")).alias("buckets"), F.flatten(F.collect_list(in_tiles)).alias("tiles")
    ).join(classes.select("doc_id", "copies"), "doc_id")


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many grams each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = n > 1
    place = np.cumsum(often) - 1
    kept = often[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), min(4096, int(often.sum()) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    return shared


def compare_tile(table: pa.Table, similarity: float) -> pa.Table:
    """doc_id, root and links for each class of a tile that has a similar partner in it.

    root is the smallest doc_id reachable over similar pairs. A pair that meets
    in several buckets adds to links only in the smallest of them.
    """
    table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]]
    sizes = np.array([len(x) for x in sets], np.float32)
    shared = common_grams(sets)
    alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
    block, i, j = table["block"].to_numpy(), table["i"][0].as_py(), table["j"][0].as_py()
    if i != j:
        alike &= block[:, None] != block[None, :]
    np.fill_diagonal(alike, False)
    left, right = np.nonzero(alike)
    buckets, bucket = [frozenset(x) for x in table["buckets"].to_pylist()], table["bucket"][0].as_py()
    own = np.fromiter((min(buckets[a] & buckets[b]) == bucket for a, b in zip(left.tolist(), right.tolist())), bool, len(left))
    links = np.bincount(left[own], table["copies"].to_numpy()[right[own]], len(ids)).astype(np.int64)
    root = ids.copy()
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        if (lower == root).all():
            break
        root = lower
    some = alike.any(axis=1)
    return pa.table({"doc_id": ids[some], "root": root[some], "links": links[some]})


def components(edges: DataFrame) -> DataFrame:
    """doc_id and group_id: the smallest id of each connected component of edges (a, b).

    Alternates between linking each node's larger and smaller neighbours to its
    smallest one, until nothing changes; every step is stored, so none is
    computed twice.
    """
    def to_smallest(pairs: DataFrame, keep: str) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        linked = pairs.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
        return linked.unionByName(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = staged(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both, "b > a")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = staged(to_smallest(down, "true"), "edges")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group_id"))


def similar_groups(docs: DataFrame, similarity: float = 0.8, rows: int = 5) -> DataFrame:
    """Per document: doc_id, group_id, n_links and n_copies.

    group_id is the smallest doc_id that similar pairs connect it to. n_links
    counts the other documents with a similarity of at least `similarity`, and
    n_copies those of them whose shingle set is equal. Texts without words, or
    null, are alone. Rows without doc_id are left out; of rows that repeat a
    doc_id, one counts.
    """
    bands = choose_bands(similarity, rows=rows)
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = staged(signatures(known, bands, rows).dropDuplicates(["doc_id"]), "signatures")
    classes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")
    )
    classes = staged(classes, "classes")
    members = staged(tiles(classes), "tiles")

    chosen = known.join(broadcast_if_small(members, 1000), "doc_id")
    tiled = chosen.select("doc_id", "copies", "buckets", packed_shingles("text").alias("grams"), F.explode("tiles").alias("tile"))
    tiled = tiled.select("doc_id", "copies", "buckets", "grams", "tile.*")
    found = tiled.groupBy("bucket", "i", "j").applyInArrow(
        lambda table: compare_tile(table, similarity), "doc_id long, root long, links long"
    )
    found = staged(found, "links")
    groups = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    large = classes.join(links, "doc_id", "left").join(groups, "doc_id", "left").where("copies > 1 OR links > 0")
    large = staged(large.select(
        "set_id", (F.col("copies") - 1).alias("n_copies"), F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("group_id", "doc_id").alias("group_id"),
    ), "groups")
    return signed.select("doc_id", "set_id").join(broadcast_if_small(large, 80), "set_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("n_copies", F.lit(0))).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """docs without those that a similar document with a smaller doc_id stands for."""
    extra = similar_groups(docs).where("group_id != doc_id").select("doc_id")
    extra = staged(extra, "extra")
    return docs.join(broadcast_if_small(extra, 16), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, over 5-word shingles with a similarity of 0.8."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
