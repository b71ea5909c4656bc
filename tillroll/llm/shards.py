"""Shards of near equal size: sampled splitters cut the keys into ranges, and ranges fill shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: The low bits of a key tell apart records of one group; the high bits name the group.
GROUP_BITS = 24
_GROUP = (1 << GROUP_BITS) - 1


def group_key(group: Column, record: Column) -> Column:
    """A key that puts equal groups side by side, and their records in a fixed mixed order."""
    high = F.shiftleft(F.shiftright(F.xxhash64(group), GROUP_BITS), GROUP_BITS)
    return high.bitwiseOR(F.xxhash64(record).bitwiseAND(F.lit(_GROUP)))


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """The index of the range that a key falls in."""

    @arrow_udf("int")
    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    return find(key)


def sampled_keys(rows: DataFrame, total: int, draws: int) -> np.ndarray:
    """About `draws` keys, drawn in proportion to their rows' sizes; sorted.

    A row is drawn as often as its size holds the sampling step, plus once more
    with the chance that the remainder gives.
    """
    times = F.col("_size") * F.lit(draws / max(1, total))
    times = F.floor(times + F.pmod(F.xxhash64("_key", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)).cast("int")
    drawn = rows.select("_key", times.alias("n")).where("n > 0").toPandas()
    return np.sort(np.repeat(drawn["_key"].to_numpy(np.int64), drawn["n"]))


def measured_ranges(rows: DataFrame, splitters: np.ndarray) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each range."""
    sums = rows.groupBy(range_of(F.col("_key"), splitters).alias("range")).agg(F.sum("_size"), F.count("*"))
    return {r[0]: (r[1], r[2]) for r in sums.collect()}


def choose_splitters(rows: DataFrame, total: int, ranges: int, capacity: float) -> tuple[np.ndarray, dict]:
    """Splitters for about `ranges` equal ranges, and what each range holds.

    Splitters first fall between groups. A range that still exceeds a shard's
    capacity is subdivided by splitters from a fresh sample of that range
    alone, which may then cut through a group.
    """
    sample = sampled_keys(rows, total, 16 * ranges)
    splitters = np.unique(sample[16::16] & ~np.int64(_GROUP))
    while True:
        held = measured_ranges(rows, splitters)
        over = [r for r, (size, n) in held.items() if size > capacity and n > 1]
        within = rows.where(range_of(F.col("_key"), splitters).isin(over)) if over else rows
        parts = sum(held[r][0] for r in over) * ranges // max(1, total) + 2 * len(over)
        finer = np.union1d(splitters, sampled_keys(within, sum(held[r][0] for r in over), 16 * parts)[8::16]) if over else splitters
        if len(finer) == len(splitters):
            return splitters, held
        splitters = finer


def place_ranges(held: dict[int, tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(range, shard, first slot) for each range.

    A range goes to the shard where its place among all bytes lies, as long as
    that shard has room; what is left over goes to the emptiest shards.
    """
    total = sum(size for size, _ in held.values())
    home, before = {}, 0
    for r in sorted(held):
        home[r] = min(shards - 1, (2 * before + held[r][0]) * shards // (2 * max(1, total)))
        before += held[r][0]
    filled, left, placed = [0] * shards, [], {}
    for r in sorted(held, key=lambda r: -held[r][0]):
        if filled[home[r]] + held[r][0] <= total / shards:
            placed[r] = home[r]
            filled[home[r]] += held[r][0]
        else:
            left.append(r)
    for r in left:
        placed[r] = min(range(shards), key=filled.__getitem__)
        filled[placed[r]] += held[r][0]
    out, slots = [], [0] * shards
    for r in sorted(held):
        out.append((r, placed[r], slots[placed[r]]))
        slots[placed[r]] += held[r][1]
    return out


def assign_shards(docs: DataFrame, size: Column, group: Column, record: Column, shards: int, ranges_per_shard: int = 64) -> DataFrame:
    """Per row: doc (the row as a struct), size, shard and slot.

    Shards hold near equal sums of size, and slots count each shard's rows
    from 0 without gaps. Rows of one group lie in one shard unless their range
    is larger than a shard. Only splitters, a bounded sample and one line per
    range pass through the driver. Null keys hash like any other value;
    repeated rows each get a slot; an empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("doc"), size.cast("long").alias("_size"), group_key(group, record).alias("_key"))
    keys = rows.select("_size", "_key")
    total = keys.agg(F.sum("_size")).first()[0] or 0
    splitters, held = choose_splitters(keys, total, shards * ranges_per_shard, total / shards)
    table = docs.sparkSession.createDataFrame(place_ranges(held, shards), "range int, shard int, first_slot long")
    place = Window.partitionBy("range").orderBy("_key")
    ranged = rows.withColumn("range", range_of(F.col("_key"), splitters))
    numbered = ranged.withColumn("_place", F.row_number().over(place) - 1)
    # The table has one row per range: as many as the parameters say, whatever the input.
    return numbered.join(F.broadcast(table), "range").select(
        "doc", F.col("_size").alias("size"), "shard", (F.col("first_slot") + F.col("_place")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Whole documents in shards of near equal bytes; equal texts are a group.

    A document counts its text's UTF-8 bytes (none if null) and 16 more.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return assign_shards(docs, size, F.col("text"), F.col("doc_id"), shards)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 40 shards; one row per document with its place."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
