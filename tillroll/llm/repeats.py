"""Passages that occur more than once anywhere in the documents, and texts without them.

Each stretch of `LENGTH` bytes is filed under one of the byte grams in it,
chosen by its bytes alone, so equal stretches are filed alike. Neighbouring
stretches with the same gram make a piece of text. Where pieces of one gram
differ, their repeated suffixes are sorted, and a scan with a stack over the
common prefixes of neighbours finds every group of equal strings that can be
extended neither to the left nor to the right, with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tillroll.llm.grams import mixed
from tillroll.llm.storage import broadcast_if_small, small_batches, staged

#: A repeated string has at least so many bytes.
LENGTH = 400
GRAM = 64
#: Starts that are hashed at once.
CHUNK = 1 << 19
#: A gram with more different pieces has its stretches grouped by a shuffle.
MANY = 2048
#: Bytes of pieces whose suffixes are sorted together.
PACK = 1 << 20
_PLACE = np.uint64((1 << 20) - 1)
_random = np.random.default_rng(17)
_CODES = _random.integers(1, 2**63, (2, 256)).astype(np.uint64)
_BASES = [0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15]
_POWERS = [np.cumprod(np.append(np.uint64(1), np.full(CHUNK + LENGTH, b, np.uint64))) for b in _BASES]
_INVERSES = [np.cumprod(np.append(np.uint64(1), np.full(CHUNK + LENGTH, pow(b, -1, 2**64), np.uint64))) for b in _BASES]

PIECES = "doc long, text_key long, start int, n int, gram long, id_1 long, id_2 long"
SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))
REPEATS = ArrayType(StructType([
    StructField("offset", IntegerType()), StructField("length", IntegerType()), StructField("group", LongType()), StructField("wider", LongType()),
]))
FOUND = StructType([*(StructField(x, LongType()) for x in ("gram", "id_1", "id_2")), StructField("repeats", REPEATS)])


class Hashes:
    """Two 64-bit hashes of any part of up to CHUNK + LENGTH bytes."""

    def __init__(self, values: np.ndarray):
        self.sums = [np.append(np.uint64(0), np.cumsum(c[values] * p[: len(values)])) for c, p in zip(_CODES, _POWERS)]

    def part(self, which: int, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[which][last] - self.sums[which][first]) * _INVERSES[which][first])


def lowest_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring keys."""
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(keys) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def chunk_pieces(values: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, n, gram, id_1, id_2) of the pieces of some bytes; room: what each start's document has from there on."""
    hashes, starts = Hashes(values), len(values) - LENGTH + 1
    grams = hashes.part(0, slice(0, len(values) - GRAM + 1), slice(GRAM, None))
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    # The first of equal grams counts, wherever the stretch stands.
    chosen = (lowest_in_windows(keys, LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
    at = np.flatnonzero(room[:starts] >= LENGTH)
    new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(chosen[at], prepend=-1) != 0))
    first, n = at[new], np.diff(np.append(new, len(at)))
    last = first + n - 1 + LENGTH
    return first, n, grams[chosen[first]], hashes.part(0, first, last) + n.astype(np.uint64), hashes.part(1, first, last)


def pieces(docs: DataFrame) -> DataFrame:
    """All pieces of all documents: where they stand, their gram, and an id equal for equal pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]
            values = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([len(x) for x in texts])
            for a in range(0, len(values) - LENGTH + 1, CHUNK):
                part = values[a : a + CHUNK + LENGTH - 1]
                places = np.arange(a, a + len(part))
                owner = np.searchsorted(ends, places, "right")
                start, *rest = chunk_pieces(part, ends[owner] - places)
                owner = owner[start]
                start = start + a - np.append(0, ends)[owner]
                yield pa.RecordBatch.from_arrays([
                    batch["doc"].take(pa.array(owner)), batch["text_key"].take(pa.array(owner)), pa.array(start, pa.int32()),
                    pa.array(rest[0], pa.int32()), *[pa.array(x.view(np.int64)) for x in rest[1:]],
                ], ["doc", "text_key", "start", "n", "gram", "id_1", "id_2"])

    return docs.select("doc", "text_key", "text").mapInArrow(cut, PIECES)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)))


def maximal_groups(suffixes: list[bytes], before: list[int], shortest: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(first, end, length) of each group of sorted suffixes whose common prefix can't be extended.

    `before` has what stands before each suffix; equal values mean that the
    group could be extended to the left. The stack holds the open intervals of
    the common-prefix tree: length, first suffix, and what stands before all of
    them, or -1 if that differs.
    """
    stack: list[list[int]] = []
    for i in range(1, len(suffixes) + 1):
        length = common_prefix(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > length:
            depth, first, other = stack.pop()
            left = left if left == other else -1
            if left == -1:
                yield first, i, depth
        if stack and stack[-1][0] == length:
            stack[-1][2] = left if left == stack[-1][2] else -1
        elif length >= shortest:
            stack.append([length, first, left])


def stretch_hashes(values: np.ndarray) -> np.ndarray:
    """A hash of the LENGTH bytes from each byte on."""
    parts = [values[a : a + CHUNK + LENGTH - 1] for a in range(0, len(values) - LENGTH + 1, CHUNK)]
    return np.concatenate([Hashes(x).part(0, slice(0, len(x) - LENGTH + 1), slice(LENGTH, None)) for x in parts])


def repeats_in(texts: list[bytes]) -> list[list[dict]]:
    """For each of some different pieces, the maximal repeats that begin in it: offset, length, group and wider group.

    Each offset is listed with the longest repeat that begins there. It is an
    occurrence of the wider, shorter groups around that one, too.
    """
    values = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(x) for x in texts])
    begins, counts = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + offset
    stretch = stretch_hashes(values)[starts]
    # A maximal repeat begins where equal stretches follow different bytes, or where a piece begins.
    before = np.where(offset == 0, -2 - owner, values[starts - 1])
    order = np.argsort(stretch, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(stretch[order]) != 0))
    varied = np.minimum.reduceat(before[order], edges) != np.maximum.reduceat(before[order], edges)
    chosen = order[np.repeat(varied, np.diff(np.append(edges, len(order))))].tolist()
    suffixes = sorted((texts[owner[i]][offset[i] :], i) for i in chosen)
    places, out = [i for _, i in suffixes], [[] for _ in texts]
    inner: list[tuple[int, int, list[dict]]] = []  # finished groups that no wider one holds so far
    for first, end, length in maximal_groups([x for x, _ in suffixes], before[places].tolist()):
        group, at, own = xxh3_64_intdigest(suffixes[first][0][:length]) - 2**63, end, []
        gaps = []
        while inner and inner[-1][0] >= first:
            begin, stop, members = inner.pop()
            gaps.append((stop, at))
            at = begin
            for member in members:
                member["wider"] = group
        for a, b in [(first, at), *gaps]:
            for i in places[a:b]:
                own.append({"offset": int(offset[i]), "length": length, "group": group, "wider": None})
                out[owner[i]].append(own[-1])
        inner.append((first, end, own))
    return out


def sorted_repeats(pieces: DataFrame) -> DataFrame:
    """The maximal repeats in each of the pieces (gram, id_1, id_2, piece), found among those of its gram."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def found() -> pa.RecordBatch:
            ids = [pa.array(x, pa.int64()) for x in list(zip(*rows))[:3]]
            repeats = pa.array(repeats_in([r[3] for r in rows]), to_arrow_type(REPEATS))
            return pa.RecordBatch.from_arrays([*ids, repeats], ["gram", "id_1", "id_2", "repeats"])

        for batch in batches:
            for row in zip(*[batch[c].to_pylist() for c in ("gram", "id_1", "id_2", "piece")]):
                # All pieces of a gram are looked at together, and small grams in one go.
                if size > PACK and rows[-1][0] != row[0]:
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield found()

    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(search, FOUND)


def counted_repeats(pieces: DataFrame) -> DataFrame:
    """Repeats of LENGTH bytes among the pieces, found by a shuffle of every stretch's hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, piece in enumerate(batch["piece"].to_pylist()):
                hashes, first = Hashes(np.frombuffer(piece, np.uint8)), np.arange(len(piece) - LENGTH + 1)
                same = batch.slice(i, 1).select(["gram", "id_1", "id_2"]).take(pa.array(np.zeros(len(first), np.int64)))
                group, check = [hashes.part(k, first, first + LENGTH).view(np.int64) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(group), pa.array(check), pa.array(first, pa.int32())],
                    ["gram", "id_1", "id_2", "group", "check", "offset"],
                )

    stretches = pieces.mapInArrow(hashed, "gram long, id_1 long, id_2 long, group long, check long, offset int")
    stretches = staged(stretches, "stretches")
    often = staged(stretches.groupBy("group", "check").count().where("count > 1").select("group", "check"), "often")
    found = stretches.join(broadcast_if_small(often, 40), ["group", "check"])
    one = F.struct("offset", F.lit(LENGTH).alias("length"), "group", F.lit(None).cast("long").alias("wider"))
    return found.groupBy("gram", "id_1", "id_2").agg(F.collect_list(one).alias("repeats"))


def with_texts(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """gram, id_1, id_2 and the bytes of each kind of piece, from the document it is listed with."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["wanted"].to_pylist()):
                piece = [text[w["start"] : w["start"] + w["n"] + LENGTH - 1] for w in wanted]
                ids = [pa.array([w[c] for w in wanted], pa.int64()) for c in ("gram", "id_1", "id_2")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(piece, pa.binary())], ["gram", "id_1", "id_2", "piece"])

    wanted = F.collect_list(F.struct("gram", "id_1", "id_2", "at.start", "at.n")).alias("wanted")
    listed = staged(kinds.groupBy(F.col("at.doc").alias("doc"), F.col("at.text_key").alias("text_key")).agg(wanted), "listed")
    chosen = docs.join(broadcast_if_small(listed, 400), ["doc", "text_key"])
    return chosen.select("text", "wanted").mapInArrow(cut, "gram long, id_1 long, id_2 long, piece binary")


def keyed(docs: DataFrame) -> DataFrame:
    """docs with `doc` and `text_key`, which tell rows apart also if doc_id is null or repeated."""
    return docs.withColumns({"doc": F.coalesce("doc_id", F.lit(-1)), "text_key": F.xxhash64("text")})


def repeated_pieces(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where pieces with a shared gram stand, and the maximal repeats in each kind of piece."""
    small_batches(docs.sparkSession)
    found = staged(pieces(docs), "pieces")
    differ = (F.min("id_1") != F.max("id_1")) | (F.min("id_2") != F.max("id_2"))
    grams = found.groupBy("gram").agg(F.count("*").alias("times"), differ.alias("differ")).where("times > 1")
    grams = staged(grams.select("gram", "differ"), "grams")
    shared = staged(found.join(broadcast_if_small(grams, 20), "gram"), "shared")
    kinds = shared.groupBy("gram", "id_1", "id_2", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "text_key", "start", "n")).alias("at")
    )
    kinds = staged(kinds, "kinds")
    whole = kinds.where("copies > 1").select(
        "gram", "id_1", "id_2", F.array(F.struct(
            F.lit(0).alias("offset"), (F.col("at.n") + LENGTH - 1).alias("length"), F.xxhash64("id_1", "id_2").alias("group"),
            F.lit(None).cast("long").alias("wider"),
        )).alias("repeats"),
    )
    varied = kinds.where("differ")
    crowded = staged(varied.groupBy("gram").count().where(F.col("count") > MANY).select("gram"), "crowded")
    crowded = broadcast_if_small(crowded, 16)
    repeats = whole.unionByName(sorted_repeats(with_texts(docs, varied.join(crowded, "gram", "left_anti"))))
    if not crowded.isEmpty():
        repeats = repeats.unionByName(counted_repeats(with_texts(docs, varied.join(crowded, "gram", "left_semi"))))
    return shared, staged(repeats.where(F.size("repeats") > 0), "repeats")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where each repeated string of at least LENGTH bytes stands: doc_id, start, length, group and wider.

    A group is one string. A place is listed with the longest string that is
    repeated from there on; it belongs to the groups that `wider` leads to as
    well, which are shorter strings with more occurrences. Strings much longer
    than LENGTH come as several overlapping ones.
    """
    shared, repeats = repeated_pieces(keyed(docs.select("doc_id", "text")))
    found = shared.join(repeats, ["gram", "id_1", "id_2"]).select("doc", "start", F.inline("repeats"))
    return found.select(
        F.when(F.col("doc") != -1, F.col("doc")).alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "length", "group", "wider"
    ).distinct()


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The runs of bytes that the spans cover."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(last, runs[-1][1])
        else:
            runs.append((first, last))
    return runs


@arrow_udf(SPANS)
def merged_spans(spans: pa.Array) -> pa.Array:
    return pa.array([[{"first": a, "last": b} for a, b in merged(x)] for x in spans.to_pylist()], spans.type)


def without(text: bytes, runs: list[dict] | None) -> bytes:
    """The text without some runs that lie apart."""
    edges = [0, *[x for r in runs or [] for x in (r["first"], r["last"])], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


@arrow_udf(BinaryType())
def kept_bytes(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.array([without(t or b"", r) for t, r in zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist())], pa.binary())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with n_spans and `kept`: the bytes that no string of LENGTH bytes found elsewhere too covers.

    All documents are compared as UTF-8 bytes, and each with itself; what is
    removed is judged on the whole input, so no copy of a repeat stays. A null
    text is empty. A repeated row is a copy like any other. An empty table
    gives no rows.
    """

    rows = keyed(docs.select("doc_id", "text", F.struct("*").alias("row")))
    shared, repeats = repeated_pieces(rows.select("doc", "text_key", "text"))
    ids, bytes_of_spans = ["gram", "id_1", "id_2"], 100 + 40 * F.size("spans")
    spans = F.transform("repeats", lambda r: F.struct(r["offset"].alias("first"), (r["offset"] + r["length"]).alias("last")))
    covered = repeats.select(*ids, merged_spans(spans).alias("spans")).groupBy(ids).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    covered = staged(covered, "covered")
    covered = shared.join(broadcast_if_small(covered, bytes_of_spans), ids).select("doc", "text_key", F.transform("spans", lambda s: F.struct(
        (F.col("start") + s["first"]).alias("first"), (F.col("start") + s["last"]).alias("last")
    )).alias("spans"))
    spans = covered.groupBy("doc", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = staged(spans.select("doc", "text_key", merged_spans("spans").alias("spans")), "spans")
    joined = rows.join(broadcast_if_small(spans, bytes_of_spans), ["doc", "text_key"], "left")
    return joined.select(
        *[F.col("row")[c].alias(c) for c in docs.columns], F.size(F.coalesce("spans", F.array())).cast("long").alias("n_spans"),
        kept_bytes("text", "spans").alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without repeated passages of 400 bytes."""
    docs = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
