"""Byte-level BPE: texts to token ids and back, with a segment tree per pre-token."""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.recent import Recent

#: How the rank files expect a text to be cut before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The longest pre-token that a worker remembers.
CACHE_CHARS = 64
#: Children of each node of the segment tree.
FAN = 32
_NO_RANK = 1 << 31
_NO_PAIR = _NO_RANK << 32


def merge_ranks(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token.

    The leaves of a segment tree stand for byte positions. Each holds, for the
    pair that starts there, its rank and its position in one integer, and each
    node the least of its children, so that the root gives the leftmost pair of
    lowest rank. A merge updates the leaves of three live neighbours.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank = len(piece), ranks.get
    leaves = [rank(piece[i : i + 2], _NO_RANK) << 32 | i for i in range(n - 1)]
    leaves.append(_NO_PAIR)
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    root = levels[-1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # The rank of a merged pair is its token id.
    ids = [ranks[piece[i : i + 1]] for i in range(n)]
    while (best := min(root)) < _NO_PAIR:
        start = best & 0xFFFFFFFF
        ids[start] = best >> 32
        gone = after[start]
        stop = after[start] = after[gone]
        before[stop] = last = start
        ids[gone] = -1
        leaves[gone] = _NO_PAIR
        leaves[start] = rank(piece[start : after[stop]], _NO_RANK) << 32 | start if stop < n else _NO_PAIR
        if start:
            last = before[start]
            leaves[last] = rank(piece[last:stop], _NO_RANK) << 32 | last
        if root is not leaves:
            for i in (gone, start, last):
                for below, level in zip(levels, levels[1:]):
                    i //= FAN
                    level[i] = min(below[i * FAN : i * FAN + FAN])
    return [i for i in ids if i >= 0]


class Codec(Recent):
    """Packed ids (little-endian unsigned 32-bit) of each pre-token seen so far."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, i in self.ranks.items():
            self.tokens[i] = token

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = merge_ranks(piece.encode(), self.ranks)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHE_CHARS:
            self.keep(piece, packed)
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, remembered: int = Recent.limit) -> Codec:
    """A worker keeps its codec, and so what it has seen, from task to task."""
    made = Codec(rank_file)
    made.limit = remembered
    return made


def encode(text: Column, rank_file: bytes) -> Column:
    """Ids of each text as packed little-endian unsigned 32-bit integers; a null text is empty.

    rank_file is the content of a .tiktoken file. Special tokens are not
    recognised: their strings are ordinary text.
    """

    @arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        run = codec(rank_file).encode
        return pa.array([run(t.as_py() or "") for t in texts], pa.binary())

    return packed_ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed ids stand for; null ids give no bytes."""

    @arrow_udf("binary")
    def text_bytes(packed: pa.Array) -> pa.Array:
        run = codec(rank_file).decode
        return pa.array([run(x.as_py() or b"") for x in packed], pa.binary())

    return text_bytes(ids)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file's content; the folder defaults to the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def round_trip(text: Column, rank_file: bytes, remembered: int = Recent.limit) -> Column:
    """Struct of each text's ids, as encode gives them, and of what decode makes of these ids."""

    @arrow_udf("ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        run = codec(rank_file, remembered)
        ids = [run.encode(t.as_py() or "") for t in texts]
        decoded = pa.array(map(run.decode, ids), pa.binary())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    return both(text)


def encoded_documents(docs: DataFrame, rank_file: bytes, remembered: int = Recent.limit) -> DataFrame:
    """Per document: doc_id, n_tokens, ids (packed) and decoded (the bytes the ids give back).

    A worker remembers about `remembered` to twice as many pre-tokens: more
    take memory and save time.
    """
    coded = docs.select("doc_id", round_trip(F.col("text"), rank_file, remembered).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"), "ids", "decoded")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; one row of digests per document."""
    coded = encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks(), remembered=100_000)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
