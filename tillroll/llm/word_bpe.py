"""Token counts of a word-end BPE, by merging many words' symbols in step."""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.recent import Recent

#: What the tokenizer's file keeps of a text; white space between is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: The longest chunk between white space that a worker remembers, and how many merge together.
CACHE_BYTES, TOGETHER = 64, 50_000
#: Texts whose words are held in memory at a time.
TEXTS = 256
_NO_RANK = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Counter:
    """Counts tokens as the tokenizer in tokenizer_json (a file's content) makes them."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        special = [regex.escape(x["content"]) for x in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.seen = Recent()

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Symbols that survive in each word.

        All words lie in one flat array. Each round finds every word's pair of
        lowest rank and merges it everywhere in that word at once; a finished
        word leaves the array.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out, live = sizes.copy(), np.arange(len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.inner[flat], np.cumsum(sizes)
        symbols[ends - 1] = self.last[flat[ends - 1]]
        while len(live):
            starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            keys = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.full(len(symbols), _NO_RANK)
            ranks[:-1] = np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)
            ranks[starts[1:] - 1] = _NO_RANK
            lowest = np.minimum.reduceat(ranks, starts)
            hit = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            # In a run of overlapping hits ("aaa"), every second one merges, from the left.
            where = np.flatnonzero(hit)
            first = np.ones(len(where), bool)
            first[1:] = np.diff(where) != 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(where)), 0))
            where = where[(np.arange(len(where)) - run) % 2 == 0]
            symbols[where] = self.merged[ranks[where]]
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            sizes = np.add.reduceat(keep, starts, dtype=np.int64)
            out[live] = sizes
            on = (lowest != _NO_RANK) & (sizes > 1)
            symbols = symbols[keep & np.repeat(on, np.diff(np.append(starts, len(keep))))]
            live, sizes = live[on], sizes[on]
        return out

    def count_chunks(self, chunks: list[bytes]) -> np.ndarray:
        """Tokens of chunks that hold no white space between them."""
        counts, owner, words = np.zeros(len(chunks), np.int64), [], []
        for i, chunk in enumerate(chunks):
            text = chunk.decode()
            if "<" in text:
                counts[i] = len(self.special.findall(text))
                parts = self.special.split(text) if counts[i] else [text]
            else:
                parts = [text]
            for part in parts:
                # Lower case letter by letter: a final sigma has no form of its own here.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in WORDS.findall(part):
                    owner.append(i)
                    words.append(word.encode())
        if words:
            counts += np.bincount(owner, self.merge(words), len(chunks)).astype(np.int64)
        return counts

    def count(self, texts: list[bytes]) -> list[int]:
        split = [t.split() for t in texts]
        new = self.seen.absent(set().union(*split))
        for i in range(0, len(new), TOGETHER):
            part = new[i : i + TOGETHER]
            self.seen.update(zip(part, self.count_chunks(part).tolist()))
        counts = [sum(map(self.seen.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > CACHE_BYTES:
                del self.seen[chunk]
        return counts


@lru_cache(maxsize=2)
def counter(tokenizer_json: bytes) -> Counter:
    """A worker keeps its counter, and so what it has seen, from task to task."""
    return Counter(tokenizer_json)


def count_tokens(text: Column, tokenizer_json: bytes) -> Column:
    """Number of tokens of each whole text; a null text has none.

    Special strings inside a text count as one token each; no begin or end
    token is added and nothing is cut off.
    """

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        run, counts = counter(tokenizer_json).count, []
        for i in range(0, len(texts), TEXTS):
            counts += run(texts[i : i + TEXTS].cast(pa.binary()).fill_null(b"").to_pylist())
        return pa.array(counts, pa.int64())

    return n_tokens(text)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """A tokenizer file's content; the folder defaults to the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def token_counts(docs: DataFrame, tokenizer_json: bytes, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than limit."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_json).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
