"""Token ids in binary files whose every token can be read by its position.

Ids are cut into 8-bit chunks. Level 0 holds the low chunk of every id; each
further level holds the next chunk of those ids that need it. A bitmap beside
each level says which ids continue, and a rank directory counts the continuing
ids before each 512-bit block, so that one id takes one look-up per level.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.storage import new_path
from tillroll.llm.word_bpe import TEXTS, read_tokenizer

MAGIC = b"DACS"
_HEAD = struct.Struct("<4sIQQQ")  # magic, levels, bytes after this header, documents, tokens
_BLOCK = 512
#: Distinct chunks the library encodes in one call.
TOGETHER = 10_000
#: Texts whose chunks are encoded together, each distinct one once.
GATHERED_BYTES = 16 << 20


def pack(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: the documents' ids and sizes, then the levels of their tokens' ids."""
    known = np.array([x is not None for x in doc_ids], np.uint8)
    parts = [np.array([x or 0 for x in doc_ids], "<i8").tobytes(), np.array(sizes, "<u8").tobytes(), known.tobytes()]
    levels, rest = 0, ids.astype(np.uint32)
    while levels == 0 or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint64) if len(more) else np.zeros(0, "u8")
        ranks = np.concatenate(([0], np.cumsum(blocks)))[:-1].astype("<u8") if len(blocks) else blocks
        parts += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        rest, levels = rest[more] >> 8, levels + 1
    body = b"".join(parts)
    return _HEAD.pack(MAGIC, levels, len(body), len(doc_ids), len(ids)) + body


class Segment:
    """A packed segment, read in place from a buffer."""

    def __init__(self, buffer: bytes | memoryview, at: int = 0):
        magic, levels, size, docs, self.n_tokens = _HEAD.unpack_from(buffer, at)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at += _HEAD.size
        self.end = at + size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(buffer, kind, n, at)
            at += out.nbytes
            return out

        ids, self.sizes, known = take("<i8", docs), take("<u8", docs).astype(np.int64), take("u1", docs)
        self.doc_ids = [i if k else None for i, k in zip(ids.tolist(), known.tolist())]
        self.levels = []
        for _ in range(levels):
            (n,) = take("<u8", 1).tolist()
            self.levels.append((take("u1", n), take("u1", -(-n // 8)), take("<u8", -(-n // _BLOCK))))

    def token(self, i: int) -> int:
        """The id at position i, without decoding any other."""
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // _BLOCK
            before = np.unpackbits(bits[block * _BLOCK // 8 : (i >> 3) + 1], bitorder="little")[: i - block * _BLOCK]
            i = int(ranks[block]) + int(before.sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        out, at = np.zeros(self.n_tokens, np.uint32), np.arange(self.n_tokens)
        for k, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return out


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a file; Spark's text writer ends each with a line feed."""
    at = 0
    while at < len(content):
        segment = Segment(content, at)
        at = segment.end + 1
        yield segment


def distinct_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Texts cut at white space: each text's first chunk (one more at the end), each chunk's code, and the chunks by code.

    Chunks that the tokenizer reads alike share a code: it lowers case, and cuts
    a comma or full stop from the letter before it. Its special strings are read
    before that, so a chunk with "<" keeps its case.
    """
    texts = pc.replace_substring_regex(texts, r"([0-9A-Za-z])([,.])(\s|$)", r"\1 \2\3")
    split = pc.ascii_split_whitespace(texts)
    spelled = split.flatten().dictionary_encode()
    chunks = spelled.dictionary
    alike = pc.if_else(pc.match_substring(chunks, "<"), chunks, pc.ascii_lower(chunks)).dictionary_encode()
    codes = alike.indices.to_numpy()[spelled.indices.to_numpy()]
    return split.offsets.to_numpy() - split.offsets[0].as_py(), codes, alike.dictionary


def encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all chunks in one row, with each chunk's first place in it and its number of ids.

    The tokenizer drops white space and joins nothing across it, so many chunks
    are encoded as one text. A chunk of plain letters is one word, which stops at
    the first id that ends a word; for the others, the offsets say which chunk an
    id belongs to.
    """
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
    is_word = pc.match_substring_regex(chunks, "^[a-z]+$")
    words, others = chunks.filter(is_word), chunks.filter(pc.invert(is_word))
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), TOGETHER):
        text = " ".join(words[i : i + TOGETHER].to_pylist())
        (coded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids.append(np.array(coded.ids, np.uint32))
        counts.append(np.diff(np.flatnonzero(ends_word[ids[-1]]), prepend=-1))
    for i in range(0, len(others), TOGETHER):
        part = others[i : i + TOGETHER].to_pylist()
        (coded,) = tokenizer.encode_batch([" ".join(part)], add_special_tokens=False)
        starts = np.cumsum([0, *(len(x) + 1 for x in part)])
        first = np.fromiter((start for start, _ in coded.offsets), np.int64, len(coded))
        ids.append(np.array(coded.ids, np.uint32))
        counts.append(np.bincount(np.searchsorted(starts, first, "right") - 1, minlength=len(part)))
    order = np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable")
    lengths, places, count = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64), np.concatenate(counts)
    lengths[order], places[order] = count, np.cumsum(count) - count
    return np.concatenate(ids), places, lengths


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each TEXTS texts in turn: their numbers of ids, and these ids, with end_id after each text."""
    bounds, codes, chunks = distinct_chunks(texts)
    ids, places, lengths = encode_chunks(tokenizer, chunks)
    for i in range(0, len(texts), TEXTS):
        bound = bounds[i : i + TEXTS + 1]
        code = codes[bound[0] : bound[-1]]
        ends = np.concatenate(([0], np.cumsum(lengths[code])))
        found = ids[np.repeat(places[code] - ends[:-1], lengths[code]) + np.arange(ends[-1])]
        stops = ends[bound[1:] - bound[0]]
        yield np.diff(stops, prepend=0) + 1, np.insert(found, stops, end_id)


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of about `size` bytes; a larger batch stays whole."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.Table.from_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int = 2, file_bytes: int = 48 << 20) -> None:
    """Write every document's ids, each followed by end_id, in ascending doc_id order.

    Documents are range-partitioned by doc_id, one file per range of about
    file_bytes of text. A null text gives only the end id; a null doc_id sorts
    first; repeated rows are all written. path must not exist yet.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        for table in gathered(batches, GATHERED_BYTES):
            texts, at = pc.fill_null(table["text"], "").combine_chunks(), 0
            for sizes, ids in encode_texts(tokenizer, texts, end_id):
                segment = pack(table["doc_id"].slice(at, len(sizes)).to_pylist(), sizes, ids)
                at += len(sizes)
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])
            # The worker lives on beside other tasks, which need the memory.
            del table, texts
            pa.default_memory_pool().release_unused()

    ranges = docs.repartitionByRange(total // file_bytes + 1, F.col("doc_id").asc_nulls_first())
    ordered = ranges.sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    stored = ordered.mapInArrow(packed, "segment binary")
    # A binary value written as a string keeps its bytes as they are.
    stored.select(F.col("segment").cast("string")).write.text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, over all files.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                start = 0
                for segment in segments(content.as_buffer()):
                    ids, ends = segment.tokens(), np.cumsum(segment.sizes)
                    sums = [crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), segment.sizes.tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "path": [name] * len(sums), "doc_id": pa.array(segment.doc_ids, pa.int64()),
                        "offset": start + ends - segment.sizes, "n_tokens": segment.sizes, "ids_crc32": sums,
                    })
                    start += segment.n_tokens

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                found = list(segments(content.as_buffer()))
                first = next((s.doc_ids[0] for s in found if s.doc_ids), None)
                yield pa.RecordBatch.from_pydict({
                    "path": [name], "first_id": pa.array([first], pa.int64()), "total": [sum(s.n_tokens for s in found)],
                })

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # One row per file, so a single ordered window over them stays small.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(totals, "path string, first_id long, total long").select(
        "path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")
    )
    rows = files.mapInArrow(documents, "path string, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(bases, "path").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to new files in the shared folder and read them back."""
    path = new_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, read_tokenizer())
    return read_tokens(spark, path)
