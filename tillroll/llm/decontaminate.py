"""Benchmark items found in documents, also with other numbers, names and units.

Texts and items become sequences of plain words and typed placeholders. Windows
of that template are joined by hash, and a match counts only where each value of
the item stands for one value of the document throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.grams import mixed, runs
from tillroll.llm.recent import Recent
from tillroll.llm.storage import broadcast_if_small, staged

WINDOW = 8
#: A window with fewer plain words keeps its values, as its template would fit almost anything.
MIN_PLAIN = 4
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Bits of the filter that rules out most windows before the join.
FILTER_BITS = 24
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g gram grams kg kilogram kilograms lb lbs pound "
    "pounds oz ounce ounces ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour "
    "hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh".split()
)
#: Words that are capitalised only for their place in a sentence, not as names.
OPENERS = frozenset(
    "a an the this that these those i he she it we you they his her its our your their my if when while after before as at by for "
    "from in of on to with and but or so then what who whose which where why how is are was were do does did can could will would "
    "there each every all some no not".split()
)
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’‚…–—·¿¡"
_NUMBER = re.compile(r"\d+(?:[.,:/]\d+)*")
_PLAIN, _NUMBER_KIND, _UNIT, _CAPITAL = range(4)
_KIND, _END, _VALUE = np.uint64(61), np.uint64(63), np.uint64((1 << 61) - 1)


class Codes(Recent):
    """For each chunk between white space: a 61-bit hash, its kind, and whether it ends a sentence."""

    def __missing__(self, chunk: str) -> int:
        code = self.older.get(chunk)
        if code is None:
            code = self.code(chunk)
        if len(chunk) <= 64:
            self.keep(chunk, code)
        return code

    @staticmethod
    def code(chunk: str) -> int:
        core = chunk.strip(_MARKS)
        if not core:
            return 0
        kind, word = _PLAIN, core.lower()
        if core[0].isdigit() and _NUMBER.fullmatch(core):
            kind = _NUMBER_KIND
        elif word in UNITS:
            kind = _UNIT
        elif core[0].isupper() and core[1:] == core[1:].lower() and word not in OPENERS:
            kind = _CAPITAL
        return xxh3_64_intdigest(word.encode()) >> 3 | kind << 61 | (chunk[-1] in ".!?:\"'”»)") << 63


@lru_cache(maxsize=1)
def codes() -> Codes:
    """A worker keeps the codes it has seen from task to task."""
    return Codes()


def template_windows(text: str | None, lengths: list[int] | None = None) -> Iterator[tuple]:
    """For each window length, once or twice: length, loose, window starts, their hashes, all values, which are placeholders.

    Without lengths, a text with fewer words than a window is one window of all
    its words. A capitalised word within a sentence is a name; one that begins a
    sentence may be, so windows with such words have a second, loose hash in
    which these are placeholders too.
    """
    chunks = (text or "").split()
    found = np.fromiter(map(codes().__getitem__, chunks), np.uint64, len(chunks))
    found = found[found != 0]
    values, kinds = found & _VALUE, found >> _KIND & np.uint64(3)
    begins = np.ones(len(found), bool)
    begins[1:] = found[:-1] >> _END == 1
    first = (kinds == _CAPITAL) & begins
    for length in lengths or [min(WINDOW, len(found))]:
        if not 0 < length <= len(found):
            continue
        for loose, slots in enumerate([kinds != _PLAIN] if not first.any() else [(kinds != _PLAIN) & ~first, kinds != _PLAIN]):
            windows = runs(np.where(slots, kinds, values), length)
            at = np.arange(len(windows))
            if slots.any():
                vague = length - np.convolve(slots, np.ones(length, int), "valid") < MIN_PLAIN
                if loose:
                    at = np.flatnonzero(~vague & (np.convolve(first, np.ones(length, int), "valid") > 0))
                else:
                    windows = np.where(vague, runs(values, length), windows)
            yield length, bool(loose), at, mixed(windows[at] ^ np.uint64(length)), values, slots


def _found_windows(text: str | None, chosen: np.ndarray | None = None, lengths: list[int] | None = None) -> list[dict]:
    """Windows of a text; chosen is a packed bit for each leading part of a hash, set where items have windows."""
    found = []
    for length, loose, at, windows, values, slots in template_windows(text, lengths):
        if chosen is not None:
            part = (windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = np.flatnonzero(chosen[part >> 3] >> (7 - (part & 7)) & 1)
            at, windows = at[hit], windows[hit]
        values = values.astype(np.int64)
        found += [
            {"at": i, "hash": h, "length": length, "loose": loose, "values": values[i : i + length][slots[i : i + length]].tolist()}
            for i, h in zip(at.tolist(), windows.view(np.int64).tolist())
        ]
    return found


def windows_of(rows: DataFrame, key: str, chosen: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """Windows of each text as (key, at, hash, length, loose, values); only those the filter lets through."""
    kinds = pa.struct({"at": pa.int64(), "hash": pa.int64(), "length": pa.int64(), "loose": pa.bool_(), "values": pa.list_(pa.int64())}.items())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [_found_windows(x.as_py(), chosen, lengths) for x in part["text"]]
                owner = np.repeat(np.arange(len(part)), [len(x) for x in found])
                flat = pa.array([y for x in found for y in x], kinds)
                yield pa.RecordBatch.from_arrays(
                    [part[key].take(pa.array(owner, pa.int64())), *flat.flatten()], [key, "at", "hash", "length", "loose", "values"]
                )

    return rows.select(key, "text").mapInArrow(cut, f"{key} long, at long, hash long, length long, loose boolean, values array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    coverage is the share of the item's windows that the document holds,
    first_word and last_word where they start, and changed whether a number,
    name or unit differs from the item's. Texts or items that are null or have
    no words match nothing; rows without id are left out; repeated rows count once.
    """
    items = staged(windows_of(benchmark.where("item_id IS NOT NULL"), "item_id"), "items")
    # At most one number per bit of the filter reaches the driver, however large the benchmark.
    bucket = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    marks = np.zeros(1 << FILTER_BITS, np.uint8)
    marks[items.select(bucket.alias("x")).distinct().toPandas()["x"].to_numpy(np.int64)] = 1
    # Items shorter than a window are one window of their own length, so documents are cut to these lengths too.
    lengths = [x["length"] for x in items.select("length").distinct().collect()]
    found = windows_of(docs.where("doc_id IS NOT NULL"), "doc_id", np.packbits(marks), lengths or [WINDOW]).drop("length")
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))
    known = items.drop("length").withColumnsRenamed({"at": "item_at", "values": "item_values", "loose": "item_loose"}).join(sizes, "item_id")
    pairs = found.join(broadcast_if_small(staged(known, "windows"), 120), "hash")
    pairs = pairs.where(F.size("values") == F.size("item_values"))
    # Words that begin a sentence are first taken as they are, and then as names, each time with all windows that fit.
    readings = F.when(F.col("loose") | F.col("item_loose"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    pairs = pairs.withColumn("reading", F.explode(readings))
    diagonals = pairs.groupBy("doc_id", "item_id", "n_windows", "reading", (F.col("at") - F.col("item_at")).alias("diagonal")).agg(
        F.collect_set("item_at").alias("held"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "values")))).alias("slots"),
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item_values")))
    changed = F.exists("slots", lambda x: x["item_values"] != x["values"])
    leaks = diagonals.where(consistent).groupBy("doc_id", "item_id", "n_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("held")))).alias("n_held"),
        F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min(changed).alias("changed"),
    )
    coverage = F.col("n_held") / F.col("n_windows")
    return leaks.select("doc_id", "item_id", coverage.alias("coverage"), "first_word", "last_word", "changed").where(
        F.col("coverage") >= COVERAGE
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that hold a benchmark item."""
    leaked = staged(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(broadcast_if_small(leaked, 16), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
