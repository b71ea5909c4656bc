"""A hierarchical Pitman-Yor language model, seated by Gibbs sweeps over the whole corpus.

Each word has a restaurant for the words that follow it. Its tables are
customers of one restaurant of all words, whose new tables draw their word from
a spelling model, a hierarchy of restaurants over bytes in which the context of
two bytes has that of one byte as its parent, and that the empty one. Word
pairs and words stay distributed. Only counts over byte triples, which no corpus
can make grow beyond the alphabet, pass through the Spark driver.

A word never seen in training is scored as one event, "a new word", with the
probability that the model leaves for all such words together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from tillroll.llm.grams import mixed
from tillroll.llm.recent import Recent
from tillroll.llm.storage import staged

#: The end of a text is a token whose spelling is empty.
END = b""
#: Symbols of a spelling: the bytes, and one for its edges.
EDGE, SYMBOLS = 256, 257
#: Frequent word pairs whose probabilities every task receives; all others are joined.
FREQUENT = 200_000
STRENGTH = 1.0


def word_counts(docs: DataFrame) -> DataFrame:
    """word (bytes, ASCII in lower case) and n; a task adds up its words before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"].cast(pa.binary()):
                counts.update((text.as_py() or b"").lower().split())
            counts[END] = len(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Ids(Recent):
    """A 64-bit id for each word, the same that Spark's xxhash64 gives."""

    def __missing__(self, word: bytes) -> int:
        found = self.older.get(word)
        if found is None:
            found = xxh64_intdigest(word, 42)
        if len(word) <= 64:
            self.keep(word, found)
        return found


@lru_cache(maxsize=1)
def ids() -> Ids:
    """A worker keeps the ids it has seen from task to task."""
    return Ids()


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of the texts: the id of the word before it, its own, and its text's place.

    The end of a text also stands before its first word.
    """
    found = []
    for text in texts.cast(pa.binary()):
        tokens = [*(text.as_py() or b"").lower().split(), END]
        found.append(np.fromiter(map(ids().__getitem__, tokens), np.uint64, len(tokens)).view(np.int64))
    before = np.concatenate([np.roll(x, 1) for x in found])
    return before, np.concatenate(found), np.repeat(np.arange(len(found)), list(map(len, found)))


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of ids."""
    return mixed(mixed(before.view(np.uint64)) + word.view(np.uint64))


def pair_counts(docs: DataFrame) -> DataFrame:
    """before, word (ids) and n, how often they follow each other in texts not held out, for every pair of any text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                before, word, owner = word_pairs(batch["text"])
                learnt = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
                _, first, place = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
                n = np.bincount(place, learnt[owner]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"before": before[first], "word": word[first], "n": n})

    found = docs.select("text", "held_out").mapInArrow(count, "before long, word long, n long")
    return found.groupBy("before", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish occupy, seated one after another.

    pull is (strength + discount * tables in the restaurant) * the parent's
    probability of the dish. Early customers are seated singly; later ones in
    groups of a twentieth of those already there, within which the chance of a
    new table is held.
    """
    tables = np.minimum(customers, 1)
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        group = np.minimum(max(1, seated // 20), customers[live] - seated)
        fresh = pull[live] / (pull[live] + seated - discount * tables[live])
        tables[live] += rng.binomial(group, np.clip(fresh, 0, 1))
        seated += max(1, seated // 20)
        live = live[customers[live] > seated]
    return tables


def discount_of(customers: np.ndarray) -> float:
    """The discount that counts of one and two suggest."""
    once, twice = (customers == 1).sum(), (customers == 2).sum()
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


class Spelling:
    """Byte restaurants for contexts of two, one and no bytes.

    triples holds codes (a * SYMBOLS + b) * SYMBOLS + c in ascending order, and
    customers how often c followed a and b. Every table of a restaurant is a
    customer of its parent.
    """

    def __init__(self, triples: np.ndarray, customers: np.ndarray, rng: np.random.Generator, sweeps: int = 5):
        keys = [np.unique(triples % SYMBOLS), np.unique(triples % SYMBOLS**2), triples]
        place = [np.unique(k // SYMBOLS, return_inverse=True)[1] for k in keys]
        up = [None, *(np.searchsorted(keys[k - 1], keys[k] % SYMBOLS**k) for k in (1, 2))]
        counts, tables = [None, None, customers], [np.ones(len(k), np.int64) for k in keys]
        direct, fresh = [None] * 3, [None] * 3
        chances = [np.full(len(k), 1 / SYMBOLS) for k in keys]
        for _ in range(sweeps):
            for k in (2, 1, 0):
                if k < 2:
                    counts[k] = np.bincount(up[k + 1], tables[k + 1]).astype(np.int64)
                discount = discount_of(counts[k])
                parent = chances[k - 1][up[k]] if k else 1 / SYMBOLS
                held = np.bincount(place[k], tables[k])
                tables[k] = seat(counts[k], (STRENGTH + discount * held[place[k]]) * parent, discount, rng)
                total = np.bincount(place[k], counts[k]) + STRENGTH
                direct[k] = (counts[k] - discount * tables[k]) / total[place[k]]
                fresh[k] = (STRENGTH + discount * np.bincount(place[k], tables[k])) / total
            for k in (0, 1, 2):
                parent = chances[k - 1][up[k]] if k else 1 / SYMBOLS
                chances[k] = direct[k] + fresh[k][place[k]] * parent
        self.triples, self.log_chances = triples, np.log(chances[2])

    def log_words(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log probability of each word, whose codes begin at starts; all its triples were seen."""
        return np.add.reduceat(self.log_chances[np.searchsorted(self.triples, codes)], starts)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The triples that spell the words, edges included, and where each word begins."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = np.full(sizes.sum() + 3 * len(words), EDGE, np.int64)
    first = np.cumsum(sizes + 3) - sizes - 3
    inside = np.arange(sizes.sum()) + np.repeat(3 * np.arange(len(words)) + 2, sizes)
    symbols[inside] = np.frombuffer(b"".join(words), np.uint8)
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    within = np.ones(len(codes), bool)
    within[first[1:] - 1] = within[first[1:] - 2] = False
    return codes[within], np.cumsum(sizes + 1) - sizes - 1


@dataclass(frozen=True)
class Sample:
    """One Gibbs sample: how words were seated, and the model that this left."""

    number: int
    before: Sample | None
    tables: int
    spelling: Spelling

    def seats(self, words: list[bytes], counts: np.ndarray, codes: np.ndarray, starts: np.ndarray, discount: float) -> np.ndarray:
        """Tables of each word in this sample; the same words always get the same."""
        if self.before is None:
            return np.minimum(counts, 1)
        pull = (STRENGTH + discount * self.before.tables) * np.exp(self.before.spelling.log_words(codes, starts))
        rng = np.random.default_rng([self.number, xxh3_64_intdigest(words[0])])
        return seat(counts, pull, discount, rng)


def next_sample(words: DataFrame, before: Sample | None, discount: float) -> Sample:
    """Seat every word given the model before, and refit the spelling model to the tables."""
    number = before.number + 1 if before else 0
    forgotten = before and Sample(before.number, None, before.tables, before.spelling)
    now = Sample(number, forgotten, 0, None)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spellings = batch["word"].to_pylist()
            if spellings:
                codes, starts = spelled(spellings)
                held = now.seats(spellings, batch["n"].to_numpy(), codes, starts, discount)
                keys, place = np.unique(codes, return_inverse=True)
                sums = np.bincount(place, np.repeat(held, np.diff(np.append(starts, len(codes)))))
                yield pa.RecordBatch.from_pydict({"code": [*keys, -1], "n": [*sums.astype(np.int64), held.sum()]})

    found = words.mapInArrow(tables, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = found.toPandas().sort_values("code")
    codes, sums = found["code"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    return Sample(number, forgotten, int(sums[0]), Spelling(codes[1:], sums[1:], np.random.default_rng(number)))


def word_scores(words: DataFrame, samples: list[Sample], total: int, discount: float) -> DataFrame:
    """words with log10 of their predictive probability, averaged over the samples."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spellings, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
            if not spellings:
                continue
            codes, starts = spelled(spellings)
            logs = []
            for sample in samples:
                tables = sample.seats(spellings, counts, codes, starts, discount)
                fresh = np.log(STRENGTH + discount * sample.tables) + sample.spelling.log_words(codes, starts)
                logs.append(np.logaddexp(np.log(counts - discount * tables), fresh) - np.log(total + STRENGTH))
            mean = np.logaddexp.reduce(logs) - np.log(len(samples))
            yield batch.append_column("score", pa.array(mean / np.log(10)))

    return words.mapInArrow(score, StructType([*words.schema.fields]).add("score", "double"))


def discount_in(counts: DataFrame) -> float:
    """The discount that the counts n of one and two suggest."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def fit_words(words: DataFrame, burn_in: int = 2, samples: int = 3) -> DataFrame:
    """words with their scores in the restaurant of all words, where each has n customers."""
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    discount, chain = discount_in(words), [None]
    for _ in range(burn_in + samples if types else 0):
        chain.append(next_sample(words, chain[-1], discount))
    return staged(word_scores(words, chain[-samples:], total, discount), "scores")


def with_tables(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """words with n, the tables that serve them after any word, and held, the tables of their own restaurant."""
    sides = pairs.where("tables > 0").selectExpr("stack(2, word, tables, 0L, before, 0L, tables) AS (id, n, held)")
    return staged(words.join(sides.groupBy("id").agg(F.sum("n").alias("n"), F.sum("held").alias("held")), "id"), "words")


def in_context(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """pairs with what words has of both: times and word_score of the word, followed and held of the one before."""
    own = words.select(F.col("id").alias("word"), "times", F.col("score").alias("word_score"))
    context = words.select(F.col("id").alias("before"), F.col("times").alias("followed"), "held")
    return pairs.join(own, "word", "left").join(context, "before", "left")


def seated_pairs(pairs: DataFrame, words: DataFrame, discount: float, sweep: int) -> DataFrame:
    """pairs seen more than once, with their tables seated anew."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                before, word, n, score, held = (batch[x].to_numpy() for x in ("before", "word", "n", "word_score", "held"))
                rng = np.random.default_rng([sweep, int(pair_keys(before[:1], word[:1])[0])])
                held = seat(n, (STRENGTH + discount * held) * 10.0**score, discount, rng)
                yield pa.RecordBatch.from_pydict({"before": before, "word": word, "n": n, "tables": held})

    known = in_context(pairs.where("n > 1"), words).select("before", "word", "n", "word_score", "held")
    return staged(known.mapInArrow(tables, "before long, word long, n long, tables long"), "seated")


def fit(docs: DataFrame, sweeps: int = 2) -> tuple[DataFrame, int, int]:
    """Learn from the rows not held out: the scores of all word pairs in docs, and the numbers of tokens and types.

    Every pair begins with one table. Each sweep seats the pairs given the
    restaurant of all words, and then that restaurant given their tables.
    """
    counted = staged(word_counts(docs.where("NOT held_out")), "counts")
    total, types = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = counted.select("word", F.xxhash64("word").alias("id"), F.col("n").alias("times"))
    pairs = staged(pair_counts(docs), "pairs")
    discount = discount_in(pairs)
    seated = pairs.withColumn("tables", F.least("n", F.lit(1)))
    single = seated.where("n < 2")
    words = fit_words(with_tables(vocabulary, seated))
    for sweep in range(sweeps):
        seated = single.unionByName(seated_pairs(pairs, words, discount, sweep))
        words = fit_words(with_tables(vocabulary, seated))
    new_word = max(1e-12, 1 - (words.agg(F.sum(F.pow(10.0, "score"))).first()[0] or 0))
    followed, held, times = (F.coalesce(x, F.lit(0)) for x in ("followed", "held", "times"))
    parent = F.coalesce(F.pow(10.0, "word_score"), F.lit(new_word))
    chance = (F.col("n") - discount * F.col("tables") + (STRENGTH + discount * held) * parent) / (followed + STRENGTH)
    scored = in_context(seated, words).select(
        "before", "word", "n", (times > 0).cast("long").alias("known"),
        (F.log10(times + 1) - float(np.log10(total + types + 1))).alias("base"), F.log10(chance).alias("pair_score"),
    )
    return staged(scored, "pair-scores"), total, types


def frequent_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs above the lowest count that leaves at most FREQUENT of them."""
    by_count = pairs.where("n > 0").groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fitting = by_count["n"][by_count["count"].cumsum() <= FREQUENT]
    return pairs.where(F.col("n") >= (int(fitting.min()) if len(fitting) else 1 << 62))


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text, held_out): its tokens and log10 probabilities.

    Learns from the rows that are not held out. Frequent word pairs are looked
    up where the text is; all others are joined to the table of pairs. A null
    text has only its end; repeated rows are learnt from and scored one by one.
    """
    pairs, total, _ = fit(docs)
    frequent = frequent_pairs(pairs).toPandas()
    keys = pair_keys(frequent["before"].to_numpy(np.int64), frequent["word"].to_numpy(np.int64))
    order = np.argsort(keys)
    values = [frequent[x].to_numpy(float)[order] for x in ("known", "base", "pair_score")]
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], values))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = shared.value
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                before, word, owner = word_pairs(part["text"])
                found, size = pair_keys(before, word), len(part)
                at = np.searchsorted(keys, found)
                hit = at < len(keys)
                hit[hit] = keys[at[hit]] == found[hit]
                known, base, score = (np.bincount(owner[hit], x[at[hit]], size) for x in values)
                sums = [np.bincount(owner, minlength=size), known.astype(np.int64), base, score]
                # A text's own row counts no pair; its number in place of ids lets it land anywhere.
                row, rest = part["row"].to_numpy(), np.flatnonzero(~hit)
                pair = [np.append(row, x[rest]) for x in (before, word)]
                times = np.append(np.zeros(size, np.int64), np.ones(len(rest), np.int64))
                columns = part.select(["row", "doc_id", "held_out"]).take(pa.array(np.append(np.arange(size), owner[rest]))).columns
                columns += [pa.array(np.append(x, np.zeros(len(rest), x.dtype))) for x in sums]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, pair), pa.array(times)], parts.names)

    parts = StructType.fromDDL(
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "before long, word long, times long"
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(look_up, parts)
    joined = rows.join(pairs.drop("n"), ["before", "word"], "left")

    def both(looked_up: str, joined_value: str) -> Column:
        return F.sum(F.col(looked_up) + F.when(F.col("times") > 0, F.col(joined_value)).otherwise(0)).alias(looked_up)

    return joined.groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), both("n_known", "known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base_score", "base"), both("score", "pair_score"),
    ).drop("row")


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token of training and of held-out texts."""
    return scores.groupBy("held_out").agg(F.pow(10.0, -F.sum("score") / F.sum("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one in seven, chosen by its id, is held out of the learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
