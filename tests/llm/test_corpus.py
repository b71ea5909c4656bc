"""Corpus tools against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import os
from base64 import b64decode, b32encode
from collections import Counter
from hashlib import sha1
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    byte_bpe, decontaminate, host_quality, license_scan, near_duplicates, pitman_yor, shards, token_store, warc, word_bpe,
)

ODD_TEXTS = [
    None, "", " \n ", "a", "The cat's 12 hats.", "aaaaaaaaaaaaaaaaaaaaaaa" * 40, "Été ΣΑΣ naïve 漢字漢字 <|endoftext|> x", "#*$ | &",
    "one two three four five " * 30, "é   　 tail  ", "Released under the MIT License. Apache License, Version 2.0",
]
SCHEMA = "doc_id long, text string, source string, ids string, host string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated texts, and extra columns whose names clash."""
    rows = [(i, t, ["a", "b", None][i % 3], "own", "own") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(df) -> dict:
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def tiktoken_peer(ranks: bytes) -> tiktoken.Encoding:
    table = {b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=table, special_tokens={})


def test_byte_bpe_equals_tiktoken(odd, empty):
    ranks = byte_bpe.read_ranks()
    peer = tiktoken_peer(ranks)
    known = texts(odd)
    rows = byte_bpe.encoded_documents(odd, ranks).collect()
    assert len(rows) == len(known)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == peer.encode_ordinary(known[r.doc_id])
        assert bytes(r.decoded).decode() == known[r.doc_id]
    assert byte_bpe.encoded_documents(empty, ranks).count() == 0


def test_pre_tokens_of_every_length_equal_tiktoken():
    ranks = byte_bpe.read_ranks()
    peer, run = tiktoken_peer(ranks), byte_bpe.Codec(ranks)
    letters = "".join(np.random.default_rng(6).choice(list("etaoinshr"), 1100))
    for n in range(1, 1101):
        for text in (letters[:n], "a" * n, "漢" * (n // 3)):
            assert np.frombuffer(run.encode(text), "<u4").tolist() == peer.encode_ordinary(text), (n, text[:1])


def test_word_counts_and_files_equal_the_tokenizers_library(spark, odd, empty, tmp_path):
    spec = word_bpe.read_tokenizer()
    peer, known = Tokenizer.from_buffer(spec), texts(odd)
    ids = {k: peer.encode(t, add_special_tokens=False).ids for k, t in known.items()}
    assert {r.doc_id: r.n_tokens for r in word_bpe.token_counts(odd, spec).collect()} == {k: len(x) for k, x in ids.items()}
    token_store.write_tokens(odd, f"{tmp_path}/tokens", spec)
    start = 0
    for r in token_store.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        own = np.array(ids[r.doc_id] + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(own), crc32(own.tobytes()))
        start += len(own)
    token_store.write_tokens(empty, f"{tmp_path}/none", spec)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_any_token_can_be_read_by_itself():
    ids = np.random.default_rng(3).integers(0, 1 << 17, 3000) >> np.random.default_rng(4).integers(0, 17, 3000)
    segment = token_store.Segment(token_store.pack([5, None], [1000, 2000], ids))
    assert segment.doc_ids == [5, None] and segment.tokens().tolist() == ids.tolist()
    assert [segment.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()


def test_shards_are_even_gapless_and_keep_groups(spark, odd, empty):
    rows = [(i, "x" * (i % 97) + str(i % 400), None, "", "") for i in range(4000)] + [(9000 + i, "hot " * 20, None, "", "") for i in range(2000)]
    placed = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), 10).select("doc.*", "size", "shard", "slot").toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(placed) == 6000 and len(sums) == 10 and sums.max() < 1.05 * sums.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in placed.groupby("shard").slot)
    spread = placed.groupby("text").shard.nunique()
    assert spread.drop("hot " * 20).max() == 1
    assert shards.shard_documents(odd, 4).count() == len(ODD_TEXTS) * 2
    assert shards.shard_documents(empty, 4).count() == 0


def test_quality_rules_spare_clean_documents_on_bad_hosts(spark, odd, empty):
    clean = "each of these words is here only once so nothing in this text repeats"
    junk = clean + " #"
    rows = [(i, junk, "bad", "", "") for i in range(200)] + [(500, clean, "bad", "", ""), (501, junk, "good", "", "")]
    rows += [(600 + i, clean, "good", "", "") for i in range(200)] + [(900, clean, None, "", "")]
    kept = {r.doc_id for r in host_quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {500, 501, 900, *range(600, 800)}
    report = {r.doc_id: r for r in host_quality.quality_report(odd).collect()}
    assert report[0].base_failed and report[8].n_repeat_words == 150 and report[7].n_symbols == 5
    assert host_quality.keep_good(odd).columns == odd.columns and host_quality.keep_good(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    rng = np.random.default_rng(1)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 80)] for _ in range(30)]
    made = []
    for i in range(700):
        words = list(base[0] if i < 550 else base[i % 30])
        for _ in range(int(rng.integers(0, 4))):
            words[int(rng.integers(0, 80))] = f"e{rng.integers(0, 9)}"
        made.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None, "", "") for i, t in enumerate(made)], SCHEMA)
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for t in made]
    links, root = Counter(), list(range(700))
    for a in range(700):
        for b in range(a):
            n = len(sets[a] & sets[b])
            if n >= 0.8 * (len(sets[a]) + len(sets[b]) - n):
                links.update((a, b))
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicates.similar_groups(docs).collect()}
    assert [found[i][0] for i in range(700)] == root
    # MinHash bands miss a pair near the threshold once in about a thousand times.
    assert sum(n for _, n in found.values()) >= 0.998 * sum(links.values())
    alone = near_duplicates.similar_groups(odd).where("doc_id IN (0, 1, 2)").collect()
    assert {(r.group_id == r.doc_id, r.n_links) for r in alone} == {(True, 0)}
    assert near_duplicates.keep_one_per_group(empty).count() == 0


def test_changed_numbers_and_names_still_leak(spark, odd, empty):
    item = "If Maria buys 12 red apples and gives 5 of them to Peter how many red apples does Maria have left after that day"
    same = item.replace("Maria", "Anna").replace("12", "40").replace("Peter", "Omar")
    mixed = item.replace("Maria", "Anna", 1).replace("12", "40")
    other = "If it rains again tomorrow then nobody will want to walk to the market and buy apples for the children at home"
    docs = spark.createDataFrame([(i, "Some words first. " + t, None, "", "") for i, t in enumerate([item, same, mixed, other])], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, other)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found[0, 7] is False and found[1, 7] is True and (3, 7) not in found and (2, 7) not in found
    assert decontaminate.drop_leaks(odd, bench).columns == odd.columns
    assert decontaminate.find_leaks(empty, bench).count() == 0


def test_short_items_leak_into_longer_documents(spark):
    texts = ["Many pupils know this one. What is the capital of France? It is an old city.", "It is the capital of a large and old country."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name this old river")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.first_word, r.changed) for r in found] == [(0, 1, 1.0, 5, False)]


def test_changed_names_that_begin_sentences_still_leak(spark):
    item = "Tom has 5 apples. Tom eats 2 apples. Tom buys 4 pears."
    texts = [item, item.replace("Tom", "Ann"), item.replace("Tom", "Ann", 2), "Paris is the capital of France."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "What is the capital of France?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(0, 1): (1.0, False), (1, 1): (1.0, True)}


def test_licenses(spark, odd, empty):
    found = {r.doc_id: r for r in license_scan.scan(odd).collect()}
    assert len(found) == 2 * len(ODD_TEXTS)
    assert (found[10].labels, found[10].n_base, found[10].first_word, found[10].last_word) == ("apache-2,mit", 2, 1, 5)
    assert (found[0].n_words, found[0].labels, found[0].first_word) == (0, "", None)
    long = license_scan.WORDINGS["mit"].replace("granted", "freely granted").replace("charge", "cost")
    texts = [(1, long), (2, "cc by nc cc by nc"), (3, "gnu general public license version 3")]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (found[1].base_labels, found[1].labels, found[2].n_base, found[3].labels) == ("", "mit", 2, "gpl-3")
    assert license_scan.scan(empty).count() == 0


def test_licenses_of_usual_file_headers(spark):
    header = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""
    texts = [header, header.replace("version 2", "version 3"), header.replace("either ", ""), header.replace("General", "Lesser General")]
    found = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "gpl-2", 1: "gpl-3", 2: "gpl-2", 3: "lgpl"}


def test_language_model_beats_add_one_on_held_out_texts(spark, empty):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(3000)])
    rows = [(i, " ".join(words[np.minimum(rng.zipf(1.4, 40), 3000) - 1]), i % 5 == 0) for i in range(400)] + [(None, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scored = pitman_yor.score_texts(docs).toPandas()
    held = scored[scored.held_out]
    assert len(scored) == 401 and held.score.sum() > held.base_score.sum() and (scored.score < 0).all()
    assert scored.train_tokens.iloc[0] == 320 * 41 + 1 and pitman_yor.perplexity(pitman_yor.score_texts(docs)).count() == 2
    assert pitman_yor.score_texts(docs.limit(0)).count() == 0


def test_language_model_knows_the_word_before(spark):
    rng, words = np.random.default_rng(8), [f"w{i}" for i in range(50)]
    # Each word is followed by the next one, so only the order tells a text from its shuffled words.
    made = [[words[(int(start) + k) % 50] for k in range(30)] for start in rng.integers(0, 50, 300)]
    rows = [(i, " ".join(x), i % 5 == 0) for i, x in enumerate(made)]
    rows += [(1000 + i, " ".join(rng.permutation(made[i])), True) for i in range(0, 300, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(docs).collect()}
    assert all(scores[i] > scores[1000 + i] + 10 for i in range(0, 300, 5))
    # After "a", the texts hold each known word, the end, and one new word: all that can follow.
    few = [(1, "a b a c", False), (2, "a a b c", True), (3, "c c a", True), (4, "a new", True)]
    chances, _, _ = pitman_yor.fit(spark.createDataFrame(few, "doc_id long, text string, held_out boolean"))
    after = chances.where(chances.before == F.xxhash64(F.lit(b"a"))).agg(F.count("*"), F.sum(F.pow(10.0, "pair_score"))).first()
    assert after[0] == 5 and after[1] == pytest.approx(1)


def test_archives(spark, tmp_path):
    pages = [(3, "http://a/", "same\r\n\r\nbody"), (1, "http://b/ c", "same\r\n\r\nbody"), (2, None, None), (4, "u", ""), (None, "u", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), None: ("response", None)
    }
    digest = b32encode(sha1(b"same\r\n\r\nbody").digest()).decode()
    assert (found[3].payload_bytes, found[3].payload_digest, found[None].payload_bytes) == (12, digest, 2)


def test_archive_files_are_cut_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 20)
    pages = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS page_id", "'http://a/' AS url", "concat(id, repeat('x', IF(id % 100 = 0, 200000, 50))) AS html", "id AS payload"
    )
    warc.write_archives(pages, f"{tmp_path}/warc")
    sizes = [f.stat().st_size for f in (tmp_path / "warc").glob("*.txt")]
    assert sum(sizes) > 8_000_000 and max(sizes) < 1.2 * (1 << 20) and len(sizes) < 15
    found = warc.read_archives(spark, f"{tmp_path}/warc")
    assert found.count() == found.select("page_id").distinct().count() == 4000
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_pipeline_runs_over_all_stages(spark):
    assert corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").count() > 50
