"""License labels found by matching word trigrams against license wordings along diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license by themselves, wherever their words follow each other.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Wordings that are recognised also with small changes.
WORDINGS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction",
    "apache-2": "unless required by applicable law or agreed to in writing software distributed under the license "
    "is distributed on an as is basis without warranties or conditions of any kind",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "gpl-2": "gnu general public license version 2",
    "gpl-3": "gnu general public license version 3",
    "lgpl": "gnu lesser general public license",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under a creative commons attribution",
}
_NOTICE = "gnu general public license as published by the free software foundation"
#: Sentences of file notices that differ only in the version, so that they must be there in full.
NOTICES = [(f"gpl-{n}", f"{_NOTICE} {either}version {n}") for n in (2, 3) for either in ("either ", "")]
GRAM = 3
#: Diagonals this close to each other are one match with words added or left out.
SLACK = 2
#: Share of a wording's trigrams that a match must hold; a short wording must be there in full.
COVERAGE, SHORT = 0.75, 10


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters above ASCII, in lower case."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7f]+")
    return F.array_remove(parts, "")


def grams(found: str) -> Column:
    """The hash of every run of three words in the array column found, by position."""
    each = f"transform(sequence(0, size({found}) - {GRAM}), i -> xxhash64({found}[i], {found}[i + 1], {found}[i + 2]))"
    return F.expr(f"CASE WHEN size({found}) < {GRAM} THEN CAST(array() AS ARRAY<BIGINT>) ELSE {each} END")


def template_grams(spark: SparkSession) -> DataFrame:
    """Each wording's trigrams: gram, template, label, exact, at (position) and n_grams."""
    texts = [(label, True, x) for label, x in PHRASES.items()] + [(label, False, x) for label, x in [*WORDINGS.items(), *NOTICES]]
    rows = [(i, *x) for i, x in enumerate(texts)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    split = table.withColumn("found", words(F.col("text"))).withColumn("grams", grams("found"))
    return split.select("template", "label", "exact", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram"))


def scan(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word, base_labels, labels and score.

    Every trigram of a text is joined to the trigrams of the wordings. Hits
    whose distance between text and wording is equal lie on one diagonal. A
    full diagonal of a phrase is a place of that phrase; diagonals of a wording
    that lie close together are merged, and count if enough of the wording is
    there within a span of its length. score is the largest share of a wording
    found. A null text has no words; repeated rows each give a row.
    """
    spark = docs.sparkSession
    # A marker that every document has keeps those without any hit.
    marker = F.lit(0).cast("long")
    templates = template_grams(spark)
    markers = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(True).alias("exact"), F.lit(0).alias("n_grams"),
        F.lit(0).alias("at"), marker.alias("gram"),
    )
    split = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("found"))
    all_grams = F.concat(grams("found"), F.array(marker))
    rolled = split.select("doc_id", "row", F.size("found").cast("long").alias("n_words"), F.posexplode(all_grams).alias("pos", "gram"))
    # The wordings are constants of this module.
    hits = rolled.join(F.broadcast(templates.unionByName(markers)), "gram")

    document = ["row", "doc_id", "n_words"]
    diagonals = hits.groupBy(*document, "template", "label", "exact", "n_grams", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.min("pos").alias("start"), F.max("pos").alias("stop"), F.collect_set("at").alias("parts")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > SLACK)
    numbered = diagonals.withColumn("match", F.sum(apart.cast("int")).over(along))
    matches = numbered.groupBy(*document, "template", "label", "exact", "n_grams", "match").agg(
        F.min("start").cast("long").alias("start"), F.max("stop").alias("stop"),
        F.size(F.array_distinct(F.flatten(F.collect_list("parts")))).alias("held"),
    )
    share = F.col("held") / F.col("n_grams")
    fits = F.col("stop") - F.col("start") < 2 * F.col("n_grams")
    real = F.col("template") >= 0
    base = real & F.col("exact") & (F.col("held") == F.col("n_grams"))
    in_full = (F.col("n_grams") < SHORT) | (F.col("template") >= len(PHRASES) + len(WORDINGS))
    own = real & ~F.col("exact") & (share >= F.when(in_full, 1.0).otherwise(COVERAGE)) & fits

    def listed(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return matches.groupBy(*document).agg(
        F.count(F.when(base, True)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(base | own).alias("labels"),
        F.coalesce(F.max(F.when(base | own, share)), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
