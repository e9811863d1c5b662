"""License scans by diagonal voting, in DataFrame operations only.

Every run of three words of a text is joined by its hash to the positions of
the same run in the known license passages. A hit votes for its diagonal: the
text position less the passage position. An unbroken copy of a passage puts a
vote for each of its runs on one diagonal; a copy with words put in or left
out spreads them over neighbouring diagonals, which are merged before the
span that they cover is checked. Where passages of several licenses match the
same words, the longest match tells the license.
"""

from __future__ import annotations

import json
import re
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license by themselves: each place where they stand counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Full names of the Creative Commons licenses, whose last words make the difference.
_TERMS = {"nc": ["noncommercial", "non commercial"], "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
          "sa": ["sharealike", "share alike"]}
NAMES = {" ".join(["creative commons attribution", *terms]): "-".join(["cc-by", *kinds])
         for kinds in ([], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]) for terms in product(*[_TERMS[k] for k in kinds])}

# Notices that refer to a license, which may be slightly reworded. The passages of the licenses themselves are in license_texts.
_GNU = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation"
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    _GNU.format("general public license"): "gpl",
    _GNU.format("lesser general public license"): "lgpl",
    _GNU.format("affero general public license"): "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}

RUN = 3
# Diagonals this close belong to one copy, and a copy holds this share of the passage's runs.
NEIGHBOURS = 4
LEAST_SHARE = 0.6

# Digits, a-z and everything beyond ASCII. Java finds words of this class many times faster than those of its complement negated.
WORD = "[0-9a-z\u0080-\U0010FFFF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def license_passages() -> dict[str, str]:
    """The words of each notice and each paragraph of the license texts, with the license's label.

    Paragraphs that several licenses share word for word tell none of them and are left out.
    """
    labels = {passage: {label} for passage, label in NOTICES.items()}
    for file in resources.files("estrela.llm").joinpath("license_texts").iterdir():
        for paragraph in file.read_text(encoding="utf-8").split("\n\n"):
            labels.setdefault(" ".join(re.findall(WORD, paragraph.lower())), set()).add(file.name.removesuffix(".txt"))
    return {passage: min(of) for passage, of in sorted(labels.items()) if len(of) == 1}


def _template_runs(spark: SparkSession) -> DataFrame:
    """One row per run of each passage: its words, its place and the passage's label and number of runs."""
    passages = [{"passage": number, "label": label, "base": passage in PHRASES, "exact": passage in PHRASES or passage in NAMES, "words": passage.split()}
                for number, (passage, label) in enumerate([*PHRASES.items(), *NAMES.items(), *license_passages().items()])]
    # One literal, since a local list of rows would start Python on the executors.
    table = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(passages)), "array<struct<passage int, label string, base boolean, exact boolean, words array<string>>>")))
    runs = table.select("passage", "label", "base", "exact", "words", (F.size("words") - RUN + 1).alias("runs"), F.posexplode("words").alias("place", "t0"))
    runs = runs.where("place < runs").select("passage", "label", "base", "exact", "runs", "place", "t0", *[
        F.get("words", F.col("place") + j).alias(f"t{j}") for j in range(1, RUN)])
    return runs.withColumn("hash", F.xxhash64("t0", "t1", "t2"))


def _longest(matches: DataFrame) -> DataFrame:
    """The matches without those that a longer match of another license covers by more than half; base phrases stay.

    Only matches whose spans touch, directly or through others, are compared.
    """
    text = ["doc_id", "text_hash"]
    order = Window.partitionBy(*text).orderBy("first", "last", "passage", "copy")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    heaped = matches.withColumn("apart", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int")).withColumn("heap", F.sum("apart").over(order))

    def beats(other: Column, own: Column) -> Column:
        shared = F.least(other["last"], own["last"]) - F.greatest(other["first"], own["first"]) + 1
        longer = (other["found"] > own["found"]) | ((other["found"] == own["found"]) & (other["share"] > own["share"]))
        return ~other["base"] & (other["label"] != own["label"]) & longer & (2 * shared > own["last"] - own["first"] + 1)

    heaps = heaped.groupBy(*text, "heap").agg(F.collect_list(F.struct("label", "base", "found", "share", "start", "first", "last")).alias("all"))
    return heaps.select(*text, F.inline(F.filter("all", lambda own: own["base"] | ~F.exists("all", lambda other: beats(other, own)))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that every whole text names or quotes.

    One row per document: doc_id, n_words, n_base (places of the phrases in
    PHRASES), first_word and last_word (the smallest and largest of these
    places, null without any), base_labels, labels (full names and quoted passages
    included) and score, the largest share of a phrase or passage found. Null texts are
    empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    worded = keyed.select("doc_id", "text_hash", F.regexp_extract_all(_lowered(F.col("text")), F.lit(WORD), F.lit(0)).alias("words"))
    runs = worded.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "w0"))
    runs = runs.select("doc_id", "text_hash", "at", "w0", F.get("words", F.col("at") + 1).alias("w1"), F.get("words", F.col("at") + 2).alias("w2"))
    known = F.broadcast(_template_runs(docs.sparkSession))
    hits = runs.withColumn("run_hash", F.xxhash64("w0", "w1", "w2")).join(
        known, (F.col("run_hash") == F.col("hash")) & (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")))

    copy = ["doc_id", "text_hash", "passage", "label", "base", "exact", "runs"]
    diagonals = hits.groupBy(*copy, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("doc_id", "text_hash", "passage").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS, F.lit(True)) | F.col("exact")
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along)).groupBy(*copy, "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.min("diagonal").alias("start"), F.min("first").alias("first"), F.max("last").alias("last"))
    merged = merged.withColumn("share", F.col("found") / F.col("runs"))
    right = F.when(F.col("exact"), F.col("found") == F.col("runs")).otherwise(
        (F.col("share") >= LEAST_SHARE) & (F.col("last") - F.col("first") < 2 * F.col("runs")))
    base = F.when(F.col("base"), F.col("start"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    found = _longest(merged.where(right)).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    counted = keyed.select("doc_id", "text_hash", F.regexp_count(_lowered(F.col("text")), F.lit(WORD)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
