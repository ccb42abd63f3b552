"""Licence scans by diagonal voting.

Every rolling run of GRAM words in a text is joined to its positions in the licence templates. Hits that belong to
one copy of a template lie on one diagonal (position in the text minus position in the template). Votes are counted
per diagonal, and neighbouring diagonals, which a few inserted or missing words produce, are merged. A span is a
licence if the template positions that it matched word for word cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals at most this far apart belong to one span.
DRIFT = 4
#: The share of a template that a span has to match.
COVER = 0.75

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Well-known licence notices, in lower-case words.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "gpl-text": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
}


def words(text: Column) -> Column:
    """The lower-case words of a text: runs of ASCII letters and digits and of other characters beyond ASCII."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def phrase_places(word_array: Column, phrases: Mapping[str, str]) -> Column:
    """An array of structs of place (the first word, from 0) and label, in order, for every place of every phrase."""

    def label(word: Column, i: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            first, *rest = phrase.split()
            here = word == first
            for j, other in enumerate(rest, 1):
                here = here & (F.get(word_array, i + j) == other)
            out = F.when(here, F.lit(name)).otherwise(out)
        return F.struct(i.alias("place"), out.alias("label"))

    return F.filter(F.transform(word_array, label), lambda x: x["label"].isNotNull())


def template_grams(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """template, n_words, position, gram: one row per run of GRAM words in a template."""
    rows = []
    for name, text in templates.items():
        parts = text.split()
        rows += [(name, len(parts), i, parts[i : i + GRAM]) for i in range(len(parts) - GRAM + 1)]
    return spark.createDataFrame(rows, "template string, n_words int, position int, gram array<string>")


def licence_spans(rows: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Verified spans of ``rows`` (key, words): key, template, start, end (exclusive), cover; words count from 0."""
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))) for i in range(GRAM)]
    grams = rows.select("key", F.posexplode(F.arrays_zip(*[c.alias(str(i)) for i, c in enumerate(shifted)])).alias("at", "gram"))
    known = template_grams(rows.sparkSession, templates).withColumn("hash", F.xxhash64(*[F.col("gram")[i] for i in range(GRAM)]))
    hits = (
        grams.select("key", "at", *[F.col("gram")[str(i)].alias(f"w{i}") for i in range(GRAM)])
        .withColumn("hash", F.xxhash64(*[f"w{i}" for i in range(GRAM)]))
        .join(F.broadcast(known), "hash")  # as many rows as the templates have words
        .where(F.array(*[f"w{i}" for i in range(GRAM)]) == F.col("gram"))
        .select("key", "template", "n_words", "position", "at", (F.col("at") - F.col("position")).alias("diagonal"))
    )
    votes = hits.groupBy("key", "template", "n_words", "diagonal").agg(F.collect_set("position").alias("positions"))
    in_text = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_text) > DRIFT).cast("int"), F.lit(1))
    merged = (
        votes.withColumn("new", is_new)
        .withColumn("span", F.sum("new").over(in_text))
        .groupBy("key", "template", "n_words", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
            F.min(F.col("diagonal") + F.array_min("positions")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("positions") + GRAM).alias("end"),
        )
    )
    covered = F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, p + GRAM - 1))))
    return merged.withColumn("cover", F.size(covered) / F.col("n_words")).where(F.col("cover") >= COVER).drop("positions", "span", "n_words")


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
) -> DataFrame:
    """One row per row of ``docs``: id, n_words, places (phrases found), spans (template, start, end, cover) .

    Null texts count as empty and have neither. Rows that share id and text share their spans. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), words(F.col(text_col)).alias("words")
    )
    spans = (
        licence_spans(rows.select("key", "words"), templates)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "template", "cover"))).alias("spans"))
    )
    base = rows.select(
        id_col, "key", F.size("words").cast("long").alias("n_words"), phrase_places(F.col("words"), phrases).alias("places")
    )
    return base.join(spans, "key", "left").drop("key")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find licence phrases and notices in every text of ``documents``, with their first and last place and labels.

    The score is the largest share of a template that was matched, or 1 for a phrase.
    """
    found = scan_licences(read_table(spark, base_dir, "documents"))
    none = F.array().cast("array<string>")
    base = F.col("places.label")
    labels = F.concat(base, F.coalesce(F.col("spans.template"), none))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    cover = F.coalesce(F.array_max(F.col("spans.cover")), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places.place")).cast("long").alias("first_word"),
        F.array_max(F.col("places.place")).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(labels).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.least(cover, F.lit(1.0))).alias("score"),
    )
