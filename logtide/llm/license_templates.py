"""License notices in documents, by an exact set-similarity join.

Base phrases are found where their words stand one after the other.  Other
notices are matched by containment: a block of text may have a template if it has
at least a given share of the template's distinct words.  Blocks are overlapping windows
over the words of the whole text, as notices are often wrapped; each notice is
in one as a whole.

The join never compares all blocks with all templates.  Words are put in the
order of how many blocks have them, rarest first.  A block that has enough of a
template's n words has one of its rarest n - needed + 1, its prefix, so only
blocks with a prefix word are looked up.  Blocks with too few words, and
matches so far down either list that too few words are left, are passed over
before the words in common are counted.  In what is left, the words also have to
stand about where the template has them, and those that tell its license from
others right beside the same neighbours.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.tables import let

#: Phrases that name a license wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Common license notices, and what each one says.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Share of a template's distinct words that a block has to have.
MIN_CONTAINMENT = 0.85
#: Words that a notice may have more or less than its template before or between the template's words.
SLACK = 3
#: Words of a window; each begins half a window after the one before.
WINDOW_WORDS = 48
#: Separators of words, before A-Z are lower-cased.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text, each with a space before it and one after the last; case is kept."""
    words = F.trim(F.regexp_replace(text, _SEPARATORS, " "))
    return F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _needed(n: int) -> int:
    return ceil(MIN_CONTAINMENT * n - 1e-9)


def phrase_columns(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base``: places of the base phrases, by word."""
    spaced = docs.select("doc_id", spaced_words(F.coalesce("text", F.lit(""))).alias("words"))

    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    firsts, lasts, counts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        found = F.regexp_count("words", F.lit(f"(?i) (?={phrase} )"))
        counts.append(found)
        firsts.append(F.when(found > 0, spaces(F.regexp_extract("words", f"(?is)^(.*?) {phrase} ", 1))))
        lasts.append(F.when(found > 0, spaces(F.regexp_extract("words", f"(?is)^(.*) {phrase} ", 1))))
        labels.append(F.when(found > 0, F.lit(label)))
    return spaced.select(
        "doc_id", (spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        reduce(Column.__add__, counts).cast("long").alias("n_base"), F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"), F.array_compact(F.array(*labels)).alias("base"))


def _blocks(docs: DataFrame, vocabulary: list[str], least: int, wanted: list[str] | None = None) -> DataFrame:
    """``doc_id, words, text``: each block's words in the vocabulary, in its order, and all words as they stand.

    Only blocks with at least so many words of the vocabulary, and one of those wanted.
    """
    words = F.split(F.lower(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SEPARATORS, " "))), " ")
    step = WINDOW_WORDS // 2

    def windows(words: Column) -> Column:
        last = F.greatest(F.lit(0), F.ceil(F.size(words) / step).cast("int") - 2)
        found = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(k.alias("k"), F.array_intersect(
            F.array(*map(F.lit, vocabulary)), F.slice(words, k * step + 1, WINDOW_WORDS)).alias("words")))
        found = F.filter(found, lambda block: F.size(block["words"]) >= least)
        if wanted is not None:
            found = F.filter(found, lambda block: F.arrays_overlap(block["words"], F.array(*map(F.lit, wanted))))
        return F.transform(found, lambda block: F.struct(
            block["words"].alias("words"), F.slice(words, block["k"] * step + 1, WINDOW_WORDS).alias("text")))

    return docs.select("doc_id", F.explode(let(words, windows)).alias("block")).select("doc_id", "block.*")


def _words_in_place(text: Column, notice: Column) -> Column:
    """The words of a notice that a text has about where they belong, if it begins where most of them are."""
    def at(start: Column) -> Column:
        found = F.filter(notice, lambda word, k: F.array_contains(
            F.slice(text, F.greatest(F.lit(1), start + k + 1 - SLACK), F.greatest(
                F.lit(0), F.least(start + k + 1, F.lit(SLACK + 1)) + SLACK)), word))
        return F.struct(F.size(found).alias("n"), found.alias("found"))
    return F.array_max(F.transform(F.sequence(F.lit(-SLACK), F.size(text)), at))["found"]


def matching_blocks(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, label, containment`` of every block and the templates it contains most of.

    A block may hold several notices, but notices are also alike: one for version
    2.0 of one license has most words of another's.  So a template is dropped if
    another one has a larger containment and all the words found that tell the
    first apart.  Those are the words that only its label has, or else all.
    """
    notices = [(label, _template_words(text)) for label, text in templates or TEMPLATES]
    known = [(label, list(dict.fromkeys(words))) for label, words in notices]
    vocabulary = sorted({word for _, words in known for word in words})
    least = min(_needed(len(words)) for _, words in known)
    blocks = _blocks(docs, vocabulary, least)
    frequency = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    rarest = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))

    rank = {word: k for k, word in enumerate(rarest)}
    index = []
    for (label, words), (_, notice) in zip(known, notices):
        words = sorted(words, key=rank.__getitem__)
        others = {word for other, its_words in known if other != label for word in its_words}
        telling = [word for word in words if word not in others]
        pairs = [f" {a} {b} " for a, b in zip(notice, notice[1:]) if a in telling or b in telling]
        needed = _needed(len(words))
        index += [(word, label, words, telling or words, place, needed, notice, pairs)
                  for place, word in enumerate(words[:len(words) - needed + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        index, "word string, label string, template array<string>, telling array<string>, place int, needed int, "
               "notice array<string>, pairs array<string>")
    ordered = _blocks(docs, rarest, least, sorted({word for word, *_ in index}))
    left_in_block = F.size("words") - F.col("block_place")
    left_in_template = F.size("template") - F.col("place")
    common = F.size(F.array_intersect("words", "template"))
    told = F.array_intersect("placed", "telling")
    stronger = F.exists("matches", lambda other: (other["containment"] > F.col("containment"))
                        & (F.size(F.array_except("told", other["template"])) == 0))
    spaced = F.concat(F.lit(" "), F.array_join("text", " "), F.lit(" "))
    beside = F.size(F.filter("pairs", lambda pair: F.contains(spaced, pair)))
    return (ordered.select("doc_id", "words", "text", F.posexplode("words").alias("block_place", "word"))
            .join(F.broadcast(prefixes), "word")  # a row for each prefix word of the given templates
            .where(F.size("words") >= F.col("needed"))
            .where(F.least(left_in_block, left_in_template) + F.least("place", "block_place") >= F.col("needed"))
            .withColumn("common", common).where("common >= needed")
            .where((F.size("pairs") == 0) | (2 * beside > F.size("pairs")))
            .withColumn("placed", _words_in_place(F.col("text"), F.col("notice")))
            .withColumn("containment", F.size("placed") / F.size("notice"))
            .where(F.col("containment") >= MIN_CONTAINMENT)
            .withColumn("told", told)
            .withColumn("matches", F.collect_set(F.struct("containment", "template"))
                        .over(Window.partitionBy("doc_id", "text")))
            .where(~stronger).select("doc_id", "label", "containment"))


def license_scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Words, base phrases, labels and a score for every document.

    The score is 1 with a base phrase, else the largest containment found, else
    0.  A null or empty text has no words.  Rows that share a doc_id, or have
    none, share the labels that templates give to any of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = (matching_blocks(docs, templates).groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment")))
    scanned = phrase_columns(docs)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return (scanned.join(found, scanned.doc_id.eqNullSafe(found.found_id), "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
                    joined(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))
