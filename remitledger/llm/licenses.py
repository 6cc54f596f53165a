"""Licence notices in texts: exact phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.llm.tables import checkpointed

# A word: digits, letters and everything beyond ASCII.
LETTERS = "0-9A-Za-z\\x{80}-\\x{10FFFF}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose words must stand next to each other, and the licence each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual sentences of public licence notices, with the licence each belongs to.
TEMPLATES = [
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
]


def _words(text: Column) -> Column:
    """Words of a text in order; the separators at its ends leave no empty word."""
    return F.filter(F.split(text, f"[^{LETTERS}]+"), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` start, counted from 0."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    return F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)


def phrase_places(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``: start and label of every phrase in a text."""
    gap = f"[^{LETTERS}]+"
    either = "|".join(phrase.replace(" ", gap) for phrase in phrases)
    text = F.coalesce(F.col("text"), F.lit(""))
    lowered = _words(F.translate(text, UPPER, LOWER))
    struct = "array<struct<start:int,label:string>>"

    def labelled(words: Column, phrase: str, label: str) -> Column:
        starts = F.when(F.size(words) >= len(phrase.split()), _places(words, phrase))
        return F.coalesce(F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))), F.array().cast(struct))

    # An array of one array binds the words to a name; else they would be cut again for every place.
    places = F.flatten(F.transform(F.array(lowered), lambda words: F.concat(*(labelled(words, p, label) for p, label in phrases.items()))))
    return documents.select(
        "doc_id", F.regexp_count(text, F.lit(f"[{LETTERS}]+")).cast("long").alias("n_words"),
        F.when(text.rlike(f"(?i)(?<![{LETTERS}])({either})(?![{LETTERS}])"), places).otherwise(F.array()).cast(struct).alias("places"))


def similar_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Every place in a text that holds at least ``threshold`` of a template's distinct words.

    Returns ``doc_id``, ``line``, ``label`` and ``containment``. A notice may be
    wrapped anywhere, so what is compared with a template is a block: a line and
    as many words after it as the template has, less one. ``line`` is the one
    that the block begins with. Texts that lack the words of every template are
    left out first. Only words that some template has can count, so a block is
    reduced to those. They are ordered by how many blocks of the whole corpus
    have them, rarest first. A block and a template that share enough must share
    one of their first few words in that order; blocks are joined to templates
    on these only, if both are long enough and enough words are left behind the
    shared one, and what remains is counted exactly. Templates are a fixed list,
    so their table is broadcast.
    """
    texts = [("".join(c if c.isalnum() else " " for c in text.lower()).split(), label) for text, label in templates]
    sets = [(sorted(set(words)), len(words), label) for words, label in texts]
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for words, _, _ in sets for w in words})))
    needs = [math.ceil(threshold * len(words)) for words, _, _ in sets]
    least, reach = min(needs), max(length for _, length, _ in sets) - 1

    def enough(held: Column) -> Column:
        return reduce(Column.__or__, (F.size(F.array_intersect(F.array(*map(F.lit, words)), held)) >= need
                                      for (words, _, _), need in zip(sets, needs, strict=True)))

    # An array of one array binds it to a name; else it would be made again wherever it is used.
    known = documents.select("doc_id", F.lower("text").alias("text")).where(
        F.exists(F.array(F.array_intersect(vocabulary, F.split("text", f"[^{LETTERS}]+"))), enough))
    lines = F.transform(F.split("text", "\n"), lambda text, line: F.struct(line.alias("line"), _words(text).alias("words")))
    lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)

    def blocks(lines: Column) -> Column:
        """Each line with the words after it; every line counted here has a word, so ``reach`` lines are enough."""
        starts = F.transform(lines, lambda line: F.slice(line["words"], 1, reach))
        return F.flatten(F.transform(F.array(starts), lambda starts: F.transform(lines, lambda line, i: F.struct(
            line["line"].alias("line"), F.array_intersect(vocabulary, line["words"]).alias("own"),
            F.slice(F.flatten(F.slice(starts, i + 2, reach)), 1, reach).alias("after")))))

    found = F.flatten(F.transform(F.array(lines), blocks))
    found = known.select("doc_id", F.inline(found))
    found = found.withColumn("held", F.array_intersect(vocabulary, F.concat("own", "after")))
    found = checkpointed(found.where(F.size("held") >= least))
    spread = {r.word: r.n for r in found.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}

    order = sorted({w for words, _, _ in sets for w in words}, key=lambda w: (spread.get(w, 0), w))
    heads = []
    for k, ((words, length, label), need) in enumerate(zip(sets, needs, strict=True)):
        words = sorted(words, key=order.index)
        heads += [(w, k, label, words, length, need, len(words) - p - 1) for p, w in enumerate(words[:len(words) - need + 1])]
    heads = documents.sparkSession.createDataFrame(
        heads, "word string, template int, label string, words array<string>, length int, need int, behind int")
    sized = found.withColumn("held", F.array_intersect(F.array(*map(F.lit, order)), "held"))
    block = F.concat("own", F.slice("after", 1, F.col("length") - 1))
    shared = F.size(F.array_intersect("words", block))
    return (sized.select("*", F.posexplode("held").alias("at", "word")).where(F.col("at") <= F.size("held") - least)
            .join(F.broadcast(heads), "word")
            .where((F.size("held") >= F.col("need")) & (F.col("at") <= F.size("held") - F.col("need"))
                   & (1 + F.least("behind", F.size("held") - F.col("at") - 1) >= F.col("need")))
            .where(shared >= F.col("need"))
            .groupBy("doc_id", "line", "template", "label").agg(F.max(shared / F.size("words")).alias("containment"))
            .select("doc_id", "line", "label", "containment"))


def license_scan(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Licences that each document names.

    Returns ``doc_id``, ``n_words``, ``places`` (start and label of each exact
    phrase), ``labels`` (of phrases and similar places, distinct and sorted) and
    ``score``: 1 with a phrase, else the largest containment of a template, else
    0. A NULL text is empty. Rows with the same ``doc_id`` share the labels of
    their similar places. Built on SQL functions alone.
    """
    similar = similar_notices(documents, threshold=threshold).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    base = F.transform("places", lambda p: p["label"])
    return phrase_places(documents).join(similar, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", "places",
        F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
