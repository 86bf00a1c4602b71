"""License notices in text, by an exact set-similarity join of text blocks with notice templates.

Every line with words of every document starts a block: the line, and as many of the words after it as the template has, so that notices
wrapped over lines are whole in the block of their first line. Blocks are compared with the templates as sets of words. A template is found where a block holds at
least the threshold's share of its words. Words are ordered by how many documents hold them, rarest first. A block that reaches
the threshold must then hold one of a template's first few words (its prefix), which only few blocks do; what the
positions in that order and the set sizes still allow is checked before any sets are intersected. Every pair that reaches the
threshold is returned. Those that are notices are told apart afterwards: the license's name stands in the block, and the notice starts there. Fixed phrases are
also counted, with their places. All of it runs as column expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

#: Phrases that name a license, as their words stand in a text, and the license's label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short forms and openings of public license notices, with the license's label. Further entries are names, of which one must stand with its words in a
#: row in the block of a notice, as a sister license's notice or ordinary text can hold the same words.
TEMPLATES = (
    ("mit", "Licensed under the MIT License.", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at", "in compliance with the license"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4 0", "attribution 3 0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "attribution sharealike"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     "attribution noncommercial 4 0", "attribution noncommercial 3 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("bsd", "Licensed under the BSD License", "bsd license", "bsd 2 clause", "bsd 3 clause"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public"),
    ("gpl", "Licensed under the GNU General Public License", "gnu general public license"),
    ("gpl", "Licensed under the GPL", "under the gpl"),
    ("lgpl", "Licensed under the GNU Lesser General Public License", "gnu lesser general public license"),
    ("lgpl", "Licensed under the LGPL", "under the lgpl"),
    ("agpl", "Licensed under the GNU Affero General Public License", "gnu affero general public license"),
    ("agpl", "Licensed under the AGPL", "under the agpl"),
    ("mpl-2", "Licensed under the Mozilla Public License 2.0", "mozilla public license"),
    ("mpl-2", "Licensed under the MPL 2.0", "under the mpl"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public license"),
)
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TEMPLATE_WORDS = 20_000


def spaced_words(text: Column) -> Column:
    """The text's words (digits, letters with A-Z in lower case, non-ASCII characters), each between single spaces."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(" ")), _GAP, " ")


def _n_words(spaced: Column) -> Column:
    return F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1


def _starts(spaced: Column, phrase: str) -> Column:
    """The word positions, from 0, at which the phrase's words stand in a row."""
    pieces = F.split(spaced, f" {phrase}(?= )", -1)
    length = phrase.count(" ") + 1
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("starts"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece) - F.char_length(F.replace(piece, F.lit(" "), F.lit("")))
        return F.struct((start + length).alias("at"), F.concat(seen["starts"], F.array(start)).alias("starts"))

    found = F.aggregate(F.slice(pieces, 1, F.size(pieces) - 1), state, step, lambda s: s["starts"])
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<long>"))


def _template_sets(templates: tuple[tuple[str, ...], ...]) -> list[tuple[str, set[str], list[str]]]:
    sets = [(label, set(re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.translate(str.maketrans(_UPPER, _LOWER)))), names) for label, text, *names in templates]
    if sum(len(words) for _, words, _ in sets) > TEMPLATE_WORDS:
        raise ValueError(f"templates of more than {TEMPLATE_WORDS} words are too large for a query plan")
    return [(label, words, names) for label, words, names in sets if words]


def _lengths(templates: tuple[tuple[str, ...], ...]) -> list[int]:
    """How many words, repeated ones too, each template has that has any."""
    return [n for _, text, *_ in templates if (n := len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text)))]


def find_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, templates: tuple[tuple[str, ...], ...] = TEMPLATES,
                  threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, phrase_starts, pairs, blocks)``, one row per input row.

    ``phrase_starts`` holds ``(label, starts)`` for every phrase: its places as word positions from 0. ``pairs`` holds ``(label, template, block,
    share, notice)`` for every block (by the number of its first line, from 0) and template (by its number among those with words, from 0) that reach the
    threshold, with the share of the template's words found. ``notice`` tells whether a name of the license stands in the block and the notice starts in its first line;
    ``blocks`` holds ``(label, block, share)`` of those pairs. Null texts have no words and no lines.
    """
    phrases = PHRASES if phrases is None else phrases
    sets = _template_sets(templates)
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "spaced", spaced_words(F.col("text")))
    order = _rarest_first(rows, sorted(set().union(*(words for _, words, _ in sets))))
    starts = F.array(*[F.struct(F.lit(label).alias("label"), _starts(F.col("spaced"), phrase).alias("starts")) for phrase, label in phrases.items()])
    notices = F.transform(F.filter("pairs", lambda p: p["notice"]), lambda p: F.struct(p["label"].alias("label"), p["block"].alias("block"), p["share"].alias("share")))
    return rows.select("doc_id", _n_words(F.col("spaced")).cast("long").alias("n_words"), starts.alias("phrase_starts"),
                       _matching_blocks(F.col("text"), F.col("spaced"), sets, _lengths(templates), order, threshold).alias("pairs")).withColumn("blocks", notices)


def _rarest_first(rows: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of documents that hold them, counted over all documents."""
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split("spaced", " "))
    counts = {r["word"]: r["count"] for r in rows.select(F.explode(held).alias("word")).groupBy("word").count().collect()} if vocabulary else {}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _matching_blocks(text: Column, spaced: Column, sets: list[tuple[str, set[str], list[str]]], lengths: list[int], order: list[str], threshold: float) -> Column:
    kind = "array<struct<label:string,template:int,block:int,share:double,notice:boolean>>"
    none = F.array().cast(kind)
    if not sets:
        return none
    place = {w: i for i, w in enumerate(order)}
    ordered = [(label, sorted(words, key=place.get), names) for label, words, names in sets]
    needed = [max(math.ceil(threshold * len(words) - 1e-9), 1) for _, words, _ in ordered]
    prefixes = [words[:len(words) - need + 1] for (_, words, _), need in zip(ordered, needed)]
    any_prefix = sorted(set().union(*prefixes), key=place.get)

    def pair(i: int, line: Column, after: Column) -> Column:
        """The pair of a block and a template, or null if a filter or the count rules it out."""
        (label, words, names), length, need = ordered[i], lengths[i], needed[i]
        template, rest = F.array(*map(F.lit, words)), F.slice(after, 1, length)
        run = F.concat(line["words"], rest)

        def compared(held: Column) -> Column:
            first = F.element_at(F.array_intersect(template, held), 1)  # both are in the same order, so this is the first common word
            left = F.least(len(words) - F.array_position(template, first), F.size(held) - F.array_position(held, first)) + 1
            common = F.size(F.array_intersect(template, held))
            starts_here = (F.size(F.array_intersect(template, line["words"])) >= need) | (common > F.size(F.array_intersect(template, rest)))
            spelled = F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" "))
            named = reduce(or_, (F.contains(spelled, F.lit(f" {name} ")) for name in names)) if names else F.lit(True)
            return F.when((F.size(held) >= need) & (left >= need) & (common >= need), F.struct(
                F.lit(label).alias("label"), F.lit(i).alias("template"), line["i"].cast("int").alias("block"),
                (common / float(len(words))).alias("share"), (starts_here & named).alias("notice")))

        held = F.array_intersect(F.array(*map(F.lit, order)), run)
        return F.when(F.arrays_overlap(F.array(*map(F.lit, prefixes[i])), run), F.transform(F.array(held), compared)[0])

    def block(line: Column, after: Column) -> Column:
        # the prefix filter on the longest block first: most hold none of these rare words
        return F.when(F.arrays_overlap(F.array(*map(F.lit, any_prefix)), F.concat(line["words"], after)),
                      F.array_compact(F.array(*[pair(i, line, after) for i in range(len(ordered))])).cast(kind)).otherwise(none)

    def blocks(lines: Column) -> Column:
        longest = max(lengths)

        def at(line: Column, k: Column) -> Column:
            after = F.slice(F.flatten(F.transform(F.slice(lines, k + 2, F.lit(longest)), lambda n: F.slice(n["words"], 1, longest))), 1, longest)
            return F.transform(F.array(after), lambda a: block(line, a))[0]

        return F.flatten(F.transform(lines, at))

    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("i"), F.filter(F.split(spaced_words(line), " "), lambda w: w != "").alias("words"))),
                     lambda b: F.size(b["words"]) > 0)
    found = F.transform(F.array(lines), blocks)[0]  # the lines are cut out once, and only of documents that hold enough words of a template

    def enough(held: Column) -> Column:
        return reduce(or_, (F.size(F.array_intersect(F.array(*map(F.lit, words)), held)) >= need for (_, words, _), need in zip(ordered, needed)))

    words = F.split(spaced, " ")
    possible = F.arrays_overlap(F.array(*map(F.lit, any_prefix)), words) & F.transform(F.array(F.array_intersect(F.array(*map(F.lit, order)), words)), enough)[0]
    return F.when(possible, found.cast(kind)).otherwise(none)
