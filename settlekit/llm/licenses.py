"""Licence notices in documents, by likeness to known notices.

Every line and every paragraph of a document is normalised (lower case, letters, digits
and dots of version numbers) and compared with licence templates by the Dice coefficient
of their sets of word bigrams. With a coefficient of at least ``t``, the smaller set has
at least ``t / (2 - t)`` times the elements of the larger, so most units are dropped and
most templates pruned by word count alone.

Notices also stand inside running text and comment blocks. A match has so many of a
template's bigrams that it holds at least one of its few rarest, so windows of the
template's size are laid around these and compared like lines. A document without any
of them has no notice at all.

Notices of related licences differ in a word or two, such as the version. These words
decide between them, so a passage counts for one licence only.

A null or empty text has no notice. A document has one row per licence found, the
best-matching unit first; repeated rows of a document count once. Everything runs as
column expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Public licence notices, as documents state them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)

# The first licence's text holds the second's whole text.
CONTAINS = (("BSD-3-Clause", "BSD-2-Clause"),)

# Words that say little about a licence.
FREQUENT = frozenset("a an and any are as at by for in is it of or that the this to under with".split())


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9.]+", text.lower()) if w.strip(".")]


def _bigrams(text: str) -> list[str]:
    w = [x.strip(".") for x in _words(text)]
    return sorted({f"{a} {b}" for a, b in zip(w, w[1:])})


def _telling_apart(name: str, notice: str, templates) -> tuple[list[str], list[list[str]]]:
    """Where notices of other licences are nearly the same, the words in which they differ
    decide: those that a match must have, and groups of words that it can't have all of."""
    mine, needed, foreign = set(_bigrams(notice)), set(), []
    words = {x.strip(".") for x in _words(notice)}
    for other, text in templates:
        known = set(_bigrams(text))
        if other == name or 2 * len(mine & known) < 1.2 * min(len(mine), len(known)):
            continue
        others = {x.strip(".") for x in _words(text)}
        if len(words ^ others) <= 6:
            needed |= words - others
            foreign += [sorted(others - words)] if others - words else []
    return sorted(needed), foreign


def _rare_bigrams(text: str, threshold: float) -> dict[str, list[int]]:
    """Bigrams of which every match holds one, with their places in the template."""
    w = [x.strip(".") for x in _words(text)]
    known = _bigrams(text)
    needed = math.ceil(len(known) * threshold / (2 - threshold) - 1e-9)
    rare = sorted(known, key=lambda b: (sum(x in FREQUENT for x in b.split()), -len(b), b))[: len(known) - needed + 1]
    return {b: [i for i, pair in enumerate(zip(w, w[1:])) if " ".join(pair) == b] for b in rare}


def _windows(words: str, places: dict[str, set[tuple[int, int]]]) -> Column:
    """Texts of template size around the rare bigrams in the column ``words``.

    ``places`` has each bigram's place in a template and the template's number of words."""
    firsts = sorted({b.split()[0] for b in places})
    number = lambda n: F.lit(n).cast("int")
    around = F.create_map(*[x for b, at in sorted(places.items()) for x in (
        F.lit(b), F.array(*[F.struct(number(i).alias("before"), number(n).alias("size")) for i, n in sorted(at)])
    )])
    pairs = F.transform(words, lambda x, i: F.when(x.isin(firsts), F.struct(i.alias("i"), F.concat_ws(" ", x, F.get(words, i + 1)).alias("b"))))
    rare = F.filter(pairs, lambda p: p["b"].isin(sorted(places)))
    spans = F.flatten(F.transform(rare, lambda p: F.transform(
        around[p["b"]], lambda t: F.struct(F.greatest(p["i"] - t["before"], F.lit(0)).alias("start"), t["size"].alias("size"))
    )))
    return F.transform(F.array_distinct(spans), lambda s: F.array_join(F.slice(words, s["start"] + 1, s["size"]), " "))


def normalised_words(text: Column) -> Column:
    """Lower-case words; dots stay only inside a word (``2.0``)."""
    plain = F.regexp_replace(F.lower(text), r"[^a-z0-9.]+|\.+(?![a-z0-9])|(?<![a-z0-9])\.+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def find_licenses(docs: DataFrame, threshold: float = 0.8, templates=TEMPLATES) -> DataFrame:
    """``doc_id``, ``license``, ``dice`` and the matching ``notice`` (normalised where it is part of a line).

    Templates are a short fixed list, so they travel as literals."""
    sized = [(name, b, *_telling_apart(name, text, templates)) for name, text in templates if (b := _bigrams(text))]
    least = min(len(b) for _, b, *_ in sized) * threshold / (2 - threshold)
    most = max(len(b) for _, b, *_ in sized) * (2 - threshold) / threshold
    text = F.coalesce("text", F.lit(""))
    places: dict[str, set[tuple[int, int]]] = {}
    for _, notice in templates:
        for b, at in _rare_bigrams(notice, threshold).items() if _bigrams(notice) else ():
            places.setdefault(b, set()).update((i, len(_words(notice))) for i in at)
    telling = sorted({max(b.split(), key=lambda x: (x not in FREQUENT, len(x))) for b in places})
    low = F.lower(text)
    d = docs.select("doc_id", text.alias("text")).filter(reduce(or_, [F.contains(low, F.lit(x)) for x in telling]))
    d = d.select("doc_id", "text", F.explode(F.array(normalised_words(F.col("text")))).alias("words"))
    # Without a rare bigram no line or paragraph can match either.
    d = d.select("doc_id", "text", F.explode(F.array(_windows("words", places))).alias("windows")).filter(F.size("windows") > 0)
    units = F.array_distinct(F.concat(F.split("text", r"\r?\n"), F.split("text", r"\r?\n\s*\n")))
    marked = lambda texts, whole: F.transform(texts, lambda x: F.struct(x.alias("notice"), F.lit(whole).alias("whole")))
    units = F.concat(marked(units, True), marked(F.col("windows"), False))
    # n distinct words make n - 1 distinct bigrams at least, which bounds the set before it is built.
    u = d.select("doc_id", F.explode(F.filter(units, lambda x: F.length(x["notice"]) > 2 * least)).alias("u")).select("doc_id", "u.*")
    # Generators keep the optimizer from working out words and bigrams anew at every use.
    u = u.select("doc_id", "notice", "whole", F.explode(F.array(normalised_words(F.col("notice")))).alias("w"))
    u = u.filter((F.size("w") > max(1, least)) & (F.size(F.array_distinct("w")) <= most + 1))
    pairs = F.transform(F.slice("w", F.lit(1), F.size("w") - 1), lambda x, i: F.concat_ws(" ", x, F.get("w", i + 1)))
    u = u.select("doc_id", "notice", "whole", "w", F.explode(F.array(F.array_distinct(pairs))).alias("b"))
    u = u.filter(F.size("b").between(int(least), int(most) + 1))
    scored = []
    for name, b, needed, foreign in sized:
        known = F.array(*[F.lit(x) for x in b])
        near = F.size("b").between(len(b) * threshold / (2 - threshold), len(b) * (2 - threshold) / threshold)
        for word in needed:
            near &= F.array_contains("w", word)
        for group in foreign:
            near &= ~reduce(and_, [F.array_contains("w", word) for word in group])
        dice = F.when(near, 2.0 * F.size(F.array_intersect("b", known)) / (F.size("b") + len(b)))
        scored.append(F.struct(F.lit(name).alias("license"), dice.alias("dice")))
    hits = u.select("doc_id", "notice", "whole", F.explode(F.array(*scored)).alias("s")).filter(F.col("s.dice") >= threshold)
    best = hits.groupBy("doc_id", "s.license").agg(F.max(F.struct("s.dice", "whole", "notice")).alias("m"))
    part = reduce(or_, [(F.col("license") == small) & F.array_contains("all", large) for large, small in CONTAINS])
    # Few documents have notices, and each has at most one row per licence here.
    found = best.withColumn("all", F.collect_set("license").over(Window.partitionBy("doc_id"))).filter(~part)
    return found.select("doc_id", "license", "m.dice", "m.notice")
