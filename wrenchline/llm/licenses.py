"""Licenses in documents: exact phrases, and blocks that hold most of a license's terms."""

from __future__ import annotations

import re
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))

# What each license tells its reader first, as its steward publishes it.
TEMPLATES = {
    "mit-terms": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "isc-terms": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. The software
        is provided "as is" and the author disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness.""",
    "bsd-terms": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution.""",
    "apache-2.0-terms": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "gnu-terms": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
        License for more details.""",
    "mpl-2.0-terms": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "zlib-terms": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote
        the original software.""",
    "unlicense-terms": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
}
# Licenses that share their terms but for a word: (terms, word, further label).
VARIANTS = (("gnu-terms", "lesser", "lgpl"), ("gnu-terms", "affero", "agpl"))
# More words than any template has.
STEP = 128
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-cased words; only A-Z change case, and all characters beyond ASCII belong to words."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def phrase_places(words: Column, phrases=PHRASES) -> Column:
    """[(start, label)] of each place where a phrase's words follow each other."""
    def stands(parts: list[str]) -> Callable[[Column], Column]:
        def test(i: Column) -> Column:
            all_there = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                all_there = all_there & F.coalesce(F.get(words, i + k) == part, F.lit(False))
            return all_there
        return test

    def labelled(label: str) -> Callable[[Column], Column]:
        return lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))

    found = []
    for phrase, label in phrases:
        parts = phrase.split()
        places = F.transform(F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands(parts)), labelled(label))
        held = F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1])
        found.append(F.when(held, places).otherwise(F.array().cast("array<struct<start:bigint,label:string>>")))
    return F.concat(*found)


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z0-9]+", text.lower())))


def token_order(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Occurrences over the whole corpus of each token that a template uses."""
    counts = (words.select(F.explode("words").alias("token")).where(F.col("token").isin(vocabulary))
              .groupBy("token").count())
    return dict.fromkeys(vocabulary, 0) | {r["token"]: r["count"] for r in counts.collect()}


def blocks_like_templates(words: DataFrame, keys: list[str], templates: dict[str, str] = TEMPLATES,
                          threshold: float = 0.8, step: int = STEP) -> DataFrame:
    """(``keys``, start, label, score, block) of each block of ``2 * step`` words that holds enough of a template.

    An exact set-similarity join: the score is the share of a template's distinct words found in
    the block, whatever their order. Blocks start every ``step`` words, so terms of up to ``step`` words
    lie whole in one. Filters, none of which loses a match:

    * prefix: with the template's words ordered from globally rarest to most frequent, a match
      must hold one of the first ``size - needed + 1``;
    * length: a block with fewer words than needed cannot match;
    * position: the first shared word at place p leaves at most ``size - p`` shared words.
    """
    sets = {label: template_words(text) for label, text in templates.items()}
    seen = token_order(words, sorted(set().union(*sets.values())))
    prefixes = []
    for label, tokens in sets.items():
        tokens = sorted(tokens, key=lambda t: (seen[t], t))
        needed = ceil(threshold * len(tokens) - 1e-9)
        prefixes += [(t, label, tokens, p, needed) for p, t in enumerate(tokens[:len(tokens) - needed + 1])]
    table = F.broadcast(words.sparkSession.createDataFrame(
        prefixes, "token string, label string, tokens array<string>, place int, needed int"))
    rare = F.array(*(F.lit(t) for t in sorted({p[0] for p in prefixes})))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step - 1, F.lit(0)), F.lit(step))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, 2 * step).alias("block")))
    blocks = (words.where(F.arrays_overlap("words", rare)).select(*keys, F.inline(cut))
              .select(*keys, "start", "block", F.explode(F.array_intersect("block", rare)).alias("token")))
    return (blocks.join(table, "token")
            .where((F.size("block") >= F.col("needed")) & (F.size("tokens") - F.col("place") >= F.col("needed")))
            .withColumn("shared", F.size(F.array_intersect("block", "tokens"))).where("shared >= needed")
            .groupBy(*keys, "start", "label").agg(F.max(F.col("shared") / F.size("tokens")).alias("score"),
                                                  F.first("block").alias("block")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES,
                  templates: dict[str, str] = TEMPLATES, threshold: float = 0.8, variants=VARIANTS) -> DataFrame:
    """License findings of every row: exact phrases, and labels of license terms met to ``threshold``.

    A block that meets terms which several licenses share also gets the label of the variant whose word it holds.

    Returns (``id_col``, n_words, n_base, first_word, last_word, base_labels, labels, score).
    A null text has no words; repeated rows give equal results; a null id stays null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("tag"), license_words(text).alias("words"))
    further = F.array(*[F.when((F.col("label") == terms) & F.array_contains("block", word), F.lit(label))
                        for terms, word, label in variants])
    found = (blocks_like_templates(words, ["tag"], templates, threshold)
             .select("tag", "score", F.explode(F.array_compact(F.concat(F.array("label"), further))).alias("label"))
             .groupBy("tag").agg(F.collect_set("label").alias("close"), F.max("score").alias("score")))
    base = words.select("id", "tag", F.size("words").cast("long").alias("n_words"),
                        phrase_places(F.col("words"), phrases).alias("places"))
    labels = F.array_distinct(F.col("places.label"))
    exact = F.when(F.size("places") > 0, 1.0).otherwise(0.0)
    return base.join(found, "tag", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("close", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.greatest(exact, F.coalesce("score", F.lit(0.0))).alias("score"))
