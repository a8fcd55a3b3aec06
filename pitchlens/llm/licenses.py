"""License scan: find text blocks that contain a license phrase or notice.

An exact set-similarity join between blocks of words and a short list of
templates. Template words are ordered by how often they occur in the corpus,
rarest first. A block that holds at least a share ``t`` of a template's words
must hold one of its ``size - required + 1`` rarest words (prefix filter), at
least ``required`` template words at all (length filter), and enough of them on
both sides of the shared word (positional filter). Only blocks that pass are
compared word set by word set, and a notice must have its words within a stretch
about as long as itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.columns import words

# Everything in ASCII but digits and lower-case letters separates words.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A phrase or notice to look for, the label it stands for and the share of its words required."""

    label: str
    text: str
    threshold: float = 0.8

    @property
    def stretch(self) -> int:
        """Words of a text among which the required ones must lie."""
        return math.ceil(len(self.text.split()) / self.threshold)


# Phrases that name a license; all words are required, next to each other.
PHRASES = (
    Template("gpl", "gnu general public license", 1.0),
    Template("apache", "apache license", 1.0),
    Template("cc-by", "cc by", 1.0),
    Template("mit", "mit license", 1.0),
)

# Usual wordings of license notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("apache-2.0", "you may not use this file except in compliance with the license you may obtain a "
                           "copy of the license at http www apache org licenses license 2 0"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of "
                    "the gnu general public license as published by the free software foundation"),
    Template("mit", "released under the mit license", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    # Whole license texts.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction including "
                    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                    "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                    "the following conditions the above copyright notice and this permission notice shall be included in "
                    "all copies or substantial portions of the software the software is provided as is without warranty "
                    "of any kind express or implied including but not limited to the warranties of merchantability "
                    "fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
                    "holders be liable for any claim damages or other liability whether in an action of contract tort or "
                    "otherwise arising from out of or in connection with the software or the use or other dealings in "
                    "the software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                    "hereby granted provided that the above copyright notice and this permission notice appear in all "
                    "copies the software is provided as is and the author disclaims all warranties with regard to this "
                    "software including all implied warranties of merchantability and fitness in no event shall the "
                    "author be liable for any special direct indirect or consequential damages or any damages whatsoever "
                    "resulting from loss of use data or profits whether in an action of contract negligence or other "
                    "tortious action arising out of or in connection with the use or performance of this software"),
)


def word_frequencies(texts: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """How often each word of ``vocabulary`` occurs in the whole corpus; at most one entry a word."""
    found = texts.select(F.explode(F.filter(words(F.col(text), WORD_GAP), lambda w: w.isin(vocabulary))).alias("word"))
    counts = dict.fromkeys(vocabulary, 0)
    counts.update((r["word"], r["count"]) for r in found.groupBy("word").count().collect())
    return counts


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text: str = "text",
                  phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licenses named in each row's text.

    Returns a row for each input row: the id, ``n_words``, ``places`` (sorted
    starts of phrases, counted in words from 0, each with its label),
    ``notices`` (sorted labels of the notices found) and ``score`` (the largest
    share of a phrase's or notice's distinct words that one stretch holds, 0 if none
    reaches its threshold). Templates may have any length. Texts without words give
    empty lists and 0; an id may be null or repeat.
    """
    spark = documents.sparkSession
    # Blocks overlap by half, so each stretch lies in one block whatever the longest template is.
    stride = max((t.stretch for t in phrases + notices), default=1)
    templates = [(t, i < len(phrases), t.text.split()) for i, t in enumerate(phrases + notices)]
    vocabulary = sorted({w for _, _, ws in templates for w in ws})
    counts = word_frequencies(documents, vocabulary, text)
    order = sorted(vocabulary, key=lambda w: (counts[w], w))
    rank = {w: i for i, w in enumerate(order)}

    prefixes = []
    for template, phrase, ws in templates:
        rare_first = sorted(set(ws), key=rank.get)
        required = math.ceil(template.threshold * len(rare_first) - 1e-9)
        prefixes += [(w, i, template.label, phrase, template.stretch, ws, rare_first, required)
                     for i, w in enumerate(rare_first[:len(rare_first) - required + 1])]
    probes = spark.createDataFrame(
        prefixes, "word string, at int, label string, phrase boolean, stretch int, in_order array<string>, "
                  "rare_first array<string>, required int")
    probe_words = sorted({p[0] for p in prefixes})

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            words(F.col(text), WORD_GAP).alias("words"))
    # Blocks around the rare words only; a row without any keeps one empty entry.
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(probe_words), i)), lambda i: i.isNotNull())
    block_ids = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.array(
        F.floor(i / stride).cast("int"), F.greatest(F.floor(i / stride).cast("int") - 1, F.lit(0))))))
    rows = rows.withColumn("block_ids", block_ids)
    # The words of a whole text stay behind; only those of its blocks go on.
    blocks = (rows.select("row", "id", F.size("words").alias("n_words"), F.transform("block_ids", lambda b: F.struct(
        (b * stride).alias("start"), F.slice("words", b * stride + 1, 2 * stride).alias("words"))).alias("blocks"))
              .select("row", "id", "n_words", F.explode_outer("blocks").alias("block")))

    ordered = F.array_intersect(F.array(*map(F.lit, order)), F.col("block.words"))
    candidates = (blocks.withColumn("held", ordered)
                  .withColumn("word", F.explode_outer(F.filter("held", lambda w: w.isin(probe_words))))
                  .join(F.broadcast(probes), "word", "left"))
    here = F.array_position("held", F.col("word")) - 1
    most = 1 + F.least(here, F.col("at")) + F.least(F.size("held") - here - 1, F.size("rare_first") - F.col("at") - 1)
    in_block = F.when((F.size("held") >= F.col("required")) & (most >= F.col("required")),
                      F.size(F.array_intersect("held", "rare_first")))
    # The fullest stretch begins with a word of the template.
    begins = F.filter(F.transform("block.words", lambda w, i: F.when(F.array_contains("rare_first", w), i + 1)),
                      lambda i: i.isNotNull())
    in_stretch = F.array_max(F.transform(begins, lambda i: F.size(F.array_intersect(
        F.slice("block.words", i, F.col("stretch")), "rare_first"))))
    matched = (candidates.withColumn("in_block", in_block)
               .withColumn("shared", F.when(F.col("in_block") >= F.col("required"), in_stretch))
               .withColumn("match", F.col("shared") >= F.col("required")))
    # A start belongs to the block whose first half it lies in.
    starts = F.filter(F.sequence(F.lit(0), F.lit(stride - 1)), lambda i: F.slice(
        "block.words", i + 1, F.size("in_order")) == F.col("in_order"))
    places = F.when(F.col("match") & F.col("phrase"), F.transform(starts, lambda i: F.struct(
        (i + F.col("block.start")).cast("long").alias("start"), F.col("label").alias("label"))))
    found = matched.select("row", "id", "n_words", places.alias("places"),
                           F.when(F.col("match") & ~F.col("phrase"), F.col("label")).alias("notice"),
                           F.when(F.col("match"), F.col("shared") / F.size("rare_first")).alias("score"))
    return (found.groupBy("row", "id", "n_words")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
                 F.array_sort(F.collect_set("notice")).alias("notices"),
                 F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
            .select(F.col("id").alias(id_col), F.col("n_words").cast("long"), "places", "notices", "score"))
