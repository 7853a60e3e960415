"""Licence notices in texts, found by diagonal voting.

Every run of three words of a document is looked up among the runs of all known notices.
A match at word ``i`` of the document and word ``j`` of the notice votes for the diagonal
``i - j``: where the notice would begin. Words that were added to or taken from a copy move
the rest of it to a neighbouring diagonal, so the votes of close diagonals count together.
A span is reported when enough of the notice's words are really there.

Everything is a DataFrame expression. The notices are a short fixed list and are the only
thing broadcast; only matches and one row per document are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import common

RUN = 3
SHIFT = 6
SHARE = 0.7
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A text that shows a licence. An exact one counts only word by word, wherever it stands; it needs three words."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
)

# Opening passages and usual short statements of widespread public licences.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice("mit", "This project is licensed under the terms of the MIT license"),
    Notice(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    Notice("gpl", "This work is licensed under the GNU General Public License"),
    Notice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
)


def split_words(text: Column) -> Column:
    """The words of a text, with A-Z read as a-z: runs of digits, letters and all characters beyond ASCII."""
    parts = F.split(common.ascii_lower(text), NOT_A_WORD)
    before = (F.get(parts, 0) == "").cast("int")
    after = ((F.size(parts) > 1) & (F.get(parts, F.size(parts) - 1) == "")).cast("int")
    return F.slice(parts, before + 1, F.size(parts) - before - after)


def _runs(df: DataFrame, keep: list[str], words: str) -> DataFrame:
    """One row per word: ``at``, the run of ``RUN`` words that begins there as ``run``, and its hash ``h``."""
    shifted = [F.slice(words, k + 1, F.size(words)).alias(f"w{k}") for k in range(RUN)]
    rows = df.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    names = [f"w.w{k}" for k in range(RUN)]
    return rows.select(*keep, "at", F.concat_ws(" ", *names).alias("run"), F.xxhash64(*names).alias("h"))


def _templates(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """Every run of every notice with its place, and how many words the notice has."""
    listed = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.exact).alias("exact"), F.lit(n.text).alias("text")) for i, n in enumerate(notices)])
    rows = spark.range(1).select(F.inline(listed)).withColumn("words", split_words(F.col("text"))).withColumn("length", F.size("words"))
    runs = _runs(rows, ["notice", "label", "exact", "length"], "words").where(F.col("at") <= F.col("length") - RUN)
    return runs.withColumnRenamed("at", "place")


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES, share: float = SHARE) -> DataFrame:
    """Find licence notices in whole texts.

    Returns one row per input row: ``id_column``, ``n_words`` and ``spans``, an array sorted
    by place of ``(first_word, last_word, label, exact, share)``: the words from and to which
    a notice runs, counted from 0, and the share of its words found there, at least ``share``.
    Spans of different notices may overlap. Null, empty and wordless texts have no words and
    no spans. Rows may repeat an id, or have none; equal rows are searched once and returned
    each. Other columns are ignored.
    """
    key = ["id", "text_hash", "n_words"]
    words = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    words = words.select("id", F.xxhash64("text").alias("text_hash"), split_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    found = _runs(words, key, "words").join(F.broadcast(_templates(docs.sparkSession, notices)), ["h", "run"])

    notice = ["notice", "label", "exact", "length"]
    votes = found.groupBy(*key, *notice, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    by_diagonal = Window.partitionBy(*key, "notice").orderBy("diagonal")
    close = F.flatten(F.collect_list("places").over(by_diagonal.rangeBetween(-SHIFT, SHIFT)))
    places = F.array_distinct(F.when(F.col("exact"), F.col("places")).otherwise(close))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + (RUN - 1)))))
    rated = votes.select(*key, *notice, "diagonal", "places", (F.size(covered) / F.col("length")).alias("share"))
    spans = (
        rated.where(F.when(F.col("exact"), F.size("places") == F.col("length") - RUN + 1).otherwise(F.col("share") >= share))
        .withColumn("new", F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SHIFT, F.lit(True)))
        .withColumn("span", F.count_if("new").over(by_diagonal))
        .groupBy(*key, *notice, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).cast("long").alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + (RUN - 1)).cast("long").alias("last_word"),
            F.max("share").alias("share"),
        )
    )
    span = F.struct("first_word", "last_word", "label", "exact", "share")
    rows = words.select(*key, F.lit(None).cast(spans.select(span.alias("s")).schema["s"].dataType).alias("span"), F.lit(1).alias("copies"))
    together = rows.unionByName(spans.select(*key, span.alias("span"), F.lit(0).alias("copies")))
    per_text = together.groupBy(*key).agg(F.sort_array(F.collect_list("span")).alias("spans"), F.sum("copies").cast("int").alias("copies"))
    each = per_text.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), "spans")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every row of ``documents``: where fixed phrases stand, their labels, and those of all notices.

    ``score`` is the largest share of a notice's words found in the document, 0 if none was.
    """
    spans = F.col("spans")
    phrases = F.filter(spans, lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["first_word"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda s: s["label"]))), ",")

    return scan(common.table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
