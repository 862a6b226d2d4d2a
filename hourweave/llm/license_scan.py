"""Licences of files, from their own notices or from the nearest licence file above them.

Whole licence files are compared with full licence texts by their word pairs,
and sentences that speak of a licence with standard notices by their words:
both by the cosine of sparse TF-IDF vectors.  SPDX lines are read as they
stand.  A file without a notice of its own inherits the licence of the nearest
ancestor directory that holds a licence file.
"""

from __future__ import annotations

from functools import lru_cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourweave.llm.stored import stored

#: Standard notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights, CC0 1.0 Universal."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]
#: Parts of words that a licence notice has.
SIGNS = ["licens", "licenc", "permission", "redistribution", "copyright"]
#: Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying)([.-][^/]*)?$"
LIKENESS = 0.7
#: What an SPDX line declares: an identifier, or several joined by AND, OR and WITH.
DECLARED = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]*\w\+?\)*)*)"
#: Ends of lines and of sentences.
LINES = r"\n|(?<=[.!?])\s+"
#: Ends of sentences that run over several lines: a full stop, or a line without words.
SENTENCES = r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*\n"
#: Parts into which the directories below one ancestor are dealt, so that a common root is no single group.
PARTS = 32


def _signed(text: Column) -> Column:
    lowered = F.lower(text)
    signs = [F.contains(lowered, F.lit(sign)) for sign in SIGNS]
    return signs[0] | signs[1] | signs[2] | signs[3] | signs[4]


@lru_cache(maxsize=1)
def full_texts() -> list[tuple[str, str]]:
    """Unabridged licences by SPDX identifier."""
    texts = sorted((resources("hourweave.llm") / "licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in texts]


def _terms(passages: DataFrame, key: str, pairs: bool) -> DataFrame:
    """(key, term, tf): words and numbers of every passage, or pairs of neighbouring ones, with their counts."""
    words = F.filter(F.split(F.lower("passage"), r"[^\p{L}\p{N}.]+|\.(?![0-9])"), lambda w: w != "")
    if pairs:
        words = F.array_compact(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))
    return passages.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))


def likeness(passages: DataFrame, templates: DataFrame, pairs: bool = False) -> DataFrame:
    """(passage_id, license, score): the template most like each of ``passages`` (passage_id, passage).

    Terms are words, or word pairs.  They weigh by how few of the templates
    have them, and 1 if none has, so names and years count little and a score
    does not depend on the other passages.  Equal scores go to the alphabetically
    first licence; a passage that shares no term with any template is left out.
    """
    known = _terms(templates, "template_id", pairs)
    total = templates.count() + 1
    rare = known.groupBy("term").agg((F.log(total / F.count("*")) + 1).alias("rare"))
    weighted = stored(known.join(rare, "term").select("template_id", "term", (F.col("tf") * F.col("rare")).alias("known"), "rare"), "template-weights")
    lengths = weighted.groupBy("template_id").agg(F.sqrt(F.sum(F.col("known") ** 2)).alias("length"))
    rare = weighted.select("term", "rare").distinct()
    mine = _terms(passages, "passage_id", pairs).join(F.broadcast(rare), "term", "left").select(
        "passage_id", "term", (F.col("tf") * F.coalesce("rare", F.lit(1.0))).alias("weight")
    )
    sizes = mine.groupBy("passage_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    scores = (
        mine.join(F.broadcast(weighted.drop("rare")), "term").groupBy("passage_id", "template_id").agg(F.sum(F.col("weight") * F.col("known")).alias("dot"))
        .join(F.broadcast(lengths), "template_id").join(F.broadcast(templates.select("template_id", "license")), "template_id").join(sizes, "passage_id")
        .select("passage_id", F.struct((-F.col("dot") / F.col("length") / F.col("size")).alias("far"), "license").alias("match"))
    )
    return scores.groupBy("passage_id").agg(F.min("match").alias("match")).select("passage_id", "match.license", (-F.col("match.far")).alias("score"))


def file_licences(
    files: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = LIKENESS, texts: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Licence of every file: (path, license, score, origin).

    ``files`` needs path (parts separated by ``/``) and text; other columns are
    ignored.  ``templates`` are notices and ``texts`` unabridged licences, each
    with its identifier.  ``origin`` is the path of the file whose notice decided:
    the file itself or a licence file above it; license, score and origin are null
    where there is none.  An SPDX line counts before all else, with score 1 and
    the licence as it is written there; then, in licence files, the likeness of the
    whole text; then the notice most like a template.  Of several licence files in
    one directory the one with the highest score counts, then the smallest path.  A
    null or empty text has no notice; a null path inherits nothing; repeated rows
    are reported each.
    """
    spark = files.sparkSession

    def table(known: list[tuple[str, str]]) -> DataFrame:
        return spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(known)], "template_id int, license string, passage string")

    files = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    is_file = F.coalesce(F.regexp_like("path", F.lit(LICENCE_FILE)), F.lit(False))
    notices = F.filter(F.array_union(F.split("text", LINES), F.split("text", SENTENCES)), _signed)

    def kept(kind: int, held: Column) -> Column:
        return F.transform(F.coalesce(held, F.array().cast("array<string>")), lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("passage")))

    found = F.concat(kept(0, notices), kept(1, F.when(is_file, F.array("text"))), kept(2, F.regexp_extract_all("text", F.lit(DECLARED))))
    passages = stored(
        files.where(_signed(F.col("text")) | is_file).select("path", F.xxhash64("text").alias("text_key"), F.explode(found).alias("found")).select("path", "text_key", "found.*"),
        "passages",
    ).withColumn("passage_id", F.xxhash64("passage"))

    # Tables with a row per notice or folder are small as files but not in memory: joins with them are told to merge, else they would be broadcast.
    def matched(kind: int, known: DataFrame, pairs: bool) -> DataFrame:
        own = passages.where(F.col("kind") == kind)
        alike = likeness(own.select("passage_id", "passage").dropDuplicates(["passage_id"]), known, pairs).where(F.col("score") >= threshold)
        return own.hint("merge").join(alike, "passage_id").select("path", "text_key", "kind", "score", "license")

    declared = passages.where("kind = 2").select("path", "text_key", "kind", F.lit(1.0).alias("score"), F.col("passage").alias("license"))
    told = matched(0, table(templates or TEMPLATES), False).union(matched(1, table(texts or full_texts()), True)).union(declared)
    best = told.groupBy("path", "text_key").agg(F.max(F.struct("kind", "score", "license")).alias("own"), F.collect_set("license").alias("all"))
    # The two BSD notices begin alike: a third clause makes the difference.
    longer = (F.col("own.license") == "BSD-2-Clause") & F.array_contains("all", "BSD-3-Clause")
    own = stored(best.select("path", "text_key", F.when(longer, "BSD-3-Clause").otherwise(F.col("own.license")).alias("license"), "own.score"), "own-licences")

    holders = own.where(is_file).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("far"), F.col("path").alias("origin"), "license")).alias("held")
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    folders = files.select(_directory(F.col("path")).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    inherited = (
        folders.select("folder", F.pmod(F.xxhash64("folder"), F.lit(PARTS)).cast("int").alias("part"), F.explode(above).alias("a"))
        .select("folder", "part", "a.*").join(holders.hint("merge"), ["above", "part"])
        .groupBy("folder").agg(F.max_by("held", "depth").alias("held"))
    )
    rows = files.select("path", F.xxhash64("text").alias("text_key"), _directory(F.col("path")).alias("folder"))
    mine = own.select(F.col("path").alias("p"), F.col("text_key").alias("k"), F.struct("license", "score", F.col("path").alias("origin")).alias("own"))
    told = rows.join(mine.hint("merge"), F.col("path").eqNullSafe(F.col("p")) & (F.col("text_key") == F.col("k")), "left").join(inherited, "folder", "left")
    taken = F.coalesce("own", F.when(F.col("held").isNotNull(), F.struct("held.license", (-F.col("held.far")).alias("score"), "held.origin")))
    return told.select("path", taken.alias("taken")).select("path", "taken.license", "taken.score", "taken.origin")


def _directory(path: Column) -> Column:
    """Path of the directory that holds a file; the root is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")
