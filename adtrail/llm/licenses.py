"""License scans: which known notices stand in a document, with built-in functions only.

Notices and texts are lower-cased and cut into words of letters and digits, and those
into shingles of five words. A notice has BANDS MinHash values: its smallest shingle
under each of BANDS hash functions. A window of text retrieves a notice if one of them
is the same for both. Such a window holds that very shingle, so instead of hashing each of
the many overlapping windows BANDS times, the text's shingles are looked up among the
notices' values, which finds at least the same windows. A copy that keeps 0.8 of a notice's
shingles lacks all BANDS values with a probability of at most 0.2 ** BANDS if these are
distinct, below one in a hundred thousand. Each window found is then verified exactly: it must
contain at least 0.8 of the notice's shingles.

Notices share passages: a three-clause BSD license holds most of the two-clause one, and the headers of the GNU licenses differ in a
word. Of notices that start within four words of each other, and so overlap, the one with the most shingles found counts.

Notices of fewer than five words have no shingle and are searched as they stand, as are SPDX lines, whose license is the
expression that they state.

Defined cases: null and empty texts hold no notice; rows that share an id are taken as one document; repeated notices are
counted; a text may be of any length; other columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 8
CONTAINED = 0.8

_GNU = ("{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        "the Free Software Foundation; {version}")
_LATER = "either version {} of the License, or (at your option) any later version"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(name: str, version: str) -> list[str]:
    return [_GNU.format(program="This program", name=name, version=_LATER.format(version)),
            _GNU.format(program="This program", name=name, version=f"version {version} of the License")]


#: Usual notices of common licenses: headers of files, short statements, and how the full texts begin.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu("General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", *_gnu("General Public License", "2")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", *_gnu("Lesser General Public License", "3")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", *_gnu("Lesser General Public License", "2.1")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", *_gnu("Affero General Public License", "3")],
    # The opening alone doesn't tell which BSD license follows.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0",
                "Eclipse Public License - v 2.0"],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "Creative Commons Legal Code CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "all rights reserved": ["All rights reserved"],
}

_WORD = r"[\p{L}\p{N}]+"
_SPDX = r"SPDX-License-Identifier:\s*"
_ID = r"\(*[\w+-]+(?:\.[\w+-]+)*\)*"
_JOINT = r"[ \t]+(?:AND|OR|WITH)[ \t]+"


def shingles(text: str) -> F.Column:
    """The hashes of all runs of five words of a text column.

    The words are bound as a variable of a one-element transform. As a column of
    their own the optimizer could copy their expression into the inner function,
    which would then cut the text anew for every shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(w):
        starts = F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(0), F.size(w) - SHINGLE)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))

    return F.transform(F.array(words), hashed)[0]


def _ranked(band: int):
    return lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("rank"), s.alias("value"))


def templates(spark: SparkSession, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(license, template, value, at): each notice's shingles, and its MinHash values with their places."""
    rows = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    hashed = spark.createDataFrame(rows, "license string, text string").select("license", shingles("text").alias("shingles"))
    values = F.array_distinct(F.array(*[
        F.array_min(F.transform("shingles", _ranked(band)))["value"] for band in range(BANDS)]))
    return (hashed.where(F.size("shingles") > 0).select("license", F.col("shingles").alias("template"), F.explode(values).alias("value"))
            .withColumn("at", F.array_position("template", F.col("value")).cast("int") - 1))


def stated_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, share, first_word, times) of notices under five words and of SPDX lines."""
    short = []
    for name, texts in (notices or NOTICES).items():
        for words in (re.findall(r"[^\W_]+", text) for text in texts):
            if 0 < len(words) < SHINGLE:
                pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}]){r'[^\p{L}\p{N}]+'.join(words)}(?![\p{{L}}\p{{N}}])"
                short.append(F.struct(F.lit(name).alias("license"), F.lit(pattern).alias("pattern")))
    expressions = F.array_distinct(F.regexp_extract_all("text", F.lit(f"{_SPDX}({_ID}(?:{_JOINT}{_ID})*)"), F.lit(1)))
    stated = F.transform(expressions, lambda e: F.struct(e.alias("license"), F.concat(
        F.lit(_SPDX + r"\Q"), e, F.lit(rf"\E(?![\w+)-]|\.\w|{_JOINT}{_ID})")).alias("pattern")))
    searched = docs.select("doc_id", "text", F.explode(F.concat(F.array(*short), stated) if short else stated).alias("notice"))
    found = searched.select("doc_id", "text", "notice.*").where(F.expr("text RLIKE pattern"))
    before = F.left("text", F.regexp_instr("text", F.col("pattern")) - 1)
    return found.select("doc_id", "license", F.lit(1.0).alias("share"), F.regexp_count(before, F.lit(_WORD)).alias("first_word"),
                        F.regexp_count("text", F.col("pattern")).cast("long").alias("times"))


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, share, first_word, times): the notices that each document holds."""
    known = templates(docs.sparkSession, notices)
    values = [r.value for r in known.select("value").distinct().collect()]  # at most BANDS for each notice
    hashed = docs.select("doc_id", shingles("text").alias("shingles"))
    hits = F.filter(F.transform("shingles", lambda s, i: F.struct(i.alias("position"), s.alias("value"))), lambda x: x["value"].isin(values))
    # explode would have the optimizer add a filter that computes all shingles a second time
    placed = hashed.select("doc_id", "shingles", F.explode_outer(hits).alias("hit")).where("hit is not null").select("doc_id", "shingles", "hit.*")
    found = placed.join(F.broadcast(known), "value").withColumn("start", F.greatest(F.lit(0), F.col("position") - F.col("at")))
    window = F.slice("shingles", F.col("start") + 1, F.size("template"))
    held, whole = F.size(F.array_intersect("template", window)), F.size(F.array_distinct("template"))
    fitting = found.select("doc_id", "start", "license", held.alias("held"), (held / whole).alias("share")).where(F.col("share") >= CONTAINED)
    best = fitting.groupBy("doc_id", "start").agg(F.max(F.struct("held", "share", "license")).alias("best"))
    overlapping = Window.partitionBy("doc_id").orderBy("start").rangeBetween(1 - SHINGLE, SHINGLE - 1)
    # Of equally good ones the first counts.
    rank = F.struct("best", (-F.col("start")).alias("first"))
    kept = best.withColumn("rank", rank).withColumn("top", F.max("rank").over(overlapping)).where("rank = top")
    verified = kept.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        F.max("best.share").alias("share"), F.min("start").alias("first_word"), F.count("*").alias("times"))
    return (verified.unionByName(stated_notices(docs, notices)).groupBy("doc_id", "license")
            .agg(F.max("share").alias("share"), F.min("first_word").alias("first_word"), F.sum("times").alias("times")))
