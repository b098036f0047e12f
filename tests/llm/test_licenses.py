"""License scans against a plain comparison at every place."""

from __future__ import annotations

import random
import re

from adtrail.llm.licenses import NOTICES, license_notices


def grams(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]


def plainly(text):
    """Licenses with a notice that stands here word for word, unless a notice that starts within four words holds more of the text."""
    g, fits = grams(text), []
    for name, texts in NOTICES.items():
        for notice in map(grams, texts):
            parts = set(notice)
            if not parts or len(parts & set(g)) < 0.8 * len(parts):
                continue
            for i in range(len(g)):
                held = len(parts & set(g[i:i + len(notice)]))
                if held >= 0.8 * len(parts):
                    fits.append((held, held / len(parts), name, -i))
    return {f[2] for f in fits if f[1] == 1 and f == max(x for x in fits if abs(x[3] - f[3]) < 5)}


def test_notices(spark):
    r = random.Random(6)
    prose = lambda n: " ".join(r.choice("alpha beta gamma licensed under the license version of public".split()) for _ in range(n))
    rows = [None, "", "MIT", prose(60_000)]
    for texts in NOTICES.values():
        for text in texts:
            rows += [f"{prose(r.randrange(0, 90))}\n{text}. {prose(r.randrange(0, 50))}", text.upper(), text[:len(text) // 3]] if grams(text) else []
    rows.append("Redistribution and use in source and binary forms with or without changes are permitted; redistribution and use in source")
    near = NOTICES["MIT"][2].replace("copy of this software", "copy of that software")
    rows += [near, f"{NOTICES['MIT'][0]} and {NOTICES['GPL-2.0'][0]}. " * 2]
    docs = spark.createDataFrame([(i, t, "l", 1) for i, t in enumerate(rows)], "doc_id long, text string, license string, start int")
    got = license_notices(docs).collect()
    exact = {(x.doc_id, x.license) for x in got if x.share == 1}
    assert exact == {(i, name) for i, t in enumerate(rows) for name in plainly(t)}
    assert [(x.license, x.times) for x in got if x.doc_id == len(rows) - 2] == [("MIT", 1)]
    assert license_notices(docs.limit(0)).count() == 0


GNU_HEADER = """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """3. Neither the name of Example Labs nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""


def test_headers_as_files_hold_them(spark):
    cases = [
        (GNU_HEADER.format("General Public License", "3"), {"GPL-3.0"}), (GNU_HEADER.format("General Public License", "2"), {"GPL-2.0"}),
        (GNU_HEADER.format("Lesser General Public License", "2.1"), {"LGPL-2.1"}), (GNU_HEADER.format("Affero General Public License", "3"), {"AGPL-3.0"}),
        (TWO_CLAUSES + DISCLAIMER, {"BSD-2-Clause"}), (TWO_CLAUSES + THIRD + DISCLAIMER, {"BSD-3-Clause"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}), ("/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", {"(GPL-2.0-only OR MIT)"}),
        ("Copyright Example. All rights\nreserved.", {"all rights reserved"}), ("small rights reservedly", set()), (None, set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = license_notices(docs).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(cases))] == [names for _, names in cases]


def test_spdx_lines_are_counted_and_placed(spark):
    text = "one two SPDX-License-Identifier: MIT-0. three\nSPDX-License-Identifier: MIT\nSPDX-License-Identifier: MIT"
    found = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {r.license: (r.first_word, r.times) for r in found} == {"MIT-0": (2, 1), "MIT": (8, 2)}


def test_short_notices_of_a_caller(spark):
    docs = spark.createDataFrame([(1, "For INTERNAL use, only: internal use only")], "doc_id long, text string")
    assert [tuple(r) for r in license_notices(docs, {"internal": ["internal use only"]}).collect()] == [(1, "internal", 1.0, 1, 2)]
