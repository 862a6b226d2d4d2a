import math
import re
from collections import Counter
from pathlib import Path

import pytest

from hourweave.llm.license_scan import TEMPLATES, file_licences, full_texts, likeness

APACHE = "Licensed under the Apache License, Version 2.0."


def test_notices_and_inheritance(spark):
    rows = [
        ("a/LICENSE", TEMPLATES[3][1]), ("a/b/COPYING.txt", TEMPLATES[4][1]), ("a/b/LICENSE", "Nothing to see. No licence."),
        ("a/one.py", "print"), ("a/b/c/d/two.py", "prose " * 50000), ("a/b/three.py", f"Some text. Then more.\n{APACHE} And on it goes."),
        ("a/four.py", "We speak of licences and permissions here, in prose that grants none at all."), ("top.py", None), ("e/five.py", ""),
        (None, APACHE), (None, "plain"), ("a/one.py", "print"), ("ab/six.py", "near a, not in it"),
    ]
    found = sorted((r.path or "", r.license or "", r.origin or "") for r in file_licences(spark.createDataFrame([(*r, 0) for r in rows], "path string, text string, score int")).collect())
    assert found == sorted([
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/COPYING.txt", "GPL-3.0", "a/b/COPYING.txt"), ("a/b/LICENSE", "GPL-3.0", "a/b/COPYING.txt"),
        ("a/one.py", "MIT", "a/LICENSE"), ("a/one.py", "MIT", "a/LICENSE"), ("a/b/c/d/two.py", "GPL-3.0", "a/b/COPYING.txt"),
        ("a/b/three.py", "Apache-2.0", "a/b/three.py"), ("a/four.py", "MIT", "a/LICENSE"), ("top.py", "", ""), ("e/five.py", "", ""),
        ("", "Apache-2.0", ""), ("", "", ""), ("ab/six.py", "", ""),
    ])


def test_every_template_finds_itself(spark):
    rows = [(f"{i}/file", f"First line\n{text}\nlast line") for i, (_, text) in enumerate(TEMPLATES)]
    found = {r.path: r.license for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{i}/file": name for i, (name, _) in enumerate(TEMPLATES)}


def test_whole_licence_files_hold_for_what_lies_below(spark):
    kept = sorted((Path(__file__).parent / "licence_files").iterdir())
    texts = {file.stem: file.read_text(encoding="utf-8") for file in kept}
    assert texts and not set(texts.values()) & {text for _, text in full_texts()}
    texts |= {f"{name}-own": f"Copyright (c) 2020 Some Authors\n\n{text}" for name, text in full_texts()}
    rows = [row for name, text in texts.items() for row in ((f"{name}/LICENSE", text), (f"{name}/src/code.py", "print"))]
    found = {r.path: r.license for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: path.split("/")[0].rsplit("-", 1)[0] for path, _ in rows}


def test_headers_over_several_lines_and_declared_identifiers(spark):
    header = """# Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import os"""
    rows = [
        ("GPL-3.0", header), ("GPL-2.0", header.replace("version 3", "version 2")), ("AGPL-3.0", header.replace("GNU", "GNU Affero")),
        ("MIT", "// SPDX-License-Identifier: MIT\nuse x;"), ("Zlib OR (MIT AND ISC)", f"/* SPDX-License-Identifier: Zlib OR (MIT AND ISC)*/\n{APACHE}"),
    ]
    found = file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {name: name for name, _ in rows}


def test_clauses_tell_the_bsd_notices_apart(spark):
    texts = dict(full_texts())
    rows = [(name, "".join(f"# {line}\n" for line in texts[name].splitlines()) + "import os") for name in ("BSD-2-Clause", "BSD-3-Clause")]
    found = file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {name: name for name, _ in rows}


def test_likeness_equals_plain_cosines(spark):
    def plain_terms(text):
        return Counter(w for w in re.split(r"[^\w.]+|\.(?![0-9])", text.lower().replace("_", " ")) if w)

    known = [plain_terms(text) for _, text in TEMPLATES]
    rare = {term: math.log((len(known) + 1) / sum(term in k for k in known)) + 1 for k in known for term in k}
    weighted = [{t: n * rare[t] for t, n in k.items()} for k in known]
    passages = [text for _, text in TEMPLATES] + [" ".join(text.split()[::2]) + " 2024 by Someone" for _, text in TEMPLATES] + ["nothing alike"]
    expected = {}
    for i, text in enumerate(passages):
        mine = {t: n * rare.get(t, 1.0) for t, n in plain_terms(text).items()}
        scores = [
            (-sum(w * k.get(t, 0) for t, w in mine.items()) / math.hypot(*k.values()) / math.hypot(*mine.values()), name)
            for k, (name, _) in zip(weighted, TEMPLATES)
        ]
        if min(scores)[0]:
            expected[i] = -min(scores)[0]
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template_id int, license string, passage string")
    found = likeness(spark.createDataFrame(list(enumerate(passages)), "passage_id long, passage string"), templates)
    assert {r.passage_id: r.score for r in found.collect()} == pytest.approx(expected)


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_nothing_that_grows_with_the_files_is_broadcast(spark):
    files = spark.createDataFrame([(f"a/{i}/{name}", f"SPDX-License-Identifier: {held}") for i in range(3) for name, held in (("LICENSE", "MIT"), ("b.txt", "ISC"))], "path string, text string")
    assert "BroadcastExchange" not in file_licences(files)._jdf.queryExecution().executedPlan().toString()
