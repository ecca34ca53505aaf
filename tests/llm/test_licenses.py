"""Licences of made-up source trees."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from platewise.llm import licenses

MIT, ISC = licenses.TEMPLATES["MIT"][-1], licenses.TEMPLATES["ISC"][-1]


def notices(spark, files):
    table = spark.createDataFrame([(f"{k}/LICENSE" if whole else f"{k}/a.py", text) for k, (whole, text) in enumerate(files)],
                                  "path string, text string")
    found = {r.path: r.notice for r in licenses.find_notices(table).collect()}
    return [found[path] for path in sorted(found, key=lambda x: int(x.split("/")[0]))]


def test_a_denied_licence_is_none(spark):
    denied = ["Not released under the MIT License.", "This file is not\nlicensed under the MIT License.",
              "It was never published under the\nMIT License."]
    kept = ["It is not a toy.\nReleased under the MIT License.", "Not covered under warranty\nReleased under the MIT License."]
    assert notices(spark, [(False, text) for text in denied + kept]) == [None] * 3 + ["MIT"] * 2


def test_a_licence_text_counts_whatever_follows_it(spark):
    components = "\n".join(f"Component {k} comes from project{k} and has its own page at example.org/{k}" for k in range(60))
    files = [(True, f"Copyright (c) 2020 Some Body\n\n{MIT}\n\n{components}"), (True, f"{components}\n\n{ISC}\n\n{components}"),
             (True, components)]
    assert notices(spark, files) == ["MIT", "ISC", None]


def test_other_columns_keep_their_names_and_values(spark):
    files = spark.createDataFrame(
        [("a/LICENSE", "Released under the MIT License.", "d1", "i1", "x"), ("a/b/f", "", "d2", "i2", "x"),
         ("a/b/f", "", "d2", "i2", "x"), (None, None, None, None, None)],
        "path string, text string, directory string, inherited string, license string")
    out = licenses.file_licenses(files)
    assert out.columns == ["path", "directory", "inherited", "notice", "similarity", "license", "license_from"]
    got = sorted([(r.path, r.directory, r.inherited, r.license, r.license_from) for r in out.collect()], key=repr)
    assert got == sorted([("a/LICENSE", "d1", "i1", "MIT", "a/LICENSE"), *[("a/b/f", "d2", "i2", "MIT", "a/LICENSE")] * 2,
                          (None, None, None, None, None)], key=repr)
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_similarity_is_the_cosine_of_weighted_word_counts(spark):
    """Against a plain version over all lines and templates."""
    templates = {"A": ["this is under licence a", "licence a applies here"], "B": ["use licence b and be happy"]}
    lines = ["this is under licence a", "licence b", "be happy under licence b", "a licence here applies to this or that", "licence"]
    files = spark.createDataFrame([(f"f{k}", line) for k, line in enumerate(lines)], "path string, text string")
    words = lambda text: re.findall("[a-z]+", text)
    known = {w for texts in templates.values() for t in texts for w in words(t)}

    def vector(text):
        weight = lambda w: (math.log((len(lines) + 2) / (sum(w in words(x) for x in lines) + 1)) + 0.01 if w in known
                            else math.log(len(lines) + 2))
        return {w: n * weight(w) for w, n in Counter(words(text)).items()}

    def cosine(a, b):
        norm = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(w, 0) for w, x in a.items()) / norm

    got = {r.path: r for r in licenses.find_notices(files, templates, least=0.5).collect()}
    for k, line in enumerate(lines):
        best, name = max((cosine(vector(line), vector(t)), name) for name, texts in templates.items() for t in texts)
        assert got[f"f{k}"].similarity == pytest.approx(best)
        assert got[f"f{k}"].notice == (name if best >= 0.5 else None)
