"""Finding the licence of every file of a source tree.

Each line of a file, the comment at its start with each paragraph of it, and a
licence file as a whole, are compared with the templates, which are usual notices
and whole licence texts: cosine of their word vectors, in which a word weighs more the fewer
files have it.  A word that no template has weighs as much as one in a single
file.  The most similar template counts if the cosine reaches ``least``.  Of a
licence file that has more than one licence text, parts as long as the text are
compared too.  What stands "not ... under" a licence counts for nothing.

A file without a notice of its own takes the licence of the nearest directory
above it (or its own) that holds a licence file.  Directories are matched once
each, whatever number of files they have.

A null or empty text has no notice.  A null path is outside every directory.
Of several licence files in a directory the most similar one counts, then the
first by name.  Repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.storage import keep
from platewise.llm.words import hashed_words, text_blocks, word_bytes

LEAST_COSINE = 0.75
# Names of files that speak for their directory.
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)(?:[-.][^/]*)?$"

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
        "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} "
        "for more details. You should have received a copy of the GNU {0} along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.")
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
           "compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0")


def _gnu(name: str, version: str) -> list[str]:
    """The usual header, whole and without what follows its first sentence."""
    header = _GNU.format(name, version)
    return [header, header.split(" This program is distributed")[0]]


# Usual notices by SPDX identifier.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   _APACHE, _APACHE + " Unless required by applicable law or agreed to in writing, software distributed "
                   'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
                   "either express or implied. See the License for the specific language governing permissions and "
                   "limitations under the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0-or-later", *_gnu("General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                *_gnu("General Public License", "2")],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                 *_gnu("Lesser General Public License", "3")],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "BSD-3-Clause": ["Released under the 3-clause BSD License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
}
# Whole licence texts, in files named by identifier.
for _file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
    TEMPLATES.setdefault(_file.stem, []).append(_file.read_text(encoding="utf-8"))
# The AGPL has the GPL's text with another name and one other section.
TEMPLATES["AGPL-3.0"].append(re.sub("(?i)GNU General", "GNU Affero General", TEMPLATES["GPL-3.0"][-1]))
# A comment at the start of a file, in usual languages, and what parts its paragraphs.
_COMMENT = re.compile(
    rb"""\s*(?:\#![^\n]*\n\s*)?(?:/\*.*?\*/|<!--.*?-->|\(\*.*?\*\)|\"{3}.*?\"{3}|'{3}.*?'{3}"""
    rb"""|(?:[ \t]*(?:\#|//|--|;|%)[^\n]*(?:\n|\Z))+)""", re.S)
_PARAGRAPH = re.compile(rb"\n[^\w\n]*\n")
_WORD_BYTES = word_bytes("[0-9A-Za-z]")
_LINE_BYTES = np.arange(256) != ord("\n")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# From "not released under" to the end of the sentence or of the line that has the name.
_DENIED = re.compile(rb"\b(?:not|never|no longer)(?:[^\w.;:]+\w+){0,3}?[^\w.;:]+under\b(?:\W+(?:the|an?|any)\b)?\W*[^.\n]*", re.I)


def _words(text: bytes) -> list[bytes]:
    return _WORD.findall(_DENIED.sub(b" ", text.lower()))


def document_frequency(files: DataFrame, vocabulary: list[bytes], text: str) -> dict[bytes, int]:
    """How many files have each word of the templates."""
    data = b" ".join(vocabulary)
    known = hashed_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), _WORD_BYTES).hashes
    order = np.argsort(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, block, offsets in text_blocks(batch.column(0)):
                words = hashed_words(block, offsets, _WORD_BYTES)
                place = np.minimum(np.searchsorted(known[order], words.hashes), len(known) - 1)
                at = np.flatnonzero(known[order][place] == words.hashes)
                file = np.searchsorted(words.first, at, side="right") - 1
                total += np.bincount(np.unique(file * len(known) + order[place[at]]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "n"])

    rows = files.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {vocabulary[r.word]: r.n for r in rows.collect()}


class Matcher:
    """Compares passages with templates by the cosine of their word vectors."""

    def __init__(self, templates: dict[str, list[str]], frequency: dict[bytes, int], files: int):
        self.unknown = math.log(files + 2)
        self.weight = {w: math.log((files + 2) / (n + 1)) + 0.01 for w, n in frequency.items()}
        self.names = [name for name, texts in templates.items() for _ in texts]
        self.having = defaultdict(list)  # by word, the templates that have it
        self.rarest, self.texts = set(), []
        for k, text in enumerate(t for texts in templates.values() for t in texts):
            words = _words(text.encode())
            for word, x in self.vector(words).items():
                self.having[word].append((k, x))
            rarest = max(words, key=lambda w: (self.weight.get(w, 0), w))
            self.rarest.add(rarest)
            if "\n\n" in text:
                self.texts.append((rarest, words.index(rarest), len(words)))

    def vector(self, words: list[bytes]) -> dict[bytes, float]:
        vector = {w: n * self.weight.get(w, self.unknown) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        return {w: x / norm for w, x in vector.items()}

    def best(self, words: list[bytes]) -> tuple[float, str]:
        """The highest cosine of a template, and its name."""
        cosine = [0.0] * len(self.names)
        for word, own in self.vector(words).items():
            for k, x in self.having.get(word, ()):
                cosine[k] += own * x
        return max(zip(cosine, self.names))

    def parts(self, words: list[bytes]) -> Iterator[list[bytes]]:
        """Parts of a file that are as long as a licence text and have its rarest
        word in the same place, one after the other."""
        places = defaultdict(list)
        for k, word in enumerate(words):
            places[word].append(k)
        for rarest, place, length in self.texts:
            end = 0
            for k in places.get(rarest, ()):
                if k >= end:
                    start = max(0, k - place)
                    end = start + length
                    yield words[start:end]


def find_notices(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_COSINE,
                 text: str = "text", path: str = "path") -> DataFrame:
    """``files`` without their text, with the columns notice (or null) and
    similarity (of the best passage that has a word of a template)."""
    vocabulary = sorted({w for texts in templates.values() for t in texts for w in _words(t.encode())})
    frequency, total = document_frequency(files, vocabulary, text), files.count()
    # Compared are passages that speak of a licence or have a template's rarest word.
    names = [c for c in files.columns if c not in (text, "notice", "similarity")]
    license_file = re.compile(LICENSE_FILE)
    matcher = Matcher(templates, frequency, total)
    marks = re.compile(b"|".join(sorted(matcher.rarest | {b"licen", b"redistribut", b"permission"})))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, name in zip(batch.column(text), batch.column(path)):
                content = (value.as_py() or "").encode()
                passages = []
                if marks.search(content.lower()):
                    content = _DENIED.sub(b" ", content)
                    passages = content.split(b"\n")
                    if comment := _COMMENT.match(content):
                        passages += [comment[0], *_PARAGRAPH.split(comment[0])]
                    passages = [_words(x) for x in passages if marks.search(x.lower())]
                    if license_file.search(name.as_py() or ""):
                        passages += [_words(content), *matcher.parts(_words(content))]
                found.append(max(map(matcher.best, passages), default=(0.0, None)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array([n if s >= least else None for s, n in found], pa.string()),
                 pa.array([s for s, _ in found], pa.float64())], names=[*names, "notice", "similarity"])

    schema = T.StructType([*[files.schema[n] for n in names], T.StructField("notice", T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
    return files.mapInArrow(scan, schema)


def file_licenses(files: DataFrame, **options) -> DataFrame:
    """``files`` (path, text and others) without their text, with the columns
    notice, similarity, license, and license_from: the path that it is from."""
    found = keep(find_notices(files, **options).drop("license", "license_from"), "notices")
    directory = F.regexp_replace(F.coalesce("path", F.lit("")), "[^/]*$", "")
    speaks = (found.where(F.col("path").rlike(LICENSE_FILE) & F.col("notice").isNotNull())
              .groupBy(directory.alias("above"))
              .agg(F.min(F.struct(-F.col("similarity"), "path", "notice")).alias("from")))
    # Every directory with all those above it, the deepest last.
    parts = F.split("directory", "/")
    above = found.select(directory.alias("directory")).distinct().select("directory", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.when(n == 1, "").otherwise(
            F.concat(F.array_join(F.slice(parts, F.lit(1), n - 1), "/"), F.lit("/"))))).alias("above"))
    nearest = above.join(speaks, "above").groupBy("directory").agg(
        F.max_by("from", F.length("above")).alias("inherited"))
    # Names are qualified, as ``files`` may have columns of the same names as ``nearest``.
    own, inherited = F.col("file.notice"), F.col("nearest.inherited")
    return found.alias("file").join(nearest.alias("nearest"), directory == F.col("nearest.directory"), "left").select(
        "file.*", F.coalesce(own, inherited["notice"]).alias("license"),
        F.when(own.isNotNull(), F.col("file.path")).otherwise(inherited["path"]).alias("license_from"))
