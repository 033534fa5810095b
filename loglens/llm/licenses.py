"""Licences of files in a tree, from notices and licence files.

Lines and whole texts are compared with licence notices by the cosine of their
TF-IDF vectors; whole texts and leading comments also with full licence texts
and the standard headers of source files. A file without a notice takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.storage import materialize

# Licence identifiers and the notices that name them.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "all-rights-reserved": ["All rights reserved"],
}
GNU_HEADER = """This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public
License as published by the Free Software Foundation; either version {3} of the License, or (at your option) any later version.
This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {2}General Public License for more details.
You should have received a copy of the GNU {2}General Public License along with this {0}{4}"""
BY_POST = "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
BY_WEB = ". If not, see <https://www.gnu.org/licenses/>."
# Standard headers of source files.
HEADERS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""],
    "AGPL-3.0": [GNU_HEADER.format("program", ":", "Affero ", "3", BY_WEB)],
    "GPL-2.0": [GNU_HEADER.format("program", ";", "", "2", end) for end in (BY_POST, BY_WEB)],
    "GPL-3.0": [GNU_HEADER.format("program", ":", "", "3", BY_WEB)],
    "LGPL-2.1": [GNU_HEADER.format("library", ";", "Lesser ", "2.1", end) for end in (BY_POST, BY_WEB)],
    "LGPL-3.0": [GNU_HEADER.format("program", ":", "Lesser ", "3", BY_WEB)],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
}
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
HOLDER = re.compile(r"(?im)^.*\bcopyright\s+(?:\(c\)|©|\d{4}).*$")
COMMENT = re.compile(r'(?:\s*(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?:#|//|--|;|%)[^\n]*(?:\n|\Z)))+', re.S)
SHEBANG = re.compile(r"#![^\n]*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


@functools.cache
def long_templates() -> dict[str, list[str]]:
    """The headers, and the licence texts kept beside this module."""
    found = {name: list(texts) for name, texts in HEADERS.items()}
    for file in sorted(resources.files("loglens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


def long_parts(text: str) -> set[str]:
    """The whole text and its leading comment, without the lines that name
    holders of copyright."""
    text = SHEBANG.sub("", text, count=1) if text.startswith("#!") else text
    comment = COMMENT.match(text)
    return {HOLDER.sub("", part) for part in (text, comment[0] if comment else text)}


class Templates:
    """TF-IDF vectors of the templates. Terms that no template has count as
    rare as a term can be."""

    def __init__(self, files: int, containing: dict[str, int], templates: dict[str, list[str]],
                 long: dict[str, list[str]]):
        self.rare = math.log(files + 2)
        self.idf = {t: self.rare - math.log(n + 1) for t, n in containing.items()}
        self.vectors = [(name, self.vector(terms(text))) for name, texts in templates.items() for text in texts]
        self.short_terms = {t for _, vector in self.vectors for t in vector}
        vectors = [(name, self.vector(terms(HOLDER.sub("", text)))) for name, texts in long.items() for text in texts]
        self.names = [name for name, _ in vectors]
        self.places = {t: i for i, t in enumerate(sorted({t for _, vector in vectors for t in vector}))}
        self.long = np.zeros((len(vectors), len(self.places)))
        for row, (_, vector) in zip(self.long, vectors):
            row[[self.places[t] for t in vector]] = list(vector.values())

    def vector(self, found: list[str]) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.rare) for t, n in Counter(found).items()}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / norm for t, w in weights.items()}

    def best(self, text: str, threshold: float) -> tuple[float, str]:
        """The greatest cosine with a template, of any line, the leading comment
        or the whole text. A licence text or header that reaches the threshold
        counts before single lines, as it can contain "All rights reserved"."""
        top = (0.0, "")
        for part in {*text.split("\n"), text}:
            found = terms(part)
            if self.short_terms.isdisjoint(found):
                continue
            vector = self.vector(found)
            for name, template in self.vectors:
                cosine = sum(w * vector[t] for t, w in template.items() if t in vector)
                top = max(top, (cosine, name))
        long = (0.0, "")
        for part in long_parts(text) if self.names else ():
            shared = [(self.places[t], w) for t, w in self.vector(terms(part)).items() if t in self.places]
            if shared:
                at, weights = zip(*shared)
                cosines = self.long[:, at] @ np.array(weights)
                long = max(long, (float(cosines.max()), self.names[cosines.argmax()]))
        return long if long[0] >= threshold else max(top, long)


def term_files(files: DataFrame, text_col: str, templates: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and of those that contain each template term."""
    wanted = {t for text in templates for t in terms(text)}

    def count(stream):
        seen = Counter(dict.fromkeys(wanted, 0))
        for batch in stream:
            for text in batch.column(0).to_pylist():
                seen.update(wanted.intersection(terms(text or "")))
                seen[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                         ["term", "n"])

    sums = files.select(text_col).mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in sums.collect()}  # one row per template term
    return counts.pop("", 0), {t: counts.get(t, 0) for t in wanted}


def file_licences(files: DataFrame, threshold: float = 0.8, path_col: str = "path", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, long: dict[str, list[str]] | None = None) -> DataFrame:
    """The rows of ``files`` without the text, with ``own_licence``,
    ``similarity``, ``licence`` and ``inherited_from``.

    ``own_licence`` is the template nearest to any line or the whole text, or of
    ``long`` (by default licence texts and headers) to the leading comment or
    the whole text; null
    when its cosine stays below ``threshold``; null and empty texts have none.
    Otherwise ``licence`` comes from the nearest directory above with a licence
    file (named LICENSE, COPYING or NOTICE), named in ``inherited_from``; of
    several such files in one directory the most similar counts. A null path
    inherits nothing. Columns named like the new ones are replaced, and so is
    ``_directory``. Paths are separated by ``/``.
    """
    long = long_templates() if long is None else long
    every = [text for found in (templates, long) for texts in found.values() for text in texts]
    known = functools.partial(Templates, *term_files(files, text_col, every), templates, long)
    new = ["own_licence", "similarity", "licence", "inherited_from", "_directory"]
    kept = [c for c in files.columns if c not in (*new, text_col)]
    rows = files.select(*kept, text_col)

    def scan(stream):
        vectors = known()
        for batch in stream:
            found = [vectors.best(t or "", threshold) for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n if s >= threshold else None for s, n in found], pa.string()),
                 pa.array([s for s, _ in found], pa.float64())], [*kept, "own_licence", "similarity"])

    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField("own_licence", T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
    scanned = materialize(files.sparkSession, rows.mapInArrow(scan, schema), "own-licences")
    scanned = scanned.withColumn("_directory", F.regexp_replace(path_col, "/?[^/]*$", ""))

    given = (scanned.filter(F.col("own_licence").isNotNull() & F.col(path_col).rlike(LICENCE_FILE))
             .groupBy(F.col("_directory").alias("above"))
             .agg(F.max(F.struct("similarity", "own_licence"))["own_licence"].alias("given")))
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.select(F.regexp_replace(path_col, "/?[^/]*$", "").alias("_directory")).dropna().distinct()
                 .select("_directory", F.explode(F.array_distinct(above)).alias("above")).join(given, "above")
                 .groupBy("_directory").agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("nearest")))
    own = F.col("own_licence").isNotNull()
    return scanned.join(inherited, "_directory", "left").select(
        *kept, "own_licence", "similarity", F.coalesce("own_licence", "nearest.given").alias("licence"),
        F.when(~own, F.col("nearest.above")).alias("inherited_from"))
