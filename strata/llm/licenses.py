"""Find the licence of every file: by its own notice, else from the nearest directory above.

Whole licence files and the comments that files begin with are compared with full
licence texts and standard headers, and each line with short notices and with the SPDX
tags of source files, by the cosine of sparse TF-IDF vectors.  A file without a notice inherits from the licence file in its own
directory or in the nearest one above.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize

# Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution License CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
GNU_HEADER = """This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
General Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
option) any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License
for more details. You should have received a copy of the GNU {name} General Public License along with this {what}."""
# What files of a work say at their top, by SPDX identifier.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-2.0": GNU_HEADER.format(what="program", name="", version="2"),
    "GPL-3.0": GNU_HEADER.format(what="program", name="", version="3"),
    "LGPL-2.1": GNU_HEADER.format(what="library", name="Lesser", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(what="library", name="Lesser", version="3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
TAG = "SPDX-License-Identifier:"
COMMENT_START = r'^\s*(#|//|--|;|%|\*|/\*|<!--|""")'
COMMENT = r'^\s*(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?""")'
COMMENT_LINE = r"^\s*(#|//|--|;|%|\*|$)"
TERM = re.compile(r"[^\W_]+")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


class Templates:
    """Sparse TF-IDF vectors of texts ``(license, text)``.

    Words weigh by how few templates have them, and never nothing, so the result for a
    passage depends neither on the number of files nor on how many of them share it.
    """

    def __init__(self, texts: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.licenses = [license for license, _ in texts]
        self.counts = [Counter(TERM.findall(text.lower())) for _, text in texts]
        self.held = Counter(w for c in self.counts for w in c)
        self.unknown = 1 + math.log(len(texts) + 1)
        self.idf = {w: self.unknown - math.log(n + 1) for w, n in sorted(self.held.items())}
        self.squares = [{w: (n * self.idf[w]) ** 2 for w, n in c.items()} for c in self.counts]
        self.norms = [math.sqrt(sum(square.values())) for square in self.squares]

    def telling(self) -> list[str]:
        """Words of which a passage needs at least one to come up to the threshold with any template.

        Short words, which most texts have, are left out as far as that holds.
        """
        telling, left = set(self.idf), [0.99 * (self.threshold * norm) ** 2 for norm in self.norms]
        for w in sorted(self.idf, key=lambda w: (len(w), -self.held[w], w)):
            after = [rest - square.get(w, 0) for square, rest in zip(self.squares, left)]
            if min(after) > 0:
                left = after
                telling.discard(w)
        return sorted(telling)


def likely_lines(files: DataFrame, notices: Templates) -> DataFrame:
    """Lines ``(path, passage)`` that can come up to the threshold with a notice.  Most files are passed over as a whole."""
    telling = rf"(?<![a-z0-9])(?:{'|'.join(notices.telling())})(?![a-z0-9])"
    vocabulary = F.array(*map(F.lit, notices.idf))
    weights = F.create_map(*(F.lit(x) for pair in notices.idf.items() for x in pair))
    others = F.size(F.filter("words", lambda w: ~F.array_contains(vocabulary, w)))
    shared = F.aggregate(F.filter("words", lambda w: F.array_contains(vocabulary, w)), F.lit(0.0),
                         lambda total, w: total + F.element_at(weights, w))
    # with a lighter shared part than this, no template can come up to the threshold
    enough = shared ** 2 >= notices.threshold ** 2 / (1 - notices.threshold ** 2) * others * notices.unknown ** 2
    return (files.where(F.lower("text").rlike(telling))
            .select("path", F.explode(F.split("text", r"\R")).alias("passage")).where(F.lower("passage").rlike(telling))
            .withColumn("words", words(F.col("passage"))).where(enough).select("path", "passage"))


def matched(passages: DataFrame, templates: Templates) -> DataFrame:
    """Best template for each of ``(path, passage)`` that comes up to the threshold: ``(path, license, similarity)``."""
    spark, threshold, unknown, idf = passages.sparkSession, templates.threshold, templates.unknown, templates.idf
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    vectors = F.broadcast(spark.createDataFrame(
        [(n, templates.licenses[n], w, times * idf[w] / templates.norms[n])
         for n, c in enumerate(templates.counts) for w, times in c.items()],
        "template int, license string, word string, weight double"))
    likely = materialize(passages.select("path", F.sha2("passage", 256).alias("key"), "passage"))
    # a passage that many files share is compared once
    counted = (likely.groupBy("key").agg(F.first("passage").alias("passage")).withColumn("words", words(F.col("passage")))
               .select("key", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("key", "length", "word").agg(F.count("*").alias("tf")))
    norm = (counted.join(known, "word").groupBy("key", "length")
            .agg(F.sum((F.col("tf") * F.col("idf")) ** 2).alias("square"), F.sum("tf").alias("known"))
            .select("key", F.sqrt(F.col("square") + (F.col("length") - F.col("known")) * unknown ** 2).alias("norm")))
    dots = (counted.join(known, "word").join(vectors, "word").groupBy("key", "template", "license")
            .agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("dot")))
    best = (dots.join(norm, "key").where(F.col("dot") >= threshold * F.col("norm")).groupBy("key")
            .agg(F.max(F.struct((F.col("dot") / F.col("norm")).alias("similarity"), F.col("license"))).alias("best")))
    return likely.select("path", "key").join(best, "key").select("path", "best.license", "best.similarity")


def full_texts() -> list[tuple[str, str]]:
    """Whole licence texts by SPDX identifier."""
    return [(file.stem, file.read_text(encoding="utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def tags() -> list[tuple[str, str]]:
    """SPDX tags of the licences that have a notice, a header or a text here."""
    known = sorted({*NOTICES, *HEADERS, *(license for license, _ in full_texts())})
    return [(license, f"{TAG} {license}{suffix}") for license in known
            for suffix in (("", "-only", "-or-later") if "GPL" in license else ("",))]


def top_comment(text: Column) -> Column:
    """The comment that a file begins with; empty if it begins with something else."""
    lines = F.split(text, r"\R")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT_LINE)), True)
    block = F.regexp_extract(text, COMMENT, 1)
    comment = F.array_join(F.when(code > 0, F.slice(lines, 1, (code - 1).cast("int"))).otherwise(lines), "\n")
    return F.when(~text.rlike(COMMENT_START), "").when(block != "", block).otherwise(comment)


def own_notices(files: DataFrame, path: str, text: str, notices: dict[str, str], threshold: float,
                text_threshold: float = 0.85) -> DataFrame:
    """Best notice of each file that has one: ``(path, license, similarity)``.

    An SPDX tag is preferred to a whole text or header, which names its version, and that to a line.
    """
    files = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    short = Templates(list(notices.items()), threshold)
    tagged = (files.where(F.col("text").contains(TAG)).select("path", F.explode(F.split("text", r"\R")).alias("passage"))
              .select("path", F.regexp_extract("passage", f"{TAG}.*", 0).alias("passage")))
    whole = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)
    blocks = files.select("path", F.when(whole, F.col("text")).otherwise(top_comment(F.col("text"))).alias("passage"))
    ranked = [matched(likely_lines(files, short), short),
              matched(blocks.where("passage <> ''"), Templates(full_texts() + list(HEADERS.items()), text_threshold)),
              matched(tagged.where("passage <> ''"), Templates(tags(), threshold))]
    found = reduce(DataFrame.unionByName, (frame.withColumn("rank", F.lit(rank)) for rank, frame in enumerate(ranked)))
    return (found.groupBy("path").agg(F.max(F.struct("rank", "similarity", "license")).alias("best"))
            .select("path", "best.license", "best.similarity"))


def licensed(files: DataFrame, path_col: str, text_col: str, notices: dict[str, str] = NOTICES,
             threshold: float = 0.7) -> DataFrame:
    """One row a path: ``(<path_col>, license, similarity, inherited_from)``.

    ``license`` is null if neither the file nor a directory above it has one;
    ``inherited_from`` is null for a file with its own notice.  Paths are separated
    by ``/``.  Rows with the same path count as one file, and rows without a path or
    text are files without a notice.
    """
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    own = own_notices(files.where(F.col(path_col).isNotNull() & F.col(text_col).isNotNull()), path_col, text_col,
                      notices, threshold)
    all_files = (files.select(F.col(path_col).alias("path")).distinct().join(own, "path", "left")
                 .withColumn("folder", folder))
    granted = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE))
               .groupBy(folder.alias("above"))
               .agg(F.max(F.struct("similarity", "license", "path")).alias("grant")))
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (all_files.select("folder").distinct().select("folder", F.explode(ancestors).alias("a"))
               .select("folder", "a.*").join(granted, "above")
               .groupBy("folder").agg(F.max(F.struct("depth", "grant")).alias("nearest")))
    has_own = F.col("license").isNotNull()
    return (all_files.join(nearest, "folder", "left")
            .select(F.col("path").alias(path_col), F.coalesce("license", "nearest.grant.license").alias("license"),
                    F.coalesce("similarity", "nearest.grant.similarity").alias("similarity"),
                    F.when(~has_own, F.col("nearest.grant.path")).alias("inherited_from")))
