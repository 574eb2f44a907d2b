"""Find the licence of every file from its text or from the nearest directory above it.

Whole licence files, the comment at the start of other files, and sentences that
speak of a licence are compared with full licence texts, standard headers and
short notices by the cosine of their TF-IDF vectors; SPDX tags are read as they
are. A licence file grants its licence to its directory, and files without a
notice of their own inherit that of the nearest ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from importlib.resources import files as resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.config import pin

#: Short notices by which files name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_FREE = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by "
         "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
#: Standard headers of source files, and titles that tell apart licences with nearly the same text.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MIT", "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", _FREE.format("program", ";", "General Public License", ";", "2")),
    ("GPL-3.0", _FREE.format("program", ":", "General Public License", ",", "3")),
    ("LGPL-2.1", _FREE.format("library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", _FREE.format("library", ":", "Lesser General Public License", ",", "3")),
    ("AGPL-3.0", _FREE.format("program", ":", "Affero General Public License", ",", "3")),
    *((f"CC-{code}-4.0", f"{start} {name} 4.0 International {end}")
      for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                         ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for start, end in (("Creative Commons", "Public License"), ("This work is licensed under a Creative Commons", "License."))),
)
#: The family, where a text names no version; a version found anywhere else in the file comes first.
FAMILIES = tuple((name, wording.format(full)) for name, full in (
    ("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License"))
    for wording in ("{}", "Distributed under the {}.", "Released under the terms of the {}."))
VERSIONS = tuple((f"{name}-{version}.0", f"Released under the {full} v{version}") for name, full, version in (
    ("GPL", "GNU General Public License", 2), ("GPL", "GNU General Public License", 3),
    ("LGPL", "GNU Lesser General Public License", 3), ("AGPL", "GNU Affero General Public License", 3)))
CUE = r"(?i)licen[cs]e|copyright|SPDX|public domain"
#: Paths of files that license their directory: LICENSE, MIT-LICENSE, COPYING.txt, or any file in a folder LICENSES; no source code.
LICENSE_FILE = (r"(?i)(?:^|/)(?:licenses/[^/]+|(?:[a-z0-9.]+[-_])*(?:(?:un)?licen[cs]e|copying|notice)(?:[-._][^/]*)?)$"
                r"(?<!\.(?:py|js|ts|c|h|cc|cpp|java|go|rs|rb|php|cs|sh|kt|swift|scala|sql|css|json|xml|yml|yaml|toml))")
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?: (?:OR|AND|WITH) [A-Za-z0-9.+-]+)*)"
TERM = r"[a-z0-9]+(?:[-.][a-z0-9]+)*"
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
COMMENT = r"[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)"
#: Lines that name the holder of a copyright say nothing about the licence.
HOLDER = r"(?im)^[ \t]*(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[])|\(c\)|©).*"
LEAST_SIMILARITY = 0.7


def _terms(text: str) -> Counter:
    return Counter(re.findall(TERM, text.lower()))


def known_licenses() -> list[tuple[str, str]]:
    """Licence and wording of every notice, standard header and full text."""
    texts = sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
                   for f in resources("dimhistory.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return [*NOTICES.items(), *HEADERS, *FAMILIES, *VERSIONS, *((name, re.sub(HOLDER, "", text)) for name, text in texts)]


def _passages(path: Column, text: Column) -> Column:
    """Texts to compare: single lines and sentences, sentences that run over lines, and the whole licence file or header."""
    def plain(part: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(part, rf"(?m)^{COMMENT}[ \t]*", ""), HOLDER, "")

    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(rf"^(?:{COMMENT}|\s*$)")), True)
    comment = (F.when(text.rlike(r"^\s*/\*"), F.regexp_extract(text, r"^\s*(/\*[\s\S]*?\*/)", 1))
               .otherwise(F.array_join(F.when(code > 0, F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int"))).otherwise(lines), "\n")))
    whole = plain(F.when(path.rlike(LICENSE_FILE), text).otherwise(comment))
    unwrapped = F.regexp_replace(plain(text), r"(?<!\n)\r?\n(?!\s*\n)[ \t]*", " ")
    return F.array_distinct(F.concat(F.split(text, rf"\n|{SENTENCE_END}"), F.split(unwrapped, rf"\n|{SENTENCE_END}"), F.array(whole)))


def match_notices(files: DataFrame, notices: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """path, license and similarity of the best notice in each text that has one."""
    texts = files.where(F.col("path").isNotNull() & F.col("text").rlike(CUE)).select("path", "text")
    passages = texts.select("path", F.posexplode(F.filter(
        _passages(F.col("path"), F.col("text")), lambda s: s.rlike(CUE))).alias("at", "passage"))
    terms = pin(passages.select("path", "at", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(f"({TERM})"))).alias("term"))
                .groupBy("path", "at", "term").agg(F.count(F.lit(1)).alias("tf")))
    counts = [_terms(text) for _, text in notices]
    known = sorted(set().union(*counts))
    total = terms.select("path", "at").distinct().count() + len(notices)
    # Terms of the notices alone: their number does not grow with the corpus. Any other term counts as the rarest.
    seen = dict(terms.where(F.col("term").isin(known)).groupBy("term").count().collect())
    idf = {t: 1 + math.log(total / (1 + seen.get(t, 0))) if total > 1 + seen.get(t, 0) else 1.0 for t in known}
    rarest = 1 + math.log(max(1, total))

    weights = defaultdict(list)
    for number, count in enumerate(counts):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in count.items()))
        for t, n in count.items():
            weights[t].append({"notice": number, "x": n * idf[t] / norm})
    table = files.sparkSession.createDataFrame(pa.table({
        "term": pa.array(known), "idf": pa.array([idf[t] for t in known]),
        "weights": pa.array([weights[t] for t in known], pa.list_(pa.struct([("notice", pa.int32()), ("x", pa.float64())])))}))
    w = F.col("tf") * F.coalesce("idf", F.lit(rarest))
    # Notice -1 collects the squared length of the passage's own vector.
    own = F.array(F.struct(F.lit(-1).alias("notice"), w.alias("x")))
    products = (terms.join(F.broadcast(table), "term", "left")
                .select("path", "at", w.alias("w"), F.explode(F.concat(own, F.coalesce("weights", F.slice(own, 1, 0)))).alias("n"))
                .groupBy("path", "at", "n.notice").agg(F.sum(F.col("w") * F.col("n.x")).alias("product")))
    names = F.array(*[F.lit(name) for name, _ in notices])
    best = (products.groupBy("path", "at").agg(
        F.sqrt(F.max(F.when(F.col("notice") < 0, F.col("product")))).alias("norm"),
        F.max(F.when(F.col("notice") >= 0, F.struct("product", F.get(names, F.col("notice")).alias("license")))).alias("top"))
        .select("path", F.struct((F.col("top.product") / F.col("norm")).alias("similarity"), F.col("top.license").alias("license")).alias("best"))
        .where(F.col("best.similarity") >= least))
    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|\+", "")
    tagged = texts.select("path", F.struct(F.lit(1.0).alias("similarity"), tag.alias("license")).alias("best")).where("best.license != ''")
    versioned = ~F.col("best.license").isin([name for name, _ in FAMILIES])
    return (best.withColumn("tagged", F.lit(False)).union(tagged.withColumn("tagged", F.lit(True)))
            .groupBy("path").agg(F.max(F.struct("tagged", versioned.alias("versioned"), "best")).alias("top"))
            .select("path", "top.best.license", "top.best.similarity"))


def scan_licenses(files: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """license, similarity and origin for each row of ``files`` (path, text).

    origin is "text" for a notice in the file, or the directory it was inherited
    from; all three are NULL where neither is found. Where a directory has
    several licence files the best match counts, then the last licence by name.
    Rows of one path count as one file; a row without a path has no licence.
    Other columns are ignored.
    """
    found = pin(match_notices(files, list(notices.items()) if notices else known_licenses(), least))
    paths = files.select("path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"))
    folder = F.regexp_replace(F.regexp_extract("path", r"^(.*)/[^/]*$", 1), r"(?i)(^|/)licenses$", "")
    grants = (found.where(F.col("path").rlike(LICENSE_FILE)).withColumn("ancestor", folder)
              .groupBy("ancestor").agg(F.max(F.struct("similarity", "license")).alias("grant")))
    # Directories, not files, look for their ancestors, so a directory with very many files looks once.
    parts = F.split("directory", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (paths.where("path is not null").select("directory").distinct()
               .select("directory", F.explode(F.array_distinct(levels)).alias("ancestor"))
               .join(grants, "ancestor").groupBy("directory")
               .agg(F.max_by(F.struct("grant.license", "grant.similarity", "ancestor"), F.length("ancestor")).alias("from")))
    return (paths.join(found, "path", "left").join(nearest, "directory", "left")
            .select("path", F.coalesce("license", "from.license").alias("license"),
                    F.coalesce("similarity", "from.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), "text").otherwise(F.col("from.ancestor")).alias("origin")))
