"""Licences of files, from notices in their text or the nearest licence file.

Every line of a text is compared with one-line notices, and passages of many
lines with whole licences and their standard headers, by the cosine of their
TF-IDF vectors. SPDX tags are read as they are. A file without a licence of its
own takes that of the licence file in the nearest directory above it.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, log1p, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared

#: SPDX identifier and wording of common notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.\-][^/]*)?$"
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+():-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+():-]+)*)"
#: Every standard text has a word of both kinds.
_SPEAKS_OF = r"(?i)licen[cs]|copyright|permission|public domain", r"(?i)warrant|distribut|public[^a-z0-9]+licen"
_RUN = 4  # consecutive terms that show where a standard text may lie


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({_TERM})"))


def notice_weights(notices: DataFrame) -> DataFrame:
    """``(license, notice, term, tf, idf, norm)``: the TF-IDF vectors of ``notices (license, notice)``."""
    notices = notices.distinct()
    counted = notices.withColumn("term", F.explode(_terms(F.col("notice")))).groupBy(
        "license", "notice", "term").agg(F.count(F.lit(1)).alias("tf"))
    rarity = counted.groupBy("term").agg(F.log1p(notices.count() / F.count(F.lit(1))).alias("idf"))
    weighted = counted.join(rarity, "term")
    norm = weighted.groupBy("license", "notice").agg(F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2)).alias("norm"))
    return weighted.join(norm, ["license", "notice"])


def _key_terms(weights: list, threshold: float) -> list[str]:
    """Terms of which a line must have one to reach the threshold: the heaviest
    of each notice, until what is left could not reach it alone."""
    keys, by_notice = set(), {}
    for row in weights:
        by_notice.setdefault((row.license, row.notice), []).append((row.tf * row.idf, row.term))
    for vector in by_notice.values():
        left, enough = sum(w * w for w, _ in vector), threshold ** 2 * sum(w * w for w, _ in vector)
        for weight, term in sorted(vector, reverse=True):
            if left < enough:
                break
            keys.add(term)
            left -= weight * weight
    return sorted(keys)


def notice_matches(files: DataFrame, notices: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(path, license, score)``: the best notice found in each file that has one.

    ``notices`` is a list of known wordings that the driver may hold. A term
    that no notice has weighs as much as one that a single notice has.
    """
    weights = notice_weights(notices).collect()
    spark = files.sparkSession
    if not weights:
        return files.select("path", F.lit(None).cast("string").alias("license"), F.lit(0.0).alias("score")).limit(0)
    terms = F.broadcast(spark.createDataFrame(weights))
    unknown = log(1 + len({(r.license, r.notice) for r in weights}))
    keys = "|".join(k.replace(".", r"\.") for k in _key_terms(weights, threshold))
    holds = rf"(?i)(?<![a-z0-9])({keys})(?![a-z0-9])"
    lines = (files.where(F.col("text").rlike(holds)).select("path", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
             .where(F.col("line").rlike(holds)))
    # the same line in many files is compared once
    distinct = lines.select("line").distinct()
    counted = distinct.withColumn("term", F.explode(_terms(F.col("line")))).groupBy("line", "term").agg(
        F.count(F.lit(1)).alias("n"))
    idf = terms.select("term", "idf").distinct()
    weighted = counted.join(F.broadcast(idf), "term", "left").withColumn("idf", F.coalesce("idf", F.lit(unknown)))
    size = weighted.groupBy("line").agg(F.sqrt(F.sum((F.col("n") * F.col("idf")) ** 2)).alias("size"))
    dot = counted.join(terms, "term").groupBy("line", "license", "notice").agg(
        (F.sum(F.col("n") * F.col("tf") * F.col("idf") ** 2) / F.first("norm")).alias("dot"))
    best = dot.join(size, "line").withColumn("score", F.round(F.col("dot") / F.col("size"), 9)).where(
        F.col("score") >= threshold).groupBy("line").agg(
        F.max(F.struct("score", "license")).alias("best"))
    return lines.join(best, "line").groupBy("path").agg(F.max("best").alias("best")).select(
        "path", "best.license", "best.score")


def standard_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of whole licences, and of the passages that stand for them in files."""
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
            for f in sorted(Path(__file__).with_name("license_texts").glob("*/*.txt"))]


def passage_matches(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(path, license, score)``: the standard texts found in each file.

    The runs of terms that a file shares with a standard text say where in the
    file that text would begin. From the place that most runs agree on, as many
    terms as the standard text has are compared with it, whatever their lines
    and comment signs.
    """
    texts = standard_texts()
    terms = [re.findall(_TERM, text.lower()) for _, text in texts]
    idf = {t: log1p(len(texts) / n) for t, n in Counter(t for found in terms for t in set(found)).items()}
    vectors, runs = [], []
    for number, found in enumerate(terms):
        counts = Counter(found)
        norm = sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        vectors += [(number, t, n * idf[t] ** 2 / norm) for t, n in counts.items()]
        runs += [(" ".join(found[i:i + _RUN]), number, i) for i in range(len(found) - _RUN + 1)]
    table = lambda rows, schema: F.broadcast(files.sparkSession.createDataFrame(rows, schema))
    names = table([(i, name, len(found)) for i, ((name, _), found) in enumerate(zip(texts, terms))],
                  "number int, license string, length int")

    # the same text in many files is compared once
    speaking = files.where(F.col("text").rlike(_SPEAKS_OF[0]) & F.col("text").rlike(_SPEAKS_OF[1])).select(
        "path", F.md5(F.col("text").cast("binary")).alias("key"), "text")
    split = materialize_shared(speaking.dropDuplicates(["key"]).select("key", _terms(F.col("text")).alias("terms")), "licence-terms")
    shared = F.transform(F.sequence(F.lit(0), F.size("terms") - _RUN), lambda i: F.array_join(F.slice("terms", i + 1, _RUN), " "))
    starts = (split.where(F.size("terms") >= _RUN).select("key", F.posexplode(shared).alias("at", "run"))
              .join(table(runs, "run string, number int, offset int"), "run")
              .groupBy("key", "number", (F.col("at") - F.col("offset")).alias("start")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("key", "number").agg(F.max(F.struct("n", (-F.col("start")).alias("back"))).alias("best")))
    passages = split.join(starts, "key").join(names, "number").select("key", "number", "license", F.explode(
        F.slice("terms", F.greatest(-F.col("best.back"), F.lit(0)) + 1, F.col("length"))).alias("term"))
    weighted = (passages.groupBy("key", "number", "license", "term").agg(F.count(F.lit(1)).alias("n"))
                .join(table(list(idf.items()), "term string, idf double"), "term", "left")
                .join(table(vectors, "number int, term string, weight double"), ["number", "term"], "left"))
    size = F.sqrt(F.sum((F.col("n") * F.coalesce("idf", F.lit(log1p(len(texts))))) ** 2))
    found = weighted.groupBy("key", "number", "license").agg(F.round(F.sum(F.col("n") * F.col("weight")) / size, 9).alias("score"))
    return speaking.select("path", "key").join(found.where(F.col("score") >= threshold), "key").select("path", "license", "score")


def tag_matches(files: DataFrame) -> DataFrame:
    """``(path, license, score)``: the first SPDX expression of each file that has one."""
    tag = F.regexp_extract("text", _TAG, 1)
    return files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", tag.alias("license"), F.lit(1.0).alias("score")).where("license <> ''")


def _parent(path: Column) -> Column:
    """The directory of a path; '' is the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, notices: DataFrame | None = None, threshold: float = 0.8) -> DataFrame:
    """``(path, license, score, license_path)`` for each path of ``files (path, text)``.

    ``license_path`` is the file that the licence was found in: the file itself,
    or the licence file of the nearest directory at or above its own; of several
    in a directory the one with the best score, then the first path. Without
    either, all three are NULL. Rows with the same path are one file; a NULL path
    is a file without directories above. An empty table gives no rows.
    """
    if notices is None:
        notices = files.sparkSession.createDataFrame(NOTICES, "license string, notice string")
    named = files.select(F.coalesce("path", F.lit("")).alias("path"), "text")
    found = notice_matches(named, notices, threshold).union(passage_matches(named, threshold)).union(tag_matches(named))
    own = materialize_shared(found.groupBy("path").agg(F.max(F.struct("score", "license")).alias("best")).select(
        "path", "best.license", "best.score"), "notices")
    sources = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_parent(F.col("path")).alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("low"), "path", "license")).alias("source"))
    bare = materialize_shared(named.select("path").distinct().join(own, "path", "left").withColumn(
        "directory", _parent(F.col("path"))), "files")
    # each directory, not each file, looks for a licence file above it
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = bare.where("license is null").select("directory").distinct().withColumn("above", F.explode(above)).join(
        sources, "above").groupBy("directory").agg(F.max(F.struct(F.length("above").alias("near"), "source")).alias("found"))
    inherited = materialize_shared(nearest.select("directory", "found.source"), "directory-licences")
    return bare.join(inherited, "directory", "left").select(
        "path", F.coalesce("license", "source.license").alias("license"),
        F.coalesce("score", -F.col("source.low")).alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("source.path")).alias("license_path"))
