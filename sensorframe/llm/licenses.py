"""Licence texts and notices in documents, by MinHash bands over overlapping word windows.

Each notice is looked for in windows of twice its length that overlap by half,
so every occurrence lies whole in one window. A window and a notice are
compared if their MinHash signatures agree in a band; bands are single
coordinates, and 64 of them bring the chance to miss the shortest notice below
one in 100,000. A match is confirmed if the window holds at least 80 percent of
the notice's shingles. Windows without any shingle that is a notice's minimum
in some band can't collide with it, so they are never built.

Some licences differ in a few words only. Where templates of two licences share
half of their shingles and match at the same place, the fuller match counts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.passages import found, shingles, sized, window_shingles, words
from sensorframe.llm.tables import settled

BANDS = 64
CONTAINED = 0.8

_MARKS = r"[\p{P}\p{S}]"
_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version.")

# Short notices by which projects name their licence; whole texts are in the folder license_texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
}


HEADERS = {
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
}


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices, file headers and whole licence texts as a table (license, text)."""
    whole = [(path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
    return spark.createDataFrame([*NOTICES.items(), *HEADERS.items(), *whole], "license string, text string")


def _bare() -> Column:
    """The text without punctuation at the edges of words, such as quotes, full stops and comment marks."""
    return F.regexp_replace("text", rf"(?<!\S){_MARKS}++|(?<!{_MARKS}){_MARKS}++(?!\S)", "").alias("text")


def license_notices(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Find the licence texts and notices of every document.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``templates`` needs
    ``license`` and ``text``, where a licence may have several; other columns
    are ignored. Case and punctuation at the edges of words make no difference,
    and words of punctuation alone don't count. Returns one row per
    document and licence found: doc_id, license, contained (largest share of
    the notice's shingles in a window) and position (first window's first
    word, from 0). Null and empty texts hold no notice; templates of fewer than
    five words are never found. Empty tables give no rows.
    """
    docs = docs.select("doc_id", _bare())
    parts = templates.select("license", F.xxhash64("license", "text").alias("template"), _bare()).distinct().select(
        "license", "template", words().alias("words")).select(
        "license", "template", F.size("words").alias("length"), F.array_distinct(shingles(F.col("words"))).alias("all"))
    known = sized(parts.select("license", "template", "length", F.size("all").alias("size"), F.explode("all").alias("shingle")))
    lows = [F.min(F.xxhash64(F.lit(k), "shingle")).alias(f"low{k}") for k in range(BANDS)]
    bands = F.posexplode(F.array(*[f"low{k}" for k in range(BANDS)])).alias("band", "low")
    signed = known.groupBy("template", "length").agg(*lows).select("template", "length", bands)

    minima = [F.min_by("shingle", F.xxhash64(F.lit(k), "shingle")) for k in range(BANDS)]
    seeds = (known.groupBy("template", "length").agg(F.array_distinct(F.array(*minima)).alias("shingles"))
             .select("length", F.explode("shingles").alias("shingle")).distinct())
    # The windows that start at multiples of the notice's length and cover the position.
    last = F.floor(F.col("position") / F.col("length")) * F.col("length")
    windows = (found(docs, seeds)
               .select("doc_id", F.explode(F.array(last, F.greatest(last - F.col("length"), F.lit(0)))).alias("start"),
                       (2 * F.col("length")).alias("length")).distinct())

    content = settled(window_shingles(docs, windows))
    key = ["doc_id", "start", "length"]
    near = (content.groupBy(*key).agg(*lows).select(*key, bands).withColumn("length", F.col("length") / 2)
            .join(F.broadcast(signed), ["length", "band", "low"]).select(*key, "template").distinct())
    hits = settled(content.withColumn("length", F.col("length") / 2).join(known.drop("length"), "shingle")
                   .join(near, [*key, "template"]).groupBy(*key, "license", "template", "size")
                   .agg((F.count("*") / F.col("size")).alias("contained")).filter(F.col("contained") >= CONTAINED))

    other = known.select("shingle", F.col("license").alias("other_license"), F.col("template").alias("other"))
    rivals = (known.join(other, "shingle").filter("license != other_license").groupBy("template", "other", "size")
              .agg(F.count("*").alias("shared")).filter(F.col("shared") >= F.col("size") / 2).select("template", "other"))
    fuller = hits.select("doc_id", F.col("template").alias("other"), F.col("start").alias("from"),
                         (F.col("start") + 2 * F.col("length")).alias("to"), F.col("contained").alias("more"))
    beaten = (hits.join(F.broadcast(rivals), "template").join(fuller, ["doc_id", "other"])
              .filter((F.col("more") > F.col("contained")) & (F.col("from") < F.col("start") + 2 * F.col("length"))
                      & (F.col("to") > F.col("start"))).select(*key, "template").distinct())
    return (hits.join(beaten, [*key, "template"], "left_anti")
            .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("start").alias("position")))
