"""Finding licence statements by likeness to licence templates.

Every line of a text, and the text as a whole, is normalised to words and compared with licence
templates by the Dice coefficient of their sets of word pairs.  Two sets can only be alike enough when
their sizes are close, so templates are joined on the sizes that they can match at all.

Longer statements are often wrapped over several lines of a longer text.  They are compared with every
passage of their own length that starts on one of their word pairs, in those texts that hold enough of
their pairs at all.  Short statements count only as lines of their own, since prose can hold their words.

Defined results for odd input: NULL and empty texts, and lines of fewer than two words, hold no
licence; of equally alike templates the first by name wins; repeated rows have results of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import NON_ALNUM, broadcast_if_small, lower_ascii, stored, words

PASSAGE = 20              # words from which a statement is also sought inside longer texts
LEAST = 0.8               # Dice coefficient from which a text counts as a licence
MAX_BROADCAST = 100_000   # templates times sizes that may be broadcast; more are joined by shuffle

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:")

# Statements by which works commonly name their licence, and short licences in full, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the MIT License."),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT +
     " The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
     "the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
     "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
     "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
     "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
     "DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def _pairs(tokens: str) -> Column:
    """Hashes of the distinct pairs of neighbouring words; naming the column twice keeps it computed once."""
    return F.array_distinct(F.transform(
        F.when(F.size(tokens) > 1, F.sequence(F.lit(0), F.size(tokens) - 2)),
        lambda i: F.xxhash64(F.get(F.col(tokens), i), F.get(F.col(tokens), i + 1))))


def _passages(docs: DataFrame, templates: DataFrame, text: str, least: float) -> DataFrame:
    """``_key``, ``name`` and ``dice`` of longer statements inside the texts of ``docs`` (``_key`` and ``text``)."""
    spark = docs.sparkSession
    long = stored(templates.select("name", words(lower_ascii(F.col("statement")), NON_ALNUM).alias("_tokens")).filter(F.size("_tokens") >= PASSAGE).select(
        F.monotonically_increasing_id().alias("template"), "name", (F.size("_tokens") - 1).alias("length"),
        _pairs("_tokens").alias("pairs")).withColumn("needed", F.ceil(F.size("pairs") * least / (2 - least))), spark, "long_licences")
    single = long.select("template", "needed", F.explode("pairs").alias("pair"))
    known = broadcast_if_small(long, MAX_BROADCAST)
    # a text without enough of all statements' pairs holds none of them; the few others are looked at closely
    fewest = long.agg(F.min("needed")).first()[0]
    if fewest is None:
        return docs.select("_key", F.lit("").alias("name"), F.lit(0.0).alias("dice")).limit(0)
    every = [row["pair"] for row in single.select("pair").distinct().collect()]
    in_any = F.expr(f"cast(split('{','.join(map(str, every))}', ',') as array<bigint>)")
    ordered = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_tokens") - 2, F.lit(0))), lambda i: F.xxhash64(
        F.get(F.col("_tokens"), i), F.get(F.col("_tokens"), i + 1)))
    # the row number, given together with the words, keeps the filter from splitting the text anew for every pair
    split = docs.select("_key", F.monotonically_increasing_id().alias("row"), words(lower_ascii(F.col(text)), NON_ALNUM).alias("_tokens"))
    near = (split.select("_key", "row", ordered.alias("own"))
            .filter(F.size(F.array_intersect("own", in_any)) >= fewest))
    near = stored(near, spark, "near_licences")
    starts = (near.select("row", F.posexplode("own").alias("at", "own_pair")).join(single, F.col("own_pair") == F.col("pair"))
              .groupBy("row", "template", "needed").agg(F.count_distinct("pair").alias("found"), F.collect_set("at").alias("starts"))
              .filter(F.col("found") >= F.col("needed")).select("row", "template", F.explode("starts").alias("at")))
    part = (starts.join(near, "row").join(known, "template")
            .select("_key", "name", "pairs", F.array_distinct(F.slice("own", F.col("at") + 1, F.col("length"))).alias("part")))
    return part.select("_key", "name", (2 * F.size(F.array_intersect("part", "pairs")) / (F.size("part") + F.size("pairs"))).alias("dice")) \
        .filter(F.col("dice") >= least)


def find_licences(docs: DataFrame, templates: DataFrame | None = None, key: str = "doc_id", text: str = "text",
                  least: float = LEAST) -> DataFrame:
    """Every licence statement: ``key``, ``line`` (-1: the whole text or a passage of it), ``licence`` and ``dice``.

    ``templates`` holds ``name`` and ``statement``; by default the statements above.
    """
    if templates is None:
        templates = docs.sparkSession.createDataFrame(TEMPLATES, "name string, statement string")
    sizes = F.sequence(F.ceil(F.size("pairs") * least / (2 - least)).cast("int"),
                       F.floor(F.size("pairs") * (2 - least) / least).cast("int"))
    known = (templates.select("name", words(lower_ascii(F.col("statement")), NON_ALNUM).alias("_tokens"))
             .select("name", _pairs("_tokens").alias("pairs")).filter(F.size("pairs") > 0)
             .select("name", "pairs", F.explode(sizes).alias("size")))
    known = broadcast_if_small(stored(known, docs.sparkSession, "licence_templates"), MAX_BROADCAST)
    body = F.coalesce(F.col(text), F.lit(""))
    # The outer form keeps Spark from splitting every text once more to skip those without lines.
    units = docs.select(F.col(key).alias("_key"), F.posexplode_outer(F.concat(F.array(body), F.split(body, "\n"))).alias("_at", "_unit"))
    paired = (units.select("_key", (F.col("_at") - 1).alias("line"), words(lower_ascii(F.col("_unit")), NON_ALNUM).alias("_tokens"))
              .select("_key", "line", _pairs("_tokens").alias("own")))
    common = F.size(F.array_intersect("own", "pairs"))
    dice = 2 * common / (F.size("own") + F.size("pairs"))
    matched = (paired.join(known, F.size("own") == F.col("size"))
               .select("_key", "line", "name", dice.alias("dice")).filter(F.col("dice") >= least))
    best = (matched.groupBy("_key", "line").agg(F.min(F.struct((-F.col("dice")).alias("d"), "name")).alias("best"))
            .select("_key", "line", F.col("best.name").alias("name"), (-F.col("best.d")).alias("dice")))
    inside = _passages(docs.select(F.col(key).alias("_key"), text), templates, text, least)
    return (best.union(inside.select("_key", F.lit(-1).alias("line"), "name", "dice")).groupBy("_key", "line", "name")
            .agg(F.max("dice").alias("dice")).select(F.col("_key").alias(key), "line", F.col("name").alias("licence"), "dice"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and how alike the closest statement is to its template."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    named = find_licences(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("dice").alias("dice"))
    return docs.select("doc_id").join(named, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "dice")
