"""Find the licence of every file of a source tree.

Notices in files and whole licence files are compared with templates by the
cosine of their TF-IDF vectors.  A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.

Everything runs in Spark's SQL functions.  Only lines that speak of rights are
split into words, so a scan costs little more than reading the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: What "all rights reserved" means where no licence is given; notices of licences often say it too.
PROPRIETARY = "Proprietary"

#: Licences, named as in the SPDX list, and the other names by which notices call them.
NAMES = {
    "MIT": ["MIT"], "ISC": ["ISC"], "Zlib": ["zlib"], "0BSD": ["0BSD", "Zero-Clause BSD"], "WTFPL": ["WTFPL"], "Unlicense": ["The Unlicense", "unlicense.org"],
    "Apache-2.0": ["Apache 2.0", "Apache Software License 2.0", "ASL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD", "FreeBSD", "two-clause BSD"], "BSD-3-Clause": ["BSD", "BSD 3-Clause", "New BSD", "Modified BSD", "Revised BSD", "three-clause BSD", "BSD-style"],
    "GPL-2.0": ["GPL 2", "GNU GPL 2", "GNU General Public License 2", "GNU General Public License, Version 2, June 1991"],
    "GPL-3.0": ["GPL 3", "GNU GPL 3", "GNU General Public License 3", "GNU General Public License, Version 3, 29 June 2007"],
    "LGPL-2.1": ["LGPL 2.1", "GNU LGPL 2.1", "GNU Lesser General Public License 2.1", "GNU Lesser General Public License, Version 2.1, February 1999"],
    "LGPL-3.0": ["LGPL 3", "GNU LGPL 3", "GNU Lesser General Public License 3", "GNU Lesser General Public License, Version 3, 29 June 2007"],
    "AGPL-3.0": ["AGPL 3", "GNU AGPL 3", "GNU Affero General Public License 3", "GNU Affero General Public License, Version 3, 19 November 2007"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0"], "EPL-2.0": ["EPL 2.0", "Eclipse Public License 2.0"], "BSL-1.0": ["BSL 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    **{f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {long} {version}", f"Creative Commons {long} {version} International"]
       for short, long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items() for version in ("3.0", "4.0")},
}

#: Public licence notices: the short texts by which files and pages declare a licence.
TEMPLATES = [
    *((name, text) for name, texts in NAMES.items() for text in texts),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    *((name, f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
      for name, what, kind, version in [("GPL-2.0", "program", "General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3")]),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (PROPRIETARY, "All rights reserved."),
]

#: A line that may declare a licence holds one of these.
SPEAKS_OF_RIGHTS = (
    r"(?i)licen[cs]|all rights reserved|public domain|redistribut|permission is hereby|spdx|creative commons|\bcc0\b|\bcc[ -]by\b|\b[al]?gpl|\bwtfpl\b"
    r"|\bunder (?:the )?(?:terms of )?(?:the )?(?:mit|isc|zlib|apache|bsd|0bsd|mozilla|mpl|eclipse|epl|boost|bsl)\b")
#: A tag that states the licence, whatever stands around it.
TAG = r"(?i)spdx-license-identifier:[ \t]*[\w.+-]+"
#: Where a sentence ends and the next begins.
SENTENCE = r"(?<=[.!?;])\s+(?=\p{Lu})"
#: Words of notices that don't tell licences apart.
COMMON = (
    "a an and any are as at available be code covered distributed document file files governed identifier in is it later licence licences license licensed licenses made "
    "of only or package program project provided published released repository s see software source spdx terms the these this to under use v version work you your").split()
#: The start of a line in a comment block; such lines are read as one.
COMMENT = r"\r?\n[ \t]*(?://+|#+|\*+(?!/)|;+|--+)[ \t]*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, text string")


def terms(text: Column) -> Column:
    """Lower-case words and numbers that may tell licences apart, version
    numbers whole and without a zero at the end: GPLv3 is as GPL 3.0."""
    plain = F.regexp_replace(F.lower(text), r"v(?=\d)|(?<=\d)\.0(?!\.?\d)", " ")
    return F.array_except(F.regexp_extract_all(plain, F.lit(r"\p{L}+|\d+(?:\.\d+)*"), F.lit(0)), F.array(*map(F.lit, COMMON)))


def notices(files: DataFrame) -> DataFrame:
    """Possible notices of ``files`` (``file``, ``path``, ``text``): whole
    licence files and their first two lines, lines or comment blocks that speak
    of rights, the sentences in those that do, and licence tags."""
    speaks = lambda x: x.rlike(SPEAKS_OF_RIGHTS)
    lines = F.filter(F.split(F.regexp_replace("text", COMMENT, " "), r"\r?\n"), speaks)
    sentences = F.filter(F.flatten(F.transform(lines, lambda x: F.split(x, SENTENCE))), speaks)
    stated = F.concat(lines, sentences, F.regexp_extract_all("text", F.lit(TAG), F.lit(0)))
    title = F.array_join(F.slice(F.filter(F.split("text", r"\r?\n"), lambda x: F.trim(x) != ""), 1, 2), " ")
    of_file = F.when(F.col("path").rlike(LICENCE_FILE), F.concat(F.array("text", title), stated)).when(speaks(F.col("text")), stated)
    return files.select("file", F.explode(F.array_distinct(of_file)).alias("notice")).select("file", terms(F.col("notice")).alias("terms")).where(F.size("terms") > 0).distinct()


def match_notices(found: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """The closest template of each distinct notice: ``terms``, ``license``, ``score``."""
    known = known.where(F.col("text").isNotNull()).select("license", F.xxhash64("license", "text").alias("template"), terms(F.col("text")).alias("terms")).distinct()
    total = known.count()
    words = known.select("license", "template", F.explode("terms").alias("term")).groupBy("license", "template", "term").count()
    rarity = words.groupBy("term").agg((F.log((1.0 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = words.join(rarity, "term").withColumn("weight", F.col("count") * F.col("idf"))
    length = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    weighted = weighted.join(length, "template").select("license", "template", "term", (F.col("weight") / F.col("length")).alias("share"))
    unknown = F.log(F.lit(1.0 + total)) + 1  # a word of no template is as rare as can be
    distinct = found.select("terms").distinct().withColumn("notice", F.xxhash64("terms"))
    counted = distinct.select("notice", F.explode("terms").alias("term")).groupBy("notice", "term").count()
    counted = counted.join(rarity, "term", "left").select("notice", "term", (F.col("count") * F.coalesce("idf", unknown)).alias("weight"))
    size = counted.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    scores = counted.join(weighted, "term").groupBy("notice", "license", "template").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    best = scores.groupBy("notice").agg(F.max(F.struct("dot", "license")).alias("best"))
    score = F.least(F.lit(1.0), F.col("best.dot") / F.col("size"))
    return distinct.join(best, "notice").join(size, "notice").select("terms", F.col("best.license").alias("license"), score.alias("score")).where(F.col("score") >= least)


def directories_above(path: Column) -> Column:
    """All directories that hold a path, the root ('') first."""
    parts = F.split(F.regexp_replace(path, "/?[^/]*$", ""), "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, known: DataFrame | None = None, *, file: str = "file_id", path: str = "path", text: str = "text", least: float = 0.6) -> DataFrame:
    """``file``, ``license``, ``score`` and ``found_in`` of every row of ``files``.

    A file's own notice counts first: the best match of at least ``least``
    cosine similarity, equal ones by the last name in order, so a notice without
    a version counts as the latest; "all rights reserved" counts only where
    there is no licence.  Otherwise the
    file takes the licence of the nearest directory above it that holds a
    licence file with a match; ``found_in`` is the path of the file that states
    the licence.  Files without either have nulls.

    ``file`` must be unique.  A null text has no notice, a null path no
    directory.  Other columns are ignored.  ``known`` are templates
    (``license``, ``text``) in place of the built-in ones.
    """
    rows = files.select(F.col(file).alias("file"), F.col(path).alias("path"), F.col(text).cast("string").alias("text"))
    found = notices(rows)
    matched = match_notices(found, templates(files.sparkSession) if known is None else known, least)
    own = found.join(matched, "terms").groupBy("file").agg(F.max(F.struct((F.col("license") != PROPRIETARY).alias("licensed"), "score", "license")).alias("own"))
    placed = rows.select("file", "path").join(own, "file", "left")
    directory = F.element_at(directories_above(F.col("path")), -1)
    stated = placed.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(F.max(F.struct("own", "path")).alias("stated"))
    needed = placed.where("own is null and path is not null").select(directory.alias("directory")).distinct()
    ladder = needed.select("directory", F.posexplode(directories_above(F.concat("directory", F.lit("/")))).alias("depth", "above"))
    nearest = ladder.join(stated, "above").groupBy("directory").agg(F.max(F.struct("depth", "stated"))["stated"].alias("stated"))
    joined = placed.withColumn("directory", F.when(F.col("own").isNull(), directory)).join(nearest, "directory", "left")
    return joined.select(
        F.col("file").alias(file), F.coalesce("own.license", "stated.own.license").alias("license"), F.coalesce("own.score", "stated.own.score").alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("stated.path")).alias("found_in"))
