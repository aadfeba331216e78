"""Licences of files: TF-IDF similarity to known notices and texts, then inheritance by folder.

Three kinds of passages are compared with the templates by the cosine of their TF-IDF
vectors: a licence file as a whole, the comment that heads a source file, and single
sentences anywhere that speak of licences or copyright.  Each different passage is scored
once.  A file without a notice of its own takes the licence of the nearest folder above it
that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import stored

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_END = (
    "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. "
    "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: SPDX identifiers with the texts, headers, titles and sentences by which files name these licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT + "."),
    (
        "MIT",
        _MIT_GRANT + " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.0."),
    ("GPL-2.0", _GNU_GRANT.format("General Public License", 2)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.0."),
    ("GPL-3.0", _GNU_GRANT.format("General Public License", 3)),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU_GRANT.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3.0."),
    ("LGPL-3.0", _GNU_GRANT.format("Lesser General Public License", 3)),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3.0."),
    ("AGPL-3.0", _GNU_GRANT.format("Affero General Public License", 3)),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style 3-clause license."),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END),
    ("BSD-2-Clause", "Licensed under the simplified BSD 2-clause license."),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
]
# The identifiers themselves, as they follow "SPDX-License-Identifier:".
NOTICES += [(name, name) for name in sorted({name for name, _ in NOTICES})]
LEAST_COSINE = 0.7

_SENTENCE_END = r"\n|(?<=[.!?;])\s+"
_SPEAKS_OF_RIGHTS = r"(?i)licen[cs]|copyright|public domain|permission is hereby|redistribution and use"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
_IDENTIFIER = r"(?i)SPDX-License-Identifier:[ \t]*+([^\n*]*+)"
# Signs that start a comment line, and the place before the first line that is neither empty
# nor a comment.
_COMMENT_SIGN = r"(?://++|/\*++|\*++/?|#++!?|--++|;++|%++|<!--|\"\"\")"
_END_OF_HEADER = rf"(?m)^(?![ \t]*+(?:{_COMMENT_SIGN}|$))"


def _terms(sentence: Column) -> Column:
    return F.filter(F.split(F.lower(sentence), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _unwrapped(text: Column) -> Column:
    """``text`` without the signs of comments, each paragraph on one line."""
    bare = F.regexp_replace(text, rf"(?m)^[ \t]*+{_COMMENT_SIGN}?+[ \t]*+|[ \t\r]++$", "")
    return F.regexp_replace(bare, r"(?<!\n)\n(?!\n)", " ")


def passages(path: Column, text: Column) -> Column:
    """The passages of a file that may name its licence, each once."""
    unwrapped = _unwrapped(text)
    sentences = F.array_union(F.split(text, _SENTENCE_END), F.split(unwrapped, _SENTENCE_END))
    speaking = F.filter(sentences, lambda sentence: sentence.rlike(_SPEAKS_OF_RIGHTS) & ~sentence.rlike(_IDENTIFIER))
    # The line break lets a text that starts without a comment be cut at its first line.
    header = F.split(F.concat(F.lit("\n"), text), _END_OF_HEADER, 2)[0]
    whole = F.when(path.rlike(_LICENCE_FILE), unwrapped).otherwise(_unwrapped(header))
    # Only a copyright line tells no two texts of a licence apart.
    whole = F.trim(F.regexp_replace(whole, r"(?im)^copyright[^\n]*$", ""))
    return F.array_distinct(F.concat(speaking, F.regexp_extract_all(text, F.lit(_IDENTIFIER), 1), F.filter(F.array(whole), lambda x: x.rlike(_SPEAKS_OF_RIGHTS))))


def score_notices(sentences: DataFrame) -> DataFrame:
    """The best ``licence`` and its ``score`` per different ``sentence``, named by its
    ``key``, with a score of at least ``LEAST_COSINE``; equal scores go to the first identifier
    in order.  Terms carry the key, as a passage may be as long as its file."""
    spark = sentences.sparkSession
    counted = sentences.groupBy("key").agg(F.count("*").alias("copies"), F.any_value("sentence").alias("sentence"))
    notices = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(NOTICES)], "notice int, licence string, text string")
    terms = counted.select("key", "copies", F.explode(_terms(F.col("sentence"))).alias("term")).groupBy("key", "copies", "term").count()
    wanted = notices.select("notice", "licence", F.explode(_terms(F.col("text"))).alias("term")).groupBy("notice", "licence", "term").count()
    everywhere = terms.groupBy("term").agg(F.sum("copies").alias("n")).unionAll(wanted.groupBy("term").agg(F.count("*").alias("n")))
    total = counted.agg(F.sum("copies").alias("total"))
    rarity = everywhere.groupBy("term").agg(F.sum("n").alias("n")).join(F.broadcast(total)).select(  # a single row
        "term", (F.log((F.coalesce("total", F.lit(0)) + len(NOTICES) + 1) / (F.col("n") + 1)) + 1).alias("rarity")
    )
    terms = terms.join(rarity, "term").withColumn("weight", F.col("count") * F.col("rarity"))
    wanted = wanted.join(rarity, "term").withColumn("weight", F.col("count") * F.col("rarity"))
    length = F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    products = (
        terms.join(wanted.select("term", "notice", "licence", F.col("weight").alias("other")), "term")
        .groupBy("key", "notice", "licence")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
        .join(terms.groupBy("key").agg(length), "key")
        .join(wanted.groupBy("notice").agg(length.alias("other_length")), "notice")
    )
    score = F.round(F.col("product") / F.col("length") / F.col("other_length"), 9)
    best = products.withColumn("score", score).where(F.col("score") >= LEAST_COSINE).groupBy("key").agg(
        F.min(F.struct((-F.col("score")).alias("back"), "licence")).alias("best")
    )
    return best.select("key", "best.licence", (-F.col("best.back")).alias("score"))


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """``licence``, ``score`` and ``found_in`` (the file that states it) per path.

    All three are null where neither the file nor a folder above it has a licence.
    Of several notices in one file or folder the most similar counts, of equal ones the
    first identifier in order.  Null and empty texts have no notice of their own.  Rows with
    the same path are parts of one file; a null path gets no licence.
    """
    files = files.select(F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    speaking = files.where(F.col("text").rlike(_SPEAKS_OF_RIGHTS) & F.col("path").isNotNull())
    sentences = stored(speaking.select("path", F.explode(passages(F.col("path"), F.col("text"))).alias("sentence")).withColumn("key", F.sha2("sentence", 256)), "licence-passages")
    best = F.min(F.struct((-F.col("score")).alias("back"), "licence", "path")).alias("best")
    own = sentences.select("path", "key").join(score_notices(sentences), "key").groupBy("path").agg(best).select("path", "best.licence", (-F.col("best.back")).alias("score"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("folder")).agg(best)
    paths = files.select("path")
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        paths.join(own, "path", "left_anti")
        .select("path", F.explode(F.array_distinct(above)).alias("folder"))
        .join(folders, "folder")
        .groupBy("path")
        .agg(F.max(F.struct(F.length("folder").alias("depth"), F.col("best.licence"), (-F.col("best.back")).alias("score"), F.col("best.path").alias("found_in"))).alias("nearest"))
        .select("path", "nearest.licence", "nearest.score", "nearest.found_in")
    )
    found = own.withColumn("found_in", F.col("path")).unionByName(inherited)
    return paths.join(found, "path", "left").select(F.col("path").alias(path_column), "licence", "score", "found_in")
