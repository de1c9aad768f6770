"""Licence texts by diagonal voting, with DataFrame functions only.

Every run of ``k`` words of every document is joined by its hash with the runs of
the template texts.  A match votes for the diagonal ``place in document - place in
template``: a copied passage puts all its votes on one diagonal.  Neighbouring
diagonals are merged, since an added or missing word moves the rest by one, and a
merged passage is accepted when it covers enough of its template in a span of
about the template's length.

Short licence names are templates too.  They have runs of two words and must be
complete on one diagonal, which means that their words stand there in a row.

Words are runs of digits, letters a-z after lower-casing A-Z, and characters
beyond ASCII.  Null texts count as empty and have no words.  Rows that repeat an
id are told apart by their texts; equal ones get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblake.llm.common import lower_ascii, text_or_empty

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NAME_RUN, TEXT_RUN = 2, 4
MAX_SHIFT = 8
MIN_COVERAGE = 0.5

NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: The notices these licences ask to be put into files, as published.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
        "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "cc": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty."
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions"
    ),
    "boost": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
        "whom the Software is furnished to do so"
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
}


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(lower_ascii(text), NO_WORD), lambda w: w != "")


def runs(rows: DataFrame, words: str, lengths: tuple[int, ...]) -> DataFrame:
    """One row per word: its place, and the hash of the run of each length that begins there (null near the end)."""
    longest = max(lengths)
    shifted = [F.col(words) if i == 0 else F.slice(words, i + 1, F.greatest(F.lit(0), F.size(words) - i)) for i in range(longest)]
    placed = rows.select(*(c for c in rows.columns if c != words), F.posexplode(
        F.arrays_zip(*(s.alias(f"w{i}") for i, s in enumerate(shifted)))).alias("place", "run"))
    hashes = [
        F.when(F.col(f"run.w{n - 1}").isNotNull(), F.xxhash64(*(F.col(f"run.w{i}") for i in range(n)))).alias(f"run_{n}")
        for n in lengths
    ]
    return placed.select(*(c for c in placed.columns if c != "run"), *hashes)


def template_runs(spark: SparkSession, templates: dict[str, str], length: int) -> DataFrame:
    """``run_<length>, hits``: where each run stands in the templates, and how many runs those have."""
    rows = spark.createDataFrame(list(templates.items()), "label string, text string")
    rows = rows.select("label", words_of(F.col("text")).alias("words")).withColumn("runs", F.size("words") - length + 1)
    hit = F.struct("label", F.lit(length).alias("length"), F.col("place").alias("at"), "runs")
    return runs(rows, "words", (length,)).filter(f"run_{length} is not null").groupBy(f"run_{length}").agg(
        F.collect_list(hit).alias(f"hits_{length}"))


def find_passages(docs: DataFrame, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``id, version, label, by_name, first, coverage`` of every accepted passage.

    ``docs`` has ``id, version, words``; ``version`` tells rows with equal ids apart.
    """
    spark = docs.sparkSession
    found = runs(docs, "words", (NAME_RUN, TEXT_RUN))
    for templates, length in ((names, NAME_RUN), (notices, TEXT_RUN)):
        found = found.join(F.broadcast(template_runs(spark, templates, length)), f"run_{length}", "left")  # the templates' size
    hits = [F.coalesce(f"hits_{n}", F.array().cast("array<struct<label:string,length:int,at:int,runs:int>>")) for n in (NAME_RUN, TEXT_RUN)]
    votes = found.filter(f"hits_{NAME_RUN} is not null or hits_{TEXT_RUN} is not null").select(
        "id", "version", "place", F.inline(F.concat(*hits)))
    diagonals = votes.groupBy("id", "version", "label", "length", "runs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.countDistinct("at").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    complete = diagonals.filter((F.col("length") == NAME_RUN) & (F.col("votes") == F.col("runs")))
    by_name = complete.select("id", "version", "label", F.lit(True).alias("by_name"), "first", F.lit(1.0).alias("coverage"))

    line = Window.partitionBy("id", "version", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > MAX_SHIFT, F.lit(True))
    merged = (
        diagonals.filter(F.col("length") == TEXT_RUN).withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(line))
        .groupBy("id", "version", "label", "runs", "passage")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
        .filter((F.col("coverage") >= MIN_COVERAGE) & (F.col("last") - F.col("first") <= 1.5 * F.col("runs")))
    )
    return by_name.unionByName(merged.select("id", "version", "label", F.lit(False).alias("by_name"), "first", "coverage"))


def find_licences(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
    names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """One row per document: ``id, n_words, passages``, an array of ``label, by_name, first, coverage``."""
    whole = text_or_empty(text)
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(whole).alias("version"), words_of(whole).alias("words"))
    passages = find_passages(rows, names, notices).groupBy("id", "version").agg(
        F.collect_list(F.struct("label", "by_name", "first", "coverage")).alias("passages"))
    sizes = rows.select("id", "version", F.size("words").cast("long").alias("n_words"))
    found = passages.select(F.col("id").alias("of_id"), F.col("version").alias("of_version"), "passages")
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    none = F.array().cast("array<struct<label:string,by_name:boolean,first:int,coverage:double>>")
    return sizes.join(found, same, "left").select("id", "n_words", F.coalesce("passages", none).alias("passages"))
