"""Licence texts and notices, found by the digest of their canonical form.

The texts themselves are in ``license_texts``, one file for each licence, named by its SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import read

# Notices that commonly stand for a licence, as published.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");',
                   "SPDX-License-Identifier: Apache-2.0"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only",
                "SPDX-License-Identifier: GPL-3.0-or-later",
                """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
                as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    "GPL-2.0": ("SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later",
                """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
                as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""),
    "MPL-2.0": ("SPDX-License-Identifier: MPL-2.0",
                """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
                distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    "BSD-3-Clause": ("SPDX-License-Identifier: BSD-3-Clause",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}
# Spellings that mean the same, and what they become.
SPELLINGS = (("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
             ("merchantibility", "merchantability"), ("per cent", "percent"), ("creative commons attribution", "cc by"),
             ("https", "http"))
# A line that names an owner: the word or sign with a year, a sign or a name to fill in, not a sentence about copyright.
OWNER = r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|[0-9]{4}|[\[<{])|\(c\)\s*(?:copyright|[0-9]{4})|©|all rights reserved\W*$).*$"
TITLE = r"^(?:the )?(?:mit|isc|(?:(?:new|modified|simplified|revised) )?bsd(?: [234] clause)?) license(?: mit| isc| bsd)? (?=permission|redistribution)"
APPENDIX = r" end of terms and conditions(?: (?:appendix )?how to apply .*)?$"  # which copies often leave out


def known_texts() -> dict[str, tuple[str, ...]]:
    """All texts and notices by licence."""
    known = dict(NOTICES)
    for file in sorted(files("innkeep.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        name = file.name.removesuffix(".txt")
        known[name] = (text, *known.get(name, ()))
    return known


def canonical(text: Column) -> Column:
    """Words only: no case, punctuation, line breaks, copyright lines, licence titles, appendix or variant spellings."""
    text = F.lower(text)
    marked = text.contains("copyright") | text.contains("(c)") | text.contains("©") | text.contains("all rights reserved")
    text = F.when(marked, F.regexp_replace(text, OWNER, " ")).otherwise(text)
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return F.regexp_replace(F.regexp_replace(text, TITLE, ""), APPENDIX, "")


def find_licenses(docs: DataFrame, known: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Documents that are a known licence text as a whole, or have one as a paragraph or line.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``license`` and ``whole``
    (the entire text, but for copyright lines and title, is the licence). A document with several
    licences has several rows, one without has none; so have missing and empty texts. Rows that share a ``doc_id``
    count as one document. How a text is wrapped, indented or marked as a comment doesn't matter.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in (known_texts() if known is None else known).items() for text in texts]
    digests = (spark.createDataFrame(rows, "license string, text string")
               .select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct())
    whole = docs.select("doc_id", F.lit(True).alias("whole"), "text")
    broken = docs.where(F.col("text").contains("\n"))
    parts = F.array_union(F.split("text", "\n"), F.split("text", r"\n\W*\n"))
    parts = broken.select("doc_id", F.lit(False).alias("whole"), F.explode(parts).alias("text")).where("length(text) > 3")
    found = whole.union(parts).select("doc_id", "whole", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return found.join(F.broadcast(digests), "digest").groupBy("doc_id", "license").agg(F.max("whole").alias("whole"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in documents."""
    return find_licenses(read(spark, data_dir, "documents"))
