"""Detection of known licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright holders or equivalent
spellings have one canonical form. A document's whole text and each of its lines are looked
up among the known texts by an equality join on the form's digest. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table
from roadlens.operators.lookup import bounded_broadcast

# Spellings that mean the same, as (written, canonical) in lower case without punctuation.
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
    ("favour", "favor"),
    ("v 2", "version 2"),
    ("v 3", "version 3"),
]

# What follows the lines that name the holders, in canonical form.
OPENINGS = [
    "everyone is permitted to copy",
    "licensed under the",
    "permission is hereby granted",
    "permission to use",
    "redistribution and use",
    "this program is free software",
]
# Holders are named between a copyright mark and one of these, in a few lines at most.
HOLDERS = rf"\b((c )?copyright|c \d{{4}}|all rights reserved) .{{0,1000}}?(?=\b({'|'.join(OPENINGS)})\b)"

_MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence identifiers and the texts and notices that stand for them.
KNOWN_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]


_TERMS_END = "END OF TERMS AND CONDITIONS"


def whole_texts() -> list[tuple[str, str]]:
    """Identifier and text of the longer licences, also without the advice after their terms."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files("roadlens.llm") / "license_texts").iterdir()]
    return sorted(texts + [(name, text[: text.index(_TERMS_END) + len(_TERMS_END)]) for name, text in texts if _TERMS_END in text])


def _plain(text: Column) -> Column:
    """Lower-case words with single spaces or line ends between them."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "©", " copyright c "), r"[^\p{L}\p{N}\n]+", " ")


def _spelled(words: Column) -> Column:
    for written, canonical in SPELLINGS:
        words = F.replace(words, F.lit(written), F.lit(canonical))
    return words


def whole_form(plain: Column) -> Column:
    """A plain text on one line, without the names of its copyright holders."""
    return F.btrim(F.regexp_replace(_spelled(F.regexp_replace(plain, r"\s+", " ")), HOLDERS, ""))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licence texts in ``docs``: ``id``, ``license``, ``whole_text`` and ``n_lines``.

    ``known`` has the columns ``license`` and ``text``. ``whole_text`` says that the whole
    document is that licence; ``n_lines`` counts its lines that are. A document without any
    has no row, nor has a null or empty one, and an empty known text matches nothing. Rows
    that share an id count as one document. Other columns are ignored.
    """
    forms = known.select("license", F.sha2(whole_form(_plain(F.col("text"))), 256).alias("known_digest"))
    forms = forms.where(F.col("known_digest") != F.sha2(F.lit(""), 256)).distinct()
    plain = docs.select(F.col(id_col).alias("id"), _plain(F.col(text_col)).alias("plain"))
    whole = F.struct(whole_form(F.col("plain")).alias("form"), F.lit(True).alias("whole"))
    each = F.transform(F.split(_spelled(F.col("plain")), "\n"), lambda x: F.struct(F.btrim(x).alias("form"), F.lit(False).alias("whole")))
    units = plain.select("id", F.inline(F.array_append(each, whole))).where("form != ''")
    found = units.join(bounded_broadcast(forms), F.sha2("form", 256) == F.col("known_digest"))
    return found.groupBy("id", "license").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))


def licensed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are, or state in a line of their own, a known licence text."""
    known = spark.createDataFrame(KNOWN_TEXTS + whole_texts(), "license string, text string")
    return find_licenses(read_table(spark, tables_dir, "documents"), known).withColumnRenamed("id", "doc_id")
