"""Licence texts recognised by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and in
whose copyright they state; some have a title or a note on how to apply them, and
others not. The canonical form has none of these, so a hash join
with the digests of known texts finds every copy that is otherwise complete.
Both whole documents and their single lines are looked up, as a licence is often
named in a line of its own. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.rows import document_key

# Spellings that licence texts use for the same thing, in canonical form.
EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "noncommercial": "non commercial",
    "sublicence": "sublicense",
    "http": "https",
    "v2": "version 2",
    "v3": "version 3",
    "gpl": "gnu general public license",
}

# Identifier of each licence, and short texts that grant it.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
        BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
        RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
        ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
]


# Full texts in files named by the licence; what follows a ~ tells variants apart.
TEXTS = Path(__file__).parent / "license_texts"


def full_texts() -> list[tuple[str, str]]:
    """Identifier and text of each licence in ``TEXTS``, once with its heading and once without."""
    out = []
    for path in sorted(TEXTS.glob("*.txt")):
        name, text = path.stem.split("~")[0], path.read_text(encoding="utf-8").strip()
        out.append((name, text))
        if not text.startswith("Redistribution"):
            out.append((name, text.split("\n\n", 1)[1]))
    return out


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text`` of the texts in ``NOTICES`` and ``TEXTS``; any table with these columns can take its place."""
    return spark.createDataFrame(NOTICES + full_texts(), "license string, text string")


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical form, its line breaks kept; null counts as empty.

    Lines that state a copyright, or the address of its holder, are emptied, and words are parted by single blanks.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    plain = F.regexp_replace(lower, r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?=[^\n]*\d)|\(c\)|©|all rights reserved|\d+ (?:franklin st|temple pl))[^\n]*$", "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    swap = lambda done, pair: F.regexp_replace(done, rf"(?<![^ \n]){pair[0]}(?![^ \n])", pair[1])
    likely = plain.rlike("licen[cs]e|gpl|commercial")
    return F.when(likely, reduce(swap, EQUIVALENTS.items(), plain)).otherwise(plain)


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _whole_digest(plain: Column) -> Column:
    """Digest of a whole canonical text, without the note on how to apply it and the names that it is filled in with."""
    text = F.trim(F.regexp_replace(plain, r"\s+", " "))
    terms = F.regexp_replace(text, r" end of terms and conditions(?: (?:appendix )?how to apply .{0,4000})?$", "")
    names = F.regexp_replace(text, r"neither the names? of .{1,100}? nor the names of (?:its|any) ", "neither name nor ")
    names = F.regexp_replace(names, "copyright owner", "copyright holder")
    text = F.when(text.contains(" end of terms and conditions"), terms).when(text.contains("redistributions"), names).otherwise(text)
    return F.unhex(F.md5(text))


def _untitled(plain: Column) -> Column:
    """A canonical text without its first line if that is a short one about a licence, else null."""
    title = r"^\s*[^\n]{0,100}\n"
    return F.when(F.regexp_extract(plain, title, 0).rlike(r"\blicense\b|\bcopying\b"), F.regexp_replace(plain, title, ""))


def found_licenses(
    docs: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``key, license, in_lines`` for each document with a known licence text.

    ``license`` is set when the whole text is that licence, with or without a title, and ``in_lines`` lists,
    in alphabetical order, those that make up a line. ``key`` is the document's
    :func:`clickweave.llm.rows.document_key`; repeated rows have one result. Empty
    texts never match.
    """
    plain = canonical_lines(F.col("text"))
    digests = known.select("license", F.explode(F.array(_digest(plain), _whole_digest(plain))).alias("digest"))
    digests = digests.where(F.col("digest") != F.unhex(F.md5(F.lit("")))).groupBy("digest").agg(F.min("license").alias("license"))
    texts = docs.select(document_key(id_col, text_col).alias("key"), canonical_lines(F.col(text_col)).alias("plain"))
    lines = F.transform(F.split("plain", "\n"), lambda x: F.struct(F.lit(False).alias("whole"), _digest(x).alias("digest")))
    forms = F.array(_whole_digest(F.col("plain")), _whole_digest(_untitled(F.col("plain"))))
    whole = F.transform(F.array_compact(forms), lambda x: F.struct(F.lit(True).alias("whole"), x.alias("digest")))
    units = texts.select("key", F.explode(F.concat(whole, lines)).alias("u")).select("key", "u.*")
    found = units.join(digests, "digest")
    return found.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("in_lines"),
    )
