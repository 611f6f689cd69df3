"""Licence scans by canonical digest lookup.

Texts are normalised so that case, punctuation, copyright lines and equivalent spellings
don't matter, and the digest of the entire result is joined with the digests of known licence
texts. Besides the whole text, every line is looked up as a text of its own, which finds
the one-line notices that mark a document as licensed.
"""

from __future__ import annotations

import hashlib
import json
import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spellings taken as equal, as (spelling, canonical form), applied to lower-case words.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "https": "http",
    "v2": "version 2",
    "v3": "version 3",
}

#: Known texts: identifier and text. Names in copyright lines don't count. ``known_licences.json`` holds
#: more: full licences with their usual titles and endings, and the wordings of one-line notices.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "MIT",
        """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
]


#: What follows the word copyright in licence terms, so that no name begins there.
TERMS = (
    "also|and|are|disclaimers?|doctrines|holders?|if|in|infringement|interests?|is|laws?|licen[cs]es?|lines?|notices?|of|on|or|owners?|ownership|"
    "patent|permission|protection|resulting|statements?|the(?: software| program| library| work|$)|those|to|treaty"
)
#: Lines that name who holds the rights, with or without a year or sign, in lower case.
HOLDER_LINE = re.compile(rf"\W*(?:(?:copyright|\(c\)|©)\W*(?:\(c\)|©|\d|<)|copyright\W+(?!(?:{TERMS})(?!\w))\w|all rights reserved\W*$)")
#: The start of a numbered or marked list item.
ITEM = re.compile(r"^\s*(?:\d{1,2}[.)]|[-*•])(?:\s+|$)")
#: Names that the BSD licences repeat within their terms.
BSD_NAMES = re.compile(r"(?<=neither the name of ).{1,200}?(?= nor the names of )|(?<=this software is provided by ).{1,200}?(?= as is )|(?<=in no event shall ).{1,200}?(?= be liable )")


def known_texts() -> list[tuple[str, str]]:
    """All known texts, as (identifier, text)."""
    more = json.loads(resources.files("tablekit.llm").joinpath("known_licences.json").read_text("utf-8"))
    full = [(t["licence"], "\n".join([title, t["text"], ending])) for t in more["texts"] for title in t["titles"] for ending in t["endings"]]
    notices = more["notices"]
    lines = [(licence, phrase.format(name)) for licence, names in notices["names"].items() for name in names for phrase in notices["phrases"]]
    return KNOWN_TEXTS + full + lines + [(licence, f"SPDX-License-Identifier: {licence}") for licence in notices["names"]]


def canonical(text: str) -> str:
    """The text's lower-case words, without punctuation, copyright lines, list marks and blank space,
    and with equivalent spellings and the holders named in BSD terms made one."""
    lines = [line for line in text.lower().split("\n") if not HOLDER_LINE.match(line)]
    words = (SPELLINGS.get(word.strip("\"'.,:;()*#/"), word) for line in lines for word in ITEM.sub("", line, count=1).split())
    plain = " ".join(re.sub(r"[\W_]+", " ", " ".join(words)).split()).replace("https ", "http ")
    return BSD_NAMES.sub("x", plain) if "redistributions of source code" in plain else plain


def digest(text: str) -> str:
    """SHA-256 of the canonical text."""
    return hashlib.sha256(canonical(text).encode()).hexdigest()


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id column, ``licence``, ``notices``) for every document.

    ``licence`` names the known text that the entire document equals once both are
    normalised; otherwise it is NULL. ``notices`` lists, in order of name, the licences named
    by single lines that equal a known text.

    Documents are hashed where they are read, and only digests are shuffled. ``known`` is a
    short list of (name, text); the first name of a repeated text counts. Lines without
    letters or digits are not looked up. NULL and empty texts match nothing. Each row is
    judged for itself, so NULL and repeated ids are returned row by row, and an empty table
    gives an empty result.
    """
    names: dict[str, str] = {}
    for name, text in known if known is not None else known_texts():
        names.setdefault(digest(text), name)
    table = docs.sparkSession.createDataFrame(list(names.items()), "whole string, licence string")
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    hashed = source.mapInArrow(_hasher(names), f"id {id_type}, whole string, notices array<string>")
    marked = hashed.join(F.broadcast(table), "whole", "left")
    return marked.select(F.col("id").alias(id_col), "licence", "notices")


def _hasher(names: dict[str, str]):
    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            whole, notices = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                whole.append(digest(text))
                parts = {canonical(line) for line in text.split("\n")} - {""}
                found = {names.get(hashlib.sha256(part.encode()).hexdigest()) for part in parts}
                notices.append(sorted(found - {None}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.string()), pa.array(notices, pa.list_(pa.string()))], names=["id", "whole", "notices"])

    return hashed
