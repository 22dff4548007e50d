"""Licence notices in text, recognised by their sentences.

Known licence sentences are looked for anywhere in the normalised text, so
comment marks, list numbers and line breaks do not hide them.  Statements such
as "licensed under the MIT License", titles and SPDX tags name a licence too.
The identifiers found, in order, are matched against rules: a rule is a run of
identifiers that names one licence.  Rules with more sentences come first and
take their sentences, so a full licence is not also reported as its parts.
A name without the version it needs, as in "under the GPL", names no licence.

Everything is DataFrame functions on one row at a time, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.stages import text_or_empty
from panelspark.sources.tables import read_table

#: Sentences of public licences and of the notices that refer to them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE",
    "mit-title": "MIT License",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\"",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "cc0-dedicated": "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-waived": "The person who associated CC0 with this work has waived all copyright and related or neighboring rights",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licence and the sentences that name it, in order; longer rules stand first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty", "mit-liability")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-use", "apache-copy")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-warranty")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-licensed",)),
    ("Apache-2.0", ("apache-use",)),
    ("GPL-3.0-only", ("gpl3-work",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("Unlicense", ("unlicense",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("CC0-1.0", ("cc0-waived",)),
)

_LATER = "(?: or(?: at your option)?(?: any)? (?:later|newer))"


def _versioned(name: str, version: str) -> str:
    """Pattern of a name and its version, as in "X License, Version 2.0", "X v2" or "version 2 of the X"."""
    number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?+" if version.endswith(".0") else "")
    published = "(?: as published by the free software foundation)?(?: either)?"
    return f"(?:{name}{published}(?: version| ?v)? ?{number}(?! [0-9] )(?: of the licen[cs]e)?+|version {number} of the {name})"


def _names() -> dict[str, str]:
    """SPDX identifier and pattern of the names that statements and titles give a licence."""
    names = {
        "MIT": "(?:mit|expat)", "ISC": "isc", "Zlib": "zlib(?: libpng)?", "Unlicense": "unlicen[cs]e", "WTFPL": "wtfpl",
        "0BSD": "(?:0bsd|(?:bsd )?zero clause(?: bsd)?)",
        "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)",
        "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)",
        "BSL-1.0": "boost software licen[cs]e(?: version| ?v)?(?: ?1 0)?",
        "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?(?: universal)?",
        "Apache-2.0": _versioned("apache(?: software)?(?: licen[cs]e)?", "2.0"),
    }
    for short, name, versions in (("MPL", "mozilla", ("1.1", "2.0")), ("EPL", "eclipse", ("1.0", "2.0"))):
        names |= {f"{short}-{v}": _versioned(f"(?:{name} public licen[cs]e|{short.lower()})(?: {short.lower()})?", v) for v in versions}
    for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "(?:lesser|library) ", ("2.0", "2.1", "3.0")), ("AGPL", "affero ", ("3.0",))):
        name = f"(?<!lesser )(?<!library )(?<!affero )(?:gnu )?(?:{kind}general public licen[cs]e|{short.lower()})(?: {short.lower()})?"
        for v in versions:
            names |= {f"{short}-{v}-or-later": _versioned(name, v) + _LATER, f"{short}-{v}-only": _versioned(name, v) + f"(?!{_LATER})"}
    parts = {"NC": " (?:nc|non ?commercial)", "SA": " (?:sa|share ?alike)", "ND": " (?:nd|no ?deriv(?:ative)?s)"}
    for terms in ((), ("SA",), ("NC",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        for v in ("2.0", "2.5", "3.0", "4.0"):
            names["-".join(("CC-BY", *terms, v))] = ("(?:creative ?commons(?: org licenses)?|cc) (?:by|attribution)"
                                                     + "".join(parts[t] for t in terms) + f" (?:international )?{v.replace('.', ' ')}")
    return names


NAMES = _names()
#: A statement or title names its licence by itself.
NAMED = tuple((name, (f"named-{name}",)) for name in NAMES)

#: Every known sentence has one of these; texts without any are not searched.
HINT = r"(?i)licen[sc]e|permi|redistribut|warrant|notice|liable|endorse|unencumbered|free software|under|copyright|advertising"
# a sentence ends at a mark before white space, a line at its break; some languages mark comment lines by a word
END = r"[.!?]+(?=\s|$)|\n(?:[ \t@]*(?:rem|dnl)(?=\s))?"
#: Sentences that count only as a whole line or sentence.
TITLES = {"mit-title"}
SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+\(*{SPDX_ID}\)*)*)"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _notice() -> str:
    """Pattern of everything that names a licence, for text whose lines and sentences end in a bar."""
    sentences = sorted((normalised(s) for name, s in SENTENCES.items() if name not in TITLES), key=len, reverse=True)
    name = f"(?:{'|'.join(NAMES.values())})(?: licen[cs]e)?+"
    stated = ("(?:(?:licen[cs]ed|released|distributed|available|published|provided|covered|offered|shared|modify it) (?:under|by)"
              "(?: either of)?(?: the)?(?: terms of)?(?: the| an?)?|licen[cs]e href https?)")
    more = f"(?: (?:and|or)(?: the)? {name})*"
    title = rf"(?<=\| )(?:licen[cs]e )?(?:the )?{name}(?: (?:[0-9]{{1,2}} )?[a-z]{{3,9}} [0-9]{{4}})?(?= \|)(?<=licen[cs]e[a-z0-9 |]{{0,40}})"
    either = f"(?:{'|'.join(sentences)})(?= )(?!{_LATER})|{stated} {name}{more}(?= )|{title}"
    # words may stand on different lines; lookbehinds need a fixed reach and keep their single spaces
    pieces = re.split(r"(\(\?<[!=][^()]*\)|\(\?= \\\|\)|\[[^\]]*\])", either)
    return "(?<= )(?<!not[ |]{1,4})(?:" + "".join(p if i % 2 else re.sub(r" (\??)", lambda space: "[ |]*" if space[1] else "[ |]+", p) for i, p in enumerate(pieces)) + ")"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences, statements and titles in ``text``, in order."""
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), name)))
    ended = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<=[0-9])\+", " or later "), END, " | ")
    plain = F.regexp_replace(F.concat(F.lit(" | "), ended, F.lit(" | ")), "[^a-z0-9|]+", " ")
    hits = F.transform(F.regexp_extract_all(plain, F.lit(_notice()), F.lit(0)), lambda hit: F.regexp_replace(hit, "[ |]+", " "))

    def named(hit: Column) -> Column:
        names = (F.when(hit.rlike(f"(?<![a-z0-9]){pattern}(?![a-z0-9])"), F.lit(f"named-{name}")) for name, pattern in NAMES.items())
        return F.array_compact(F.array(*names))

    return F.flatten(F.transform(hits, lambda hit: F.when(known[hit].isNotNull(), F.array(known[hit])).otherwise(named(hit))))


def spdx_names(text: Column) -> Column:
    """Licences in the SPDX tags of ``text``; exceptions after WITH are left out."""
    spelled = F.create_map(*(F.lit(x) for name in sorted({name for name, _ in RULES + NAMED}) for x in (name.lower(), name)))
    tags = F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), lambda tag: F.regexp_replace(tag, rf"\s(?i:WITH)\s+{SPDX_ID}", ""))
    names = F.filter(F.flatten(F.transform(tags, lambda tag: F.regexp_extract_all(tag, F.lit(SPDX_ID), F.lit(0)))),
                     lambda name: ~F.lower(name).isin("and", "or"))
    # older tags write GPL-2.0 and GPL-2.0+
    current = lambda name: F.regexp_replace(F.regexp_replace(name, r"^(?i)([AL]?GPL-[0-9.]+)$", "$1-only"), r"^(?i)([AL]?GPL-[0-9.]+)\+$", "$1-or-later")
    return F.array_distinct(F.transform(names, lambda name: F.coalesce(spelled[F.lower(current(name))], current(name))))


def licences_of(ids: Column) -> Column:
    """Licences whose rules match runs of ``ids``, in the order of the rules."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in run)).alias("run")) for name, run in RULES + NAMED))
    written = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(written.alias("left"), F.array().cast("array<string>").alias("names"))

    def apply(done: Column, rule: Column) -> Column:
        hit = F.contains(done["left"], rule["run"])
        # matched sentences leave a bar, so that what stood around them does not become a run
        return F.struct(F.replace(done["left"], rule["run"], F.lit("|")).alias("left"),
                        F.when(hit, F.array_union(done["names"], F.array(rule["name"]))).otherwise(done["names"]).alias("names"))

    return F.aggregate(rules, start, apply, lambda done: done["names"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` for every row of ``docs``, repeated and null ids included.

    Null, empty and licence-free texts have two empty arrays."""
    text, none = text_or_empty(), F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(text.rlike(HINT), sentence_ids(text)).otherwise(none).alias("sentences"),
                        F.when(text.rlike(SPDX_TAG), spdx_names(text)).otherwise(none).alias("tags"))
    licences = F.when(F.size("sentences") > 0, licences_of(F.col("sentences"))).otherwise(none)
    return found.select("doc_id", F.array_union(licences, "tags").alias("licences"),
                        F.concat("sentences", F.transform("tags", lambda tag: F.concat(F.lit("spdx-"), tag))).alias("sentences"))


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every whole text of ``documents``."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
