import re

import pytest

from panelspark.llm.licences import HINT, RULES, SENTENCES, scan_licences

MIT = "\n".join(["MIT License", "", "Copyright (c) 2020 Somebody", "", SENTENCES["mit-grant"].replace("including", "including\n") + ":", "",
                 SENTENCES["mit-notice"] + ".", "", SENTENCES["mit-warranty"] + ". " + SENTENCES["mit-liability"] + "."])
BSD = "\n".join([SENTENCES["bsd-grant"] + ":", "", "1. " + SENTENCES["bsd-source"] + ".", "2. " + SENTENCES["bsd-binary"] + "."])
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
LGPL_HEADER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))


HEADERS = {
    "/*\n" + commented("Copyright 2020 Somebody\n\n" + APACHE_HEADER, " *") + "\n */\nint x;": ["Apache-2.0"],
    commented("Copyright 2020 Somebody\n" + APACHE_HEADER, "#"): ["Apache-2.0"],
    commented("Copyright 2020 Somebody\n" + APACHE_HEADER, "REM"): ["Apache-2.0"],
    commented("Copyright (c) 2020 Somebody\n\n" + MIT.split("\n\n", 2)[2], "//"): ["MIT"],
    commented(BSD.replace(":\n\n1.", ":\n1."), " *"): ["BSD-2-Clause"],
    BSD.replace(":\n\n1.", ":\n1.") + "\n3. Neither the name of Some Body Inc. nor the names of its contributors " + SENTENCES["bsd-endorse"] + ".":
        ["BSD-3-Clause"],
    commented(LGPL_HEADER, " *"): ["LGPL-2.1-or-later"],
    LGPL_HEADER.replace("Lesser ", "Affero ").replace("2.1", "3"): ["AGPL-3.0-or-later"],
    "This project is licensed under the MIT License.": ["MIT"],
    "This project is licensed under the MIT License - see the LICENSE file": ["MIT"],
    "# Tool\n\n## License\n\nMIT\n": ["MIT"],
    "It is dual-licensed under MIT or Apache-2.0 as you wish.": ["MIT", "Apache-2.0"],
    "Released under the GPLv3+.": ["GPL-3.0-or-later"],
    "Released under the GNU GPL, version 2.": ["GPL-2.0-only"],
    "This work is licensed under the GNU General Public License, version 3 or any later version.": ["GPL-3.0-or-later"],
    "made available under the terms of the Eclipse Public License v2.0 which": ["EPL-2.0"],
    "// Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    SENTENCES["zlib-grant"] + ":\n1. The origin": ["Zlib"],
    "released under CC0 1.0 Universal": ["CC0-1.0"],
    "licensed under a Creative Commons Attribution-ShareAlike 3.0 License": ["CC-BY-SA-3.0"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
    "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */": ["GPL-2.0-or-later"],
    "# SPDX-License-Identifier: (mit OR Artistic-2.0)\nimport os": ["MIT", "Artistic-2.0"],
    "It is not licensed under the MIT License. We talked about the MIT License for long. License mit Auflagen": [],
}
CASES = HEADERS | {
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + "\n3. " + SENTENCES["bsd-endorse"] + ".": ["BSD-3-Clause"],
    "no full stop\nLicensed under CC BY-NC 4.0.\nmore": ["CC-BY-NC-4.0"],
    "a.\nReleased under the MIT License.\nb. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    "word " * 30_000 + ". This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
    "You need a license to fish. Permission was given.": [],
    "licence-free text": [], "": [], None: [],
}


def test_rules_and_odd_rows(spark):
    texts = list(CASES)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "", "x"), (0, texts[0], "x")],
                                 "doc_id bigint, text string, licences string")
    got = scan_licences(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert sorted(r.licences) == sorted(CASES[texts[r.doc_id]] if r.doc_id is not None else []), texts[r.doc_id]
    assert scan_licences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", SENTENCES)
def test_every_sentence_passes_the_hint(name):
    assert re.search(HINT, SENTENCES[name])


def test_rules_use_known_sentences():
    assert all(i in SENTENCES for _, run in RULES for i in run)
