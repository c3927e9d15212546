"""Licence notices in whole texts."""

from reelkit.llm.licenses import RULES, SENTENCES, find_licenses

# The file headers as their publishers give them.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
BSD_HEADER = """Copyright (c) 2020, The Authors
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer."""


def commented(header, mark):
    return "".join(f"{mark} {line}".rstrip() + "\n" for line in header.split("\n"))


GPL_2_HEADER = """Films is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

CASES = [
    (commented(GPL_2_HEADER, " *"), ["GPL-2.0"]),
    (GPL_2_HEADER.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"), ["LGPL-2.1"]),
    (GPL_2_HEADER.replace("GNU General", "GNU Affero General").replace("version 2", "version 3"), ["AGPL-3.0"]),
    (commented(MPL_HEADER, "//"), ["MPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 3.0\nUnported License. More.", ["CC-BY-SA-3.0"]),
    (APACHE_HEADER, ["Apache-2.0"]),
    (APACHE_HEADER.replace("\n", " "), ["Apache-2.0"]),
    (commented("Copyright 2020 The Authors\n" + APACHE_HEADER, "#"), ["Apache-2.0"]),
    ("/*\n" + commented(BSD_HEADER, " *") + " */\nint x;", ["BSD"]),
    (BSD_HEADER.replace("\n", "\r\n"), ["BSD"]),
    ("// Copyright 2020 The Authors\n// Released under the MIT License\nint x;", ["MIT"]),
    ("We never said it is\nreleased under the MIT License.", []),
    ("Some text.\nReleased under the MIT License.", ["MIT"]),
    ("released  under the\nmit license", ["MIT"]),
    ("No full stop before\nLicensed under CC BY-NC 4.0. More text.", ["CC-BY-NC-4.0"]),
    ("Licensed under the Apache License, Version 2.0. This work is licensed under the GNU General Public License, version 3.", ["Apache-2.0", "GPL-3.0"]),
    ("We never said it is released under the MIT License.", []),
    (SENTENCES["mit-grant"] + "\n\n" + SENTENCES["mit-notice"], ["MIT"]),
    (SENTENCES["mit-notice"] + "\n\n" + SENTENCES["mit-grant"], []),
    (SENTENCES["apache-notice"] + " " + SENTENCES["apache-compliance"].replace(" file", "\n   file"), ["Apache-2.0"]),
    ("Mit. Und mit.", []), ("", []), (None, []),
]


def test_notices(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(CASES)], "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in find_licenses(documents).collect()}
    assert found == {i: names for i, (_, names) in enumerate(CASES)}
    assert find_licenses(documents.limit(0)).collect() == []


def test_every_rule_finds_its_own_sentences(spark):
    texts = [(i, "Before. " + " ".join(SENTENCES[s] for s in ids) + " After.") for i, (_, ids) in enumerate(RULES)]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(RULES)}


def test_long_texts(spark):
    blank = ["\n" * 100_000, " \n\t\n" * 50_000, ". " * 100_000, "* \n" * 100_000]
    texts = [gap + "Released under the MIT License." + gap + "Licensed under CC BY 4.0." for gap in blank] + ["x" * 1_000_000]
    found = find_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: ["CC-BY-4.0", "MIT"] if i < 4 else [] for i in range(5)}
