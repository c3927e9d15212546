"""Recognises licence notices sentence by sentence.

Sentences are normalised (lower case, punctuation dropped) and mapped to the
identifiers of known licence sentences.  A licence is found where its rule, an
ordered list of such identifiers, occurs in a document's sequence of
identifiers without another known sentence in between.  Only Spark expressions
are used, and each document is judged where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known licence sentences by identifier, as they are commonly written.
SENTENCES = {
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License").',
    "apache-compliance": "You may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "bsd-line": "Released under the BSD License.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0.",
    "gpl-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mit-line": "Released under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions.',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
}

# Licence name and the sentences that state it, in order.
RULES = (
    ("Apache-2.0", ("apache-line",)),
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("BSD", ("bsd-grant",)),
    ("BSD", ("bsd-line",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("GPL-3.0", ("gpl-line",)),
    ("GPL-3.0", ("gpl-free",)),
    ("MIT", ("mit-line",)),
    ("MIT", ("mit-grant", "mit-notice")),
)


# Published notices that state a licence in one sentence.
_GRANTS = (
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License").'),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "You should have received a copy of the CC0 Public Domain Dedication along with this software."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
)
_GNU = (
    ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"),
)
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _notices():
    """Licence name and wording of every common notice, one sentence each."""
    yield from _GRANTS
    terms = [
        ("MIT", "the MIT License"), ("BSD", "the BSD License"), ("ISC", "the ISC License"), ("CC0-1.0", "CC0 1.0 Universal"),
        ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
        ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"),
    ]
    for short, kind, version in _GNU:
        name = f"{short}-{version if '.' in version else version + '.0'}"
        terms += [(name, f"the GNU {kind} Public License, version {version}"), (name, f"the GNU {kind} Public License v{name.split('-')[1]}")]
        by = "as published by the Free Software Foundation"
        # The second opening follows "... is free software:" after any program's name.
        for opening in ("This program is free software: you", "You", "This library is free software; you"):
            grant = f"{opening} can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
            yield name, f"{grant} {by}, either version {version} of the License, or (at your option) any later version."
            yield name, f"{grant} {by}, version {version} of the License."
            yield name, f"{grant} version {version} {by}."
    for short, long in _CC.items():
        for version, port in _CC_VERSIONS.items():
            # Versions before 4.0 write "NoDerivs".
            full = f"Creative Commons {long if version == '4.0' else long.replace('NoDerivatives', 'NoDerivs')} {version} {port}"
            terms += [(f"CC-{short}-{version}", t) for t in (f"CC {short} {version}", full, f"a {full} License", f"the {full} License")]
    for opening in ("Licensed", "Released", "This work is licensed", "This project is licensed", "This software is licensed"):
        yield from ((name, f"{opening} under {term}.") for name, term in terms)


_listed = set(SENTENCES.values())
for _name, _wording in _notices():
    if _wording not in _listed:
        _listed.add(_wording)
        SENTENCES[f"{_name.lower()}-{len(SENTENCES)}"] = _wording
        RULES += ((_name, (next(reversed(SENTENCES)),)),)

# A sentence starts after a stop, or on a line that follows an empty one or opens
# with a capital; comment marks before it do not count.
_START = r"[.!?;:|][^\p{L}\p{N}\s]{0,3}\s|\n(?=[^\p{L}\p{N}\n]*+[\p{Lu}\n])"
_GAP = r"[ \n|]+"


def _normal(text):
    """Lower case, other signs as one space; one ``|`` stands where a sentence may start."""
    marked = F.regexp_replace(F.concat(F.lit("|"), text), _START, "|")
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\n|]+", " ")
    # Many blank lines in a row are one start, so that each start is tried once.
    return F.lower(F.regexp_replace(plain, r"[ \n]*+\|[ \n|]*+", "|"))


def _words(text):
    return F.trim(F.regexp_replace(text, _GAP, " "))


def find_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules=RULES) -> DataFrame:
    """``doc_id``, ``sentences`` (known identifiers in text order) and ``licenses``.

    One row per document row.  ``licenses`` holds each recognised name once,
    sorted.  A sentence may run over line breaks and comment marks, and ends at
    a stop or with its line.  Null and empty texts have no licences.
    """
    spark = documents.sparkSession
    known = spark.range(1).select(*[_words(_normal(F.lit(s))).alias(k) for k, s in sentences.items()]).first().asDict()
    # Longer sentences first, so that they are preferred where several fit.
    listed = "|".join(s.replace(" ", _GAP) for s in sorted(known.values(), key=len, reverse=True))
    pattern = rf"\|({listed})(?= ?(?:[\n|]|$))"
    lookup = F.create_map(*[F.lit(x) for k, s in known.items() for x in (s, k)])
    found = F.transform(F.regexp_extract_all(_normal(F.col("text")), F.lit(pattern), F.lit(1)), lambda s: F.try_element_at(lookup, _words(s)))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    # Licences stated in one sentence are looked up; only longer rules are tried one by one.
    single = F.create_map(*[F.lit(x) for name, ids in rules if len(ids) == 1 for x in (ids[0], name)])
    longer = [F.when(F.contains(sequence, F.lit(f" {' '.join(ids)} ")), F.lit(name)) for name, ids in rules if len(ids) > 1]
    named = F.concat(F.transform("sentences", lambda s: F.try_element_at(single, s)), F.array(*longer).cast("array<string>"))
    licenses = F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(F.array_compact(named))))
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", found.alias("sentences"))
        .select("doc_id", "sentences", F.coalesce(licenses, F.array().cast("array<string>")).alias("licenses"))
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licences stated in the whole ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
