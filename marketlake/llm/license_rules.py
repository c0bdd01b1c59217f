"""Licences of documents, recognised by their sentences.

Each sentence is normalised and looked up among sentences known from licences,
which gives an identifier. The identifiers of a text, in order, are then matched
against rules; the first rule that matches names a licence, so rules that ask for
more come before those that ask for less.

Statements such as "this software is released under the MIT License" are known by
what follows "under", whatever their subject; a negated one is not. SPDX lines
count as sentences, with one identifier for each licence of their expression.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, functions as F

#: Licence -> what a statement may call it, normalised, behind "licensed under the".
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license version 2 0 the license", "apache license 2 0", "apache license v2 0",
                   "apache 2 0 license", "apache 2 0"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "CC0-1.0": ["cc0 1 0", "cc0", "cc0 1 0 universal", "cc0 1 0 universal license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
}
#: Licences of the GNU family: (SPDX name, short name, long name, version).
_GNU = [(f"{short.upper()}-{version}", short, f"gnu {kind} public license", version) for short, kind, versions in (
    ("agpl", "affero general", ["3.0"]), ("lgpl", "lesser general", ["3.0", "2.1"]), ("gpl", "general", ["3.0", "2.0"]))
    for version in versions]

#: Normalised sentence -> identifier. Several wordings may share one. A sentence that is enough for a licence has its name.
SENTENCES = {
    "all rights reserved": "AllRights",
    "you may not use this file except in compliance with the license": "InCompliance",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "MitNotice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission": "BsdEndorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "ISC",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL-2.0",
    "this is free and unencumbered software released into the public domain": "Unlicense",
}
SENTENCES |= {f"licensed under the {name}": license for license, names in NAMES.items() for name in names}
for _license, _short, _long, _version in _GNU:
    _plain = _version.replace(".", " ")
    for _number in {_plain, _plain.removesuffix(" 0")}:
        _grant = f"this program is free software you can redistribute it and or modify it under the terms of the {_long} as published by the free software foundation"
        SENTENCES |= {f"{_grant} {v}": f"{_license}-only" for v in (f"version {_number}", f"version {_number} of the license")}
        SENTENCES |= {f"{_grant} either version {_number}{v} or at your option any later version": f"{_license}-or-later"
                      for v in ("", " of the license")}
        for _name in (f"{_long} version {_number}", f"{_long} v{_number}", f"{_short} {_number}", f"{_short} v{_number}", f"{_short}v{_number}"):
            SENTENCES |= {f"licensed under the {_name}": f"{_license}-only", f"licensed under the {_name} or later": f"{_license}-or-later"}

#: (licence, identifiers that must follow one another), in the order they are tried.
RULES = [
    ("BSD-3-Clause", "BsdGrant BsdSource BsdBinary BsdEndorse"),
    ("BSD-2-Clause", "BsdGrant BsdSource BsdBinary"),
    ("MIT", "MitGrant MitNotice"),
    *((name, name) for name in ("MIT", "Apache-2.0")),
    *((f"{name}-{which}", f"{name}-{which}") for name, *_ in _GNU for which in ("or-later", "only")),
    *((name, name) for name in ("MPL-2.0", "Unlicense", "BSD-3-Clause", "BSD-2-Clause", "ISC", "CC0-1.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0",
                                "CC-BY-4.0")),
    ("all rights reserved", "AllRights"),
]

#: What a statement may begin with, before the name of the licence. Its subject holds no negation.
_STATEMENT = (r"^(?:(?:this|the|our|all) (?:(?!not |no |never |neither |without )[^ ]+ ){0,4}(?:is|are) )?"
              r"(?:licensed|released|available|made available|distributed|published|provided) under "
              r"(?:the terms (?:and conditions )?of )?(?:the |an? )?")
#: A hint to the file with the text may follow the name.
_HINT = r"^(under .{2,80}?) see (?:the )?(?:file )?license\b.*$"
_FREE_SOFTWARE = r"^(?:this|the) [^ ]+ is free software you can "
_SPDX = "spdx license identifier "
#: Normalised sentence, without its variable beginning -> identifier.
_KNOWN = {re.sub(_FREE_SOFTWARE, "you can ", re.sub(_STATEMENT, "under ", sentence)): i for sentence, i in SENTENCES.items()}
#: Names in SPDX lines; those of the GNU family without "only" are older forms.
_KNOWN |= {_SPDX + re.sub(r"\W+", " ", name.lower()): i for name, i in RULES if " " not in name + i}
_KNOWN |= {f"{_SPDX}{short} {version.replace('.', ' ')}": f"{name}-only" for name, short, _, version in _GNU}

#: Only texts with one of these words can hold a known sentence.
_TELLING = r"(?i)licen[sc]e|rights reserved|permission|redistribution|free software|unencumbered|under [^\n]{0,30}\b(?:mit|apache|[al]?gpl|mpl|cc)"
#: Lines without letters or digits part a text into paragraphs.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
#: The first three words of a known sentence or statement, behind marks of comments or lists.
_KNOWN_START = r"[^\p{L}\p{N}]*(?i:" + "|".join(
    sorted({r"[^\p{L}\p{N}]+".join(re.findall(r"\w+", s)[:3]) for s in [
        *SENTENCES, _SPDX, "released under the", "this work is", "this project is", "this software is"]})) + r")(?![\p{L}\p{N}])"
#: A sentence ends at a stop or mark before white space, but not within "v. 2.0". As
#: notices differ in the marks inside a sentence, a colon or semicolon ends one only
#: where no small letter follows, or where a known sentence starts. That also parts
#: a sentence from a line above it that has no stop, such as a copyright line. An SPDX
#: line is one sentence.
_SENTENCE_END = rf"(?<=[.!?])(?<!\b[vV]\.)\s+|(?<=SPDX-License-Identifier:[^\n]{{1,80}})\n|(?<=[:;])(?<!Identifier:)\s+(?!\p{{Ll}})|(?:(?<=[:;])\s+|\n)(?={_KNOWN_START})"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    Licence texts break sentences over lines, so a line break counts as an end
    only where the lines of a paragraph alone give no fewer matches than the
    paragraph without line breaks.
    """
    known = F.create_map(*chain.from_iterable((F.lit(s), F.lit(i)) for s, i in _KNOWN.items()))

    def normal(sentence: Column) -> Column:
        words = F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later"), r"[^\p{L}\p{N}]+", " ")
        words = F.regexp_replace(F.trim(words), r"\blicence", "license")
        for beginning, instead in ((_STATEMENT, "under "), (_HINT, "$1"), (_FREE_SOFTWARE, "you can ")):
            words = F.regexp_replace(words, beginning, instead)
        return words

    def licenses_of_spdx(sentence: Column) -> Column:
        names = F.split(F.regexp_replace(sentence, f"^{_SPDX}", ""), " (?:or|and) (?!later)")
        return F.transform(names, lambda name: F.concat(F.lit(_SPDX), F.regexp_replace(name, " with .*", "")))

    def found(sentences: Column) -> Column:
        parts = F.flatten(F.transform(F.transform(sentences, normal), lambda s: F.when(
            s.startswith(_SPDX), licenses_of_spdx(s)).otherwise(F.array(s))))
        return F.filter(F.transform(parts, lambda s: F.try_element_at(known, s)), lambda i: i.isNotNull())

    def of_paragraph(paragraph: Column) -> Column:
        by_line = found(F.split(paragraph, rf"\n|(?<=[:;])(?<!Identifier:)\s+|{_SENTENCE_END}"))
        joined = found(F.split(paragraph, _SENTENCE_END))
        return F.when(F.size(joined) > F.size(by_line), joined).otherwise(by_line)

    paragraphs = F.filter(F.split(text, _PARAGRAPH_END), lambda p: p.rlike(_TELLING))
    return F.flatten(F.transform(paragraphs, of_paragraph))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: sentence_ids, licenses (every licence with a matching
    rule, the most demanding first) and license, the first of them or null. A null
    text has none."""
    ids = F.when(F.col("text").rlike(_TELLING), sentence_ids(F.col("text"))).otherwise(F.array().cast("array<string>"))
    row = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matches = F.array(*[F.when(F.col("row").contains(f" {sequence} "), F.lit(name)) for name, sequence in RULES])
    return (docs.select("doc_id", ids.alias("sentence_ids")).withColumn("row", row)
            .select("doc_id", "sentence_ids", F.array_distinct(F.array_compact(matches)).alias("licenses"))
            .withColumn("license", F.get("licenses", F.lit(0))))
