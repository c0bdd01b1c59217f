"""Operators over whole tables, against brute force on small rows."""

import collections
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import (byte_bpe, fuzzy_lines, id_files, jobs, license_rules, line_frequency, near_duplicates, phrase_index,
                            token_counts, toxic_passages)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, bucket int"


def made_up_documents() -> list[tuple]:
    """Made up for the test: random words, copies, edited copies, repeated lines, nulls and empty texts."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(1, 6)))
    texts = [" ".join(word() for _ in range(rnd.randrange(20, 120))) for _ in range(30)]
    for text in texts[:8]:
        for edits in (0, 1, 2, 4, 8):
            words = text.split()
            for _ in range(edits):
                words[rnd.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += ["", None, " \n ", "one", "One", "two words", texts[0] + "\n" + texts[1], "x " * 200, texts[3].upper(), texts[4] + "\n" + texts[4]]
    return [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", None if t is None else len(t), "x", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_groups(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {k: r.component_id for k, r in got.items()} == group
    assert all(r.n_shingles == len(sets[k]) and r.kept == (group[k] == k) for k, r in got.items())


def test_contamination(spark, docs, rows):
    find = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(rows[0][1].split()[3:17])), (10, rows[5][1]), (2, "two WORDS"), (3, ""), (4, None), (2, "two WORDS")]
    got = {r.doc_id: r for r in phrase_index.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert len(got) == len(rows)
    for k, text, *_ in rows:
        words, hit, found = find(text), set(), set()
        for item, phrase in items:
            p = find(phrase)
            n = min(10, len(p))
            for i in range(len(p) - n + 1 if p else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == p[i:i + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        assert (got[k].n_words, got[k].n_hit, got[k].n_items, got[k].contaminated) == (len(words), len(hit), len(found), bool(found))


def test_documents_with_the_two_rarest_words_of_an_item_close(spark, docs, rows):
    texts = {k: (text or "").lower().split() for k, text, *_ in rows}
    counts = collections.Counter(w for words in texts.values() for w in words)
    items = [(n, " ".join(texts[n % 30][n:n + size])) for n, size in enumerate([2, 3, 5, 8, 10, 10, 12, 15, 19, 1])]
    near = collections.Counter()
    for _, item in items:
        rarest = sorted({(counts[w], w) for w in item.split()})[:2]
        for k, words in texts.items():
            a, b = ([at for at, w in enumerate(words) if len(rarest) == 2 and w == r[1]] for r in (rarest[0], rarest[-1]))
            near[k] += any(abs(x - y) <= 20 for x in a for y in b)
    got = phrase_index.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sum(near.values()) > 9 and {r.doc_id: r.n_near_items for r in got} == near


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in line_frequency.judge_documents(docs).collect()}
    for k, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + d for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for d in range(3)}
        assert (got[k].n_words, got[k].n_repeat_words) == (len(w), len(repeated))
        assert got[k].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_lines_common_on_a_host_deplete_documents(spark):
    line = " ".join(f"w{k}" for k in range(60))
    rows = [(k, line if k < 12 else f"{line} {k}", "h") for k in range(14)]
    got = {r.doc_id: r.kept for r in line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: k >= 12 for k in range(14)}


def test_lines_common_on_a_host_leave_the_text(spark):
    own = [f"own words of text {k} and nothing else" for k in range(14)]
    rows = [(k, f"Home | Menu\n{own[k]}\n\n  home |  MENU", "h") for k in range(12)]
    rows += [(12, f"Home | Menu\n{own[12]}", "other"), (13, None, "h"), (None, "Home | Menu", "h"), (14, "Home | Menu\nown", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.depleted) for r in line_frequency.drop_furniture(docs).collect()}
    assert got == {k: (f"{own[k]}\n", False) for k in range(12)} | {12: (rows[12][1], False), 13: (None, False), None: ("Home | Menu", False),
                                                                  14: ("own", True)}
    assert {r.doc_id: r.n_furniture_words for r in line_frequency.judge_documents(docs).collect()}[12] == 0


def test_a_line_counts_once_for_each_document(spark):
    # Ten documents have the line, two of them in several spacings or rows.
    rows = [(k, "the same line", "h") for k in range(10)] + [(0, "the same line", "h"), (1, "the  same line\n the same line", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.n_furniture_words for r in line_frequency.judge_documents(docs).collect()} == {0}


def test_repeated_lines(spark):
    line = " ".join(f"word{k}" for k in range(80))
    rows = [(1, f"{line}\nshort one"), (2, f"own words of the second text\n{line.upper()}!"), (3, "short one"), (4, None), (None, line)]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own words of the second text", 1), 3: ("", 1), 4: (None, 0), None: (line, 0)}


def test_short_lines_and_lines_without_spaces_go_when_repeated(spark):
    lines = ["All rights reserved.", "这是一个没有空格的很长的句子它在许多文件中重复出现", "นี่คือประโยคภาษาไทยที่ไม่มีช่องว่าง", "***"]
    rows = [(k, "\n\n".join([*lines, f"own {k}", "----" if k else "===="])) for k in range(3)]
    got = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[x for x in got[k].split("\n") if x] for k in range(3)] == [[*lines, "own 0", "===="], ["own 1", "----"], ["own 2"]]


def test_near_copies_without_spaces(spark):
    line = "".join(chr(0x4E00 + 7 * k) for k in range(400))
    rows = [(1, line), (2, line[:200] + "口" + line[201:]), (3, line[::-1][:300])]
    got = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed_lines for r in got} == {1: 0, 2: 1, 3: 0}


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "All rights reserved. Licensed under the Apache License,\nVersion 2.0."), (3, None), (4, "a license")]
    got = {r.doc_id: r.license for r in license_rules.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "MIT", 2: "Apache-2.0", 3: None, 4: None}


GPL = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{}

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
MIT = """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
CC = "This work is licensed under a Creative Commons\nAttribution{} 4.0 International License. To view a copy, visit the site."
NOTICES = [
    ("MIT", MIT),
    ("MIT", MIT.replace("Authors\n\n", "Authors\n")),
    ("MIT", "\n".join(f" * {line}".rstrip() for line in MIT.split("\n"))),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("Apache-2.0", """Copyright 2020 The Authors

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at"""),
    ("GPL-3.0-or-later", GPL.format(":", ", either version 3 of the License, or\n    (at your option) any later version.")),
    ("GPL-2.0-or-later", GPL.format(";", "; either version 2 of the License, or\n    (at your option) any later version.")),
    ("GPL-3.0-only", GPL.format(":", ", version 3.")),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use."),
    ("CC-BY-4.0", CC.format("")),
    ("CC-BY-SA-4.0", CC.format("-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("-NonCommercial")),
    ("all rights reserved", "Copyright 2020 The Authors\nAll rights reserved."),
    ("GPL-2.0-only", GPL.format(";", "; version 2 of the License.")),
    *((f"{short}-{version}-or-later", GPL.replace("General", f"{kind} General").format(
        ";", f"; either\nversion {number} of the License, or (at your option) any later version."))
      for short, kind, version, number in [("LGPL", "Lesser", "3.0", "3"), ("LGPL", "Lesser", "2.1", "2.1"), ("AGPL", "Affero", "3.0", "3")]),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1-only", "Distributed under the terms of the LGPL 2.1."),
    ("AGPL-3.0-only", "The server is available under the AGPLv3."),
    ("ISC", """Copyright (c) 2020, The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC0-1.0", "The data are released under CC0 1.0."),
    ("MIT", "This software is released under the MIT License."),
    ("MIT", "A small tool.\nThis project is licensed under the MIT Licence - see the [LICENSE](LICENSE) file for details"),
    ("Apache-2.0", "The code is available under the Apache License, Version 2.0."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "// SPDX-License-Identifier: MIT\n// Copyright 2020 The Authors\n#include <stdio.h>"),
    ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */"),
    ("GPL-2.0-or-later", "# SPDX-License-Identifier: GPL-2.0+"),
    ("BSD-3-Clause", "# SPDX-License-Identifier: BSD-3-Clause"),
    (None, GPL.format(";", "; either version 9 of the License, or\n    (at your option) any later version.")),
    (None, "This software is not released under the MIT License."),
    (None, "It is yours, but not under the MIT License."),
    (None, "This is not the code that is released under the MIT License."),
    (None, "SPDX-License-Identifier: LicenseRef-Own"),
]


def test_usual_notice_of_every_licence(spark):
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in license_rules.scan_licenses(docs).collect()}
    assert [got[k] for k in range(len(NOTICES))] == [name for name, _ in NOTICES]
    assert {name for name, _ in license_rules.RULES} <= {name for name, _ in NOTICES}


def test_spdx_expression_names_each_licence(spark):
    docs = spark.createDataFrame([(1, "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0-or-later\nfn main() {}")], "doc_id long, text string")
    assert license_rules.scan_licenses(docs).first().licenses == ["MIT", "Apache-2.0", "GPL-3.0-or-later"]


def test_id_files(docs, rows):
    library = Tokenizer.from_file(byte_bpe.vocabulary_path())
    got = {r.doc_id: r for r in id_files.store_and_check(docs).collect()}
    start = 0
    for k, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_toxicity_on_held_out_documents(spark, data_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in jobs.document_toxicity(spark, f"{data_dir}/sf0.1").collect()
            if r.held_out and r.doc_id in labels]
    assert sum(p == t for p, t in held) / len(held) > 0.95
    toxic = [p for p, t in held if t]
    assert sum(toxic) / len(toxic) > 0.8


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    model = toxic_passages.train(docs, labels)
    for result in (near_duplicates.near_duplicate_groups(docs), phrase_index.find_contamination(docs, items), id_files.store_and_check(docs),
                   line_frequency.judge_documents(docs), fuzzy_lines.drop_repeated_lines(docs), toxic_passages.score_documents(docs, model),
                   byte_bpe.round_trip(docs), token_counts.count_tokens(docs), license_rules.scan_licenses(docs)):
        assert result.count() == 0


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and 0 < result.count() <= docs.count()
    assert "token_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, folder).columns


def test_lines_of_very_many_words_match_their_edited_copies(spark):
    words = [f"w{k}" for k in range(1 << 14)]
    rows = [(1, " ".join(words)), (2, " ".join(["other", *words[1:]])), (2, " ".join(["other", *words[1:]])), (3, " ".join(reversed(words)))]
    got = fuzzy_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed_lines) for r in got) == [(1, 0), (2, 1), (2, 1), (3, 0)]


@pytest.mark.parametrize("edits", [1, 2])
def test_edited_lines_are_found_as_by_comparing_all(spark, edits):
    """Made up for the test: lines of 10 to 60 random words, each with a copy in which words are replaced, added or missing."""
    rnd = random.Random(edits)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randrange(2, 9))) for _ in range(3000)]
    rows, near = [], 0
    for k in range(600):
        words = rnd.choices(vocabulary, k=rnd.randrange(10, 61))
        copy = list(words)
        for _ in range(edits):
            at = rnd.randrange(len(copy))
            copy[at:at + rnd.randrange(2)] = rnd.choices(vocabulary, k=rnd.randrange(2))
        rows += [(k, " ".join(words)), (1000 + k, " ".join(copy))]
    pairs = spark.createDataFrame([(*a, *b) for a, b in zip(rows[::2], rows[1::2])], "a long, x string, b long, y string")
    near = {r.b for r in pairs.where("levenshtein(x, y) <= floor(greatest(length(x), length(y)) / 10)").collect()}
    got = {r.doc_id for r in fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got <= near
    assert len(got) >= (0.99 if edits == 1 else 0.75) * len(near)


def test_near_copies_among_unlike_lines_with_the_same_start(spark, monkeypatch):
    """Made up for the test: lines of 20 random words that begin with the same ten, and copies of five of them with two letters changed."""
    monkeypatch.setattr(fuzzy_lines, "TILE_LINES", 7)
    rnd = random.Random(3)
    start, *ends = [["".join(rnd.choices("abcdefghijklmnop", k=8)) for _ in range(10)] for _ in range(41)]
    rows = [(k, " ".join(start + end)) for k, end in enumerate(ends)]
    for k in range(0, 40, 8):
        copy = [*start, *ends[k]]
        copy[12], copy[17] = copy[12][:-1] + "x", copy[17][:-1] + "y"
        rows.append((100 + k, " ".join(copy)))
    got = fuzzy_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [100, 108, 116, 124, 132]


def test_differing_parts_have_the_edit_distance_of_the_whole_lines(spark):
    """Made up for the test: lists of few words, so that starts, ends and repeats coincide in many ways; some in a script without spaces."""
    rnd = random.Random(5)
    lists = [[rnd.choice(["a", "bc", "b", "中", "文"]) for _ in range(rnd.randrange(1, 7))] for _ in range(600)]
    pairs = spark.createDataFrame(list(zip(lists[::2], lists[1::2])) + [(x, x) for x in lists[:50]], "a array<string>, b array<string>")
    part_a, part_b = fuzzy_lines._differing_parts(F.col("a"), F.col("b"))
    whole, part = (F.levenshtein(fuzzy_lines._text(x), fuzzy_lines._text(y)) for x, y in ((F.col("a"), F.col("b")), (part_a, part_b)))
    assert pairs.where(whole != part).collect() == []
