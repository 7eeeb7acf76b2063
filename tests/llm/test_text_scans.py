"""Decontamination, toxicity, quality, license and secret scans on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from bidlab.llm import decontamination, jobs
from bidlab.llm.decontamination import benchmark_passages, without_benchmark_passages
from bidlab.llm.licenses import WORDINGS, LicenseScanner, license_statements
from bidlab.llm.quality import good_documents, quality
from bidlab.llm.secrets import secret_spans, secrets
from bidlab.llm.toxicity import toxicity


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_passages_equal_a_plain_search(spark, documents, prose, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [(i, " ".join(prose(n))) for i, n in enumerate((30, 12, 10, 3, 1, 25))] + [(7, None), (8, " ."), (2, "Ä b"), (None, "zz yy")]
    texts = [None, "", "- ", "ä-B", " ".join(prose(5000))]
    for _, text in items[:6]:
        own = text.split()
        texts += [" ".join(prose(20) + own[:12] + prose(20)), ", ".join(own).upper(), " ".join(own[:9]), " ".join(own[3:])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in benchmark_passages(documents(texts), benchmark).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = words(text)
            n = min(10, len(item))
            for i in range(len(item) - n + 1) if item else ():
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == item[i : i + n]:
                        hit.update(range(j, j + n))
                        found.add("" if name is None else str(name))
        assert row.n_words == len(own) and row["items"] == sorted(found)
        assert {i for s in row.spans for i in range(s["first"], s["last"])} == hit


def test_passages_are_cut_and_clean_texts_stay(spark, prose):
    passage = " ".join(prose(15))
    rows = [(1, "É start. " + passage + "! End.", 0), (2, "clean  text\n", 12), (3, passage, 1), (4, None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows] , "doc_id long, text string, n_chars long, spans string")
    more = docs.withColumn("text", F.concat("text", F.lit(" filler word" * 12))).where("doc_id = 1")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_benchmark_passages(docs.where("doc_id > 1").union(more), benchmark).collect()}
    text = "É start. ! End." + " filler word" * 12
    assert got == {1: (text, len(text)), 2: ("clean  text\n", 12), 4: (None, None)}


def test_cut_is_the_same_however_items_are_split(spark, documents, prose, monkeypatch):
    one, two, filler = prose(12), prose(12), prose(16)
    items = [one, two, one[-6:] + two[:6]]
    texts = [" ".join(one + filler + two), " ".join(filler * 3 + one + two[:6] + filler)]
    single = lambda benchmark, window: [decontamination.PassageAutomaton([(str(i), " ".join(w).encode().split())], window) for i, w in enumerate(items)]
    monkeypatch.setattr(decontamination, "_automata", single)
    got = without_benchmark_passages(documents(texts), spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.doc_id, r.text.split()) for r in got] == [(1, filler * 4)]


def test_toxicity_on_unseen_documents(spark, prose):
    abuse = ["nasty", "vile", "foul", "rotten"]  # stand-ins for abusive words
    rows = []
    for i in range(600):
        text = prose(prose.rng.randint(20, 200))
        for _ in range(i % 3 and (i % 3) * 3):
            text.insert(prose.rng.randrange(len(text)), prose.rng.choice(abuse).upper() + "!")
        rows.append((i, " ".join(text), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, ""), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity(docs, labels).collect()}
    assert sum(got[i].toxic == bool(t) for i, _, t in rows[400:]) >= 198
    mean = lambda k: sum(got[i].severity for i in range(400, 600) if i % 3 == k) / 66
    assert mean(0) < mean(1) < mean(2)
    assert not got[9000].toxic and not got[9001].toxic
    assert toxicity(docs.limit(0), labels).count() == 0
    assert toxicity(docs, labels.limit(0)).where("toxic").count() == 0


def test_quality_without_labels(spark, prose):
    good = [" ".join(prose(prose.rng.randint(5, 200))) + "." for _ in range(300)]
    poor = [" ".join(w for w in prose(8) for _ in range(12)) for _ in range(20)] + [" ".join(w + "%%%" for w in prose(60)) for _ in range(20)]
    rows = [(i, t, "x") for i, t in enumerate([*good, *poor, None, "", " \n"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    got = {r.doc_id: r.good for r in quality(docs).collect()}
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, len(rows)))
    kept = good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 300
    assert good_documents(docs.limit(0)).count() == 0


def test_licenses(documents):
    texts = {
        "Some text.\nReleased under the MIT License.\nMore.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This software is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY 4.0.": ["Apache-2.0", "CC-BY-4.0"],
        "Licensed under the Apache License, Version 9.9.": [],
        "Foo is licensed under the MIT License.": ["MIT"],
        "Photos by A. Silva, licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Foo is not licensed under the MIT License.": [],
        "My driving licence expired under the bridge.": [],
        "license " * 3000: [],
        "": [],
        None: [],
    }
    got = {r.doc_id: r.licenses for r in license_statements(documents(list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


def test_licenses_by_their_whole_text(documents):
    texts = [BSD_2, BSD_2.replace("THIS SOFTWARE IS", THIRD, 1), GPL.format(3), GPL.format(2), BSD_2[:400]]
    got = {r.doc_id: r.licenses for r in license_statements(documents(texts)).collect()}
    assert got == {0: ["BSD-2-Clause"], 1: ["BSD-3-Clause"], 2: ["GPL-3.0"], 3: ["GPL-2.0"], 4: []}


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("# SPDX-License-Identifier: LicenseRef-Own", []),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution 9.0 International License.", []),
        ("This program is licensed under the GNU GPL v3 or later.", ["GPL-3.0"]),
        ("This program is licensed under the GNU GPL v7 or later.", []),
        (
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. "
            "<https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies\nof this license document, but "
            "changing it is not allowed.", ["GPL-3.0"],
        ),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("The films were released into the public domain.", []),
        ("Permission to use, copy, and change this hall is granted by the mayor.", []),
    ],
)
def test_common_statements_and_near_misses(text, licenses):
    scanner = LicenseScanner()
    for around in ("{}", "Some words before.\n{}\nMore words after it.", "é {} é"):
        assert sorted({f["license"] for f in scanner.scan(around.format(text))}) == licenses


def test_isc_license():
    text = next(t for t in WORDINGS["ISC"] if t.startswith("Permission")).replace("___", "THE AUTHOR")
    assert [f["license"] for f in LicenseScanner().scan(f"Copyright 2018 A. Silva\n\n{text}\n")] == ["ISC"]


def test_secrets_plain_and_wrapped(documents):
    secret = "x password=abcdefgh1 y"  # made up for the test
    b64 = lambda data: base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()
    wrapped = [quote(secret, safe=""), b64(secret), b64(b64(secret)), b64(gzip.compress(secret.encode())), b64(quote(b64(secret)))]
    texts = [None, "", "Ä token: short, API-KEY=123456789 apikey = '12345678'", "AKIA" + "A" * 11, "é AKIA" + "A" * 12, "f" * 31, "f" * 40 + "g", secret]
    rows = {r.doc_id: r for r in secret_spans(documents(texts + [f"see {w} end" for w in wrapped])).collect()}
    assert [rows[i].base_spans for i in range(8)] == ["", "", "assign:34:52", "", "access:2:18", "", "hex:0:40", "assign:2:20"]
    for i in range(8, 8 + len(wrapped)):
        assert rows[i].base_spans == "" and rows[i].spans.startswith("assign:") and rows[i].n_assign == 0


def test_secrets_with_a_space_before_the_encoded_value():
    escaped = "".join(f"\\u{ord(c):04x}" for c in "hunter22x")  # made up for the test
    for text in (f'é {{"password": "{escaped}"}}', "é: password: p%61ssw0rdLong ok"):
        (start, kind, end), = secrets(text)[1] - secrets(text)[0]
        assert kind == 0 and text[start:end] in (f'password": "{escaped}', "password: p%61ssw0rdLong")


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("before, after", [("", ""), ("see\n", "\nMore text"), ("data: ", " end"), ("a\n  ", "\n\nb")])
def test_secrets_in_wrapped_base64(prose, pack, before, after):
    for size in range(20, 32):
        plain = " ".join(prose(size))[: 50 + size] + " password=abcdefgh12345678 " + " ".join(prose(40))  # made up for the test
        lines = base64.encodebytes(pack(plain.encode())).decode().rstrip("\n")
        text = before + lines.replace("\n", "\r\n" if size % 2 else "\n") + after
        assert (len(before), 0, len(text) - len(after)) in secrets(text)[1]


def test_jobs_run_on_odd_tables(spark, odd_dir):
    count = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (jobs.benchmark_hits, jobs.document_toxicity, jobs.document_quality, jobs.document_licenses, jobs.document_secrets, jobs.exact_copies):
        assert job(spark, odd_dir).count() == count
