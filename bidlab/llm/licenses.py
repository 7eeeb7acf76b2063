"""License statements in documents, by conditional compression.

Text that resembles a known license statement compresses much better when the
compressor has seen that statement. Each candidate block is compressed alone
and with every known wording as a raw Zstandard dictionary; the wordings that
save most are then compared with the block word by word, and one counts only
if no word that tells licenses apart (a version, a name) differs.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: ___ Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. ___ Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ___ {}THIS SOFTWARE IS PROVIDED BY ___ \"AS IS\" AND ANY EXPRESS OR "
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL ___ BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_NO_ENDORSEMENT = (
    "Neither the name of ___ nor the names of ___ contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)


def _gnu(kind: str, version: str) -> list[str]:
    """The notices that go with a GNU license: short ones, the grant alone, and the whole notice."""
    short = "".join(w[0] for w in f"{kind} Public License".split())
    terms = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {kind} Public License "
    )
    grant = (
        f"{terms}as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version."
    )
    return [
        f"This work is licensed under the GNU {kind} Public License, version {version}.",
        f"This program is licensed under the GNU {short} v{version} or later.",
        f"Licensed under the {short}v{version}.",
        f"{terms}version {version} as published by the Free Software Foundation.",
        grant,
        f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} Public "
        "License along with this program. If not, ___",
    ]


def _creative_commons(terms: str, short: str) -> list[str]:
    return [
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
    ]


_COPYING = (
    "GNU GENERAL PUBLIC LICENSE Version {} Copyright (C) ___ Free Software Foundation, Inc. ___ Everyone is permitted to "
    "copy and distribute verbatim copies of this license document, but changing it is not allowed."
)

#: License statements in their usual published wording, whole, by SPDX identifier.
WORDINGS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL ___ BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at ___ Unless required by applicable law "
        "or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "GPL-2.0": [*_gnu("General", "2"), _COPYING.format("2, June 1991")],
    "GPL-3.0": [*_gnu("General", "3"), _COPYING.format("3, 29 June 2007")],
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at ___",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD.format("")],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _BSD.format(_NO_ENDORSEMENT)],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        "IS PROVIDED \"AS IS\" AND ___ DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL ___ BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
        "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ],
}
#: GNU licenses are tagged with what holds for later versions.
TAGGED = re.compile(r"GPL-")
for _name, _texts in WORDINGS.items():
    _texts += [f"SPDX-License-Identifier: {_name}{end}" for end in (("", "-only", "-or-later") if TAGGED.search(_name) else ("",))]

CANDIDATE = re.compile(
    r"licen[sc]e|permission is hereby|permission to use|redistribution and use|source code form|public domain", re.I
)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words whose change still leaves the statement the same.
FREE_WORDS = frozenset(
    "a an the this that is are was under of to in and or by work works software code file files program project "
    "licensed licenced released distributed available published provided license licence terms version v".split()
)
LEAST_SAVING = 0.25
#: At least so many of the best wordings are compared; more, as long as none fits.
COMPARED = 8
#: A statement may begin this many characters before its usual place.
SLACK = 16
#: Words shortly before a statement that turn it round.
DENIED = frozenset(("not", "never", "no", "longer", "t"))
#: In a wording: a name, address or list number of a few words, or nothing.
ANY, MOST_ANY = "___", 16
FOUND = "array<struct<license:string,start:int,end:int,saved:double,differences:string>>"


class LicenseScanner:
    """Finds known license statements in a text."""

    def __init__(self, wordings: dict[str, list[str]] = WORDINGS) -> None:
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.known = []
        for name, texts in wordings.items():
            for text in texts:
                seen = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(level=3, dict_data=seen, write_content_size=False)
                mention = CANDIDATE.search(text)
                self.known.append((name, packer, self._words(text), len(text), mention.start() if mention else 0))

    @staticmethod
    def _words(text: str) -> list[str]:
        return [m[0].lower() for m in WORD.finditer(text)]

    def scan(self, text: str | None) -> list[dict]:
        """The statements found, each with its place, saving and wording differences."""
        found: list[dict] = []
        text = text or ""
        for mention in CANDIDATE.finditer(text):
            free = found[-1]["end"] if found else 0
            if mention.start() < free:
                continue
            ranked, alone = [], {}
            for name, packer, words, size, lead in self.known:
                # where the statement begins if the first mention in it is this one
                start = max(mention.start() - lead, free)
                block = text[start : start + size + 12].lower().encode()
                if block not in alone:
                    alone[block] = len(self.plain.compress(block))
                begin = max(start - SLACK, free)
                while 0 < begin < mention.start() and text[begin - 1].isalnum():
                    begin += 1
                ranked.append((1 - len(packer.compress(block)) / alone[block], name, words, size, begin))
            ranked.sort(key=lambda r: (-r[0], r[1]))
            confirmed: list[dict] = []
            for i, candidate in enumerate(ranked):
                if candidate[0] < LEAST_SAVING or i >= COMPARED and confirmed:
                    break
                if told := self._compared(text, *candidate):
                    confirmed.append(told)
            if confirmed:
                found.append(min(confirmed, key=lambda c: (len(c["differences"].split()), -c["saved"])))
        return found

    @staticmethod
    def _compared(text: str, saved: float, name: str, words: list[str], size: int, begin: int) -> dict | None:
        places = list(WORD.finditer(text, begin, min(len(text), begin + 2 * size + 60)))[: len(words) + 40]
        own = [m[0].lower() for m in places]
        parts = difflib.SequenceMatcher(None, words, own, autojunk=False).get_opcodes()
        same = [i for i, part in enumerate(parts) if part[0] == "equal"]
        if not same:
            return None
        # what stands before and after the statement is no difference
        before, inner, after = parts[: same[0]], parts[same[0] : same[-1] + 1], parts[same[-1] + 1 :]
        first, end = inner[0][3], inner[-1][4]
        changes = [(words[a:b], []) for _, a, b, _, _ in before if b > a]
        changes += [(words[a:b], own[c:d]) for tag, a, b, c, d in inner if tag != "equal"]
        changes += [(words[a:b], []) for _, a, b, _, _ in after if b > a]
        changes = [(old, new) for old, new in changes if old != [ANY] or len(new) > MOST_ANY]
        if DENIED & set(own[max(first - 3, 0) : first]):
            return None
        if any(w not in FREE_WORDS for old, new in changes for w in old + new):
            return None
        told = "; ".join(f"{' '.join(old) or '-'} > {' '.join(new) or '-'}" for old, new in changes)
        return {
            "license": name, "start": places[first].start(), "end": places[end - 1].end(),
            "saved": round(saved, 4), "differences": told,
        }


def license_statements(docs: DataFrame, wordings: dict[str, list[str]] = WORDINGS) -> DataFrame:
    """License statements in every document.

    Returns ``doc_id``, ``licenses`` (sorted distinct identifiers) and
    ``statements`` (identifier, place in code points, share of the compressed
    size saved, wording differences), one row for each input row. Null and
    empty texts have none. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(wordings)
        for batch in batches:
            found = [scanner.scan(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([
                batch.column(0), pa.array([sorted({f["license"] for f in row}) for row in found], pa.list_(pa.string())),
                pa.array(found, pa.list_(pa.struct([
                    ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                    ("saved", pa.float64()), ("differences", pa.string()),
                ]))),
            ], ["doc_id", "licenses", "statements"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, licenses array<string>, statements {FOUND}"
    )
