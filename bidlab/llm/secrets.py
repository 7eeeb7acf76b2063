"""Secrets in documents, also where they are encoded, even several times.

Each text is searched as it stands. Then percent signs and Unicode escapes are
decoded where they stand, which gives a layer with the text around them, and
every stretch of base64 (also of compressed data) is decoded into a layer of
its own. Layers are searched and unwrapped in turn, until nothing new comes
out. Finds in a layer are mapped back to the text by one flat table of places,
however deep the layer lies. Compressed data is unpacked and searched in pieces
of a few megabytes, so a small text may stand for a very large one.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Lines of nothing but base64, though text may stand before the first and after the last.
LINES = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}"
)
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
LEAST_WIDTH = 16
#: An escaped backslash or percent sign that starts another escape is undone in the same step.
ESCAPE = re.compile(r"\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
OCTET = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
OCTETS = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")

#: Unpacked data is searched in pieces of about this many bytes, cut at white space, that overlap a little.
PIECE, OVERLAP = 1 << 22, 1 << 10
#: A stretch without white space is kept together up to this many bytes.
LONGEST_STRETCH = 1 << 26


def plain_secrets(text: str) -> set[tuple[int, int, int]]:
    """Secrets in a text as it stands: start, kind's number, end."""
    found = set()
    for m in PATTERNS["assign"].finditer(text):
        if m.end(2) - m.start(2) >= 8:
            found.add((m.start(), 0, m.end()))
    for m in PATTERNS["access"].finditer(text):
        if m.end() - m.start() >= 16:
            found.add((m.start(), 1, m.end()))
    found.update((m.start(), 2, m.end()) for m in PATTERNS["hex"].finditer(text))
    return found


class Places:
    """Where the parts of a layer come from in the text.

    A part is either copied, so that each of its characters has its own place,
    or decoded, and then stands for its source as a whole.
    """

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.sources: list[tuple[int, int, bool]] = []
        self.size = 0

    def add(self, size: int, first: int, last: int, copied: bool) -> None:
        if size:
            self.starts.append(self.size)
            self.sources.append((first, last, copied))
            self.size += size

    def span(self, a: int, b: int) -> tuple[int, int]:
        """The part of the text that characters ``a`` to ``b`` come from."""
        i, j = bisect.bisect_right(self.starts, a) - 1, bisect.bisect_right(self.starts, b - 1) - 1
        first, last = self.sources[i], self.sources[j]
        return first[0] + (a - self.starts[i]) * first[2], last[0] + b - self.starts[j] if last[2] else last[1]

    def copy(self, a: int, b: int, layer: Places) -> None:
        """Adds characters ``a`` to ``b`` to the places of another layer."""
        i = bisect.bisect_right(self.starts, a) - 1
        while a < b:
            end = min(b, self.starts[i + 1] if i + 1 < len(self.starts) else self.size)
            first, last, copied = self.sources[i]
            if copied:
                first, last = first + a - self.starts[i], first + end - self.starts[i]
            layer.add(end - a, first, last, copied)
            a, i = end, i + 1


def _whole(size: int, first: int, last: int, copied: bool = False) -> Places:
    places = Places()
    places.add(size, first, last, copied)
    return places


def _substituted(text: str, places: Places, pattern: re.Pattern, decode: Callable[[re.Match], str]) -> tuple[str, Places]:
    """``text`` with each match decoded."""
    pieces, end, layer = [], 0, Places()
    for m in pattern.finditer(text):
        places.copy(end, m.start(), layer)
        new = decode(m)
        layer.add(len(new), *places.span(*m.span()), False)
        pieces += [text[end : m.start()], new]
        end = m.end()
    places.copy(end, len(text), layer)
    return "".join([*pieces, text[end:]]), layer


def _octets(m: re.Match) -> str:
    return bytes.fromhex("".join(OCTET.findall(m[0]))).decode("utf-8", "replace")


def _character(m: re.Match) -> str:
    code = int(m[1] or m[2], 16)
    return "\ufffd" if 0xD800 <= code < 0xE000 else chr(code)


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0


def _unzipped(data: bytes) -> Iterator[bytes]:
    """Compressed data in pieces, all members of it, as far as it is sound."""
    while _is_packed(data):
        member = zlib.decompressobj(47)
        while not member.eof:
            try:
                piece = member.decompress(data, PIECE)
            except zlib.error:
                return
            data = member.unconsumed_tail
            if piece:
                yield piece
            elif not data and not member.eof:
                return
        data = member.unused_data


def _readable(data: bytes) -> str | None:
    """``data`` as text, if an eighth of it at most is none."""
    code = "utf-8"
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        code = "utf-16"
    elif b"\0" in data:
        odd, even = data[1::2].count(0), data[::2].count(0)
        if 4 * max(odd, even) > len(data):
            code = "utf-16-le" if odd > even else "utf-16-be"
    text = data.decode(code, "replace")
    return text if text and 8 * text.count("\ufffd") <= len(text) else None


def _texts(pieces: Iterable[bytes]) -> Iterator[str]:
    """Readable text in pieces that overlap."""
    rest = b""
    for piece in pieces:
        rest += piece
        while len(rest) >= PIECE:
            cut = max(rest.rfind(b" "), rest.rfind(b"\n")) + 1
            if cut <= OVERLAP:
                if len(rest) < LONGEST_STRETCH:
                    break
                cut += (len(rest) - cut) // 4 * 4  # what may be base64 stays readable on both sides
            if text := _readable(rest[:cut]):
                yield text
            rest = rest[cut - OVERLAP :]
    if text := _readable(rest):
        yield text


def _decoded(stretch: str) -> bytes:
    """The bytes that a stretch of base64 stands for; none if it is no base64."""
    plain = stretch.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 == 1:
        return b""
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _opened(stretch: str) -> Iterator[str] | None:
    """Text inside base64, compressed or not, in pieces; None if there is none."""
    data = _decoded(stretch)
    for pieces in (_unzipped(data), [data]):  # plain text may begin like compressed data
        texts = _texts(pieces)
        first = next(texts, None)
        if first is not None:
            return chain([first], texts)
    return None


def _wrapped(text: str) -> Iterator[tuple[int, int, Iterator[str]]]:
    """Base64 that is wrapped over several lines: start, end and what it says.

    Wrapped lines are equally long. Only the first may be shorter, where other
    text stands before it, and the last.
    """
    for run in LINES.finditer(text):
        lines = list(LINE.finditer(text, *run.span()))
        sizes = [len(m[0].rstrip("=")) for m in lines]
        full = free = 0
        while full < len(lines):
            end = full + 1
            while end < len(lines) and sizes[end] == sizes[full]:
                end += 1
            if sizes[full] >= LEAST_WIDTH:
                firsts = [full - 1, full] if full > free and sizes[full - 1] < sizes[full] else [full]
                lasts = [end + 1, end] if end < len(lines) and len(lines[end][0]) <= sizes[full] else [end]
                for first, last in ((a, b) for a in firsts for b in lasts if b - a > 1):
                    opened = _opened("".join(m[0] for m in lines[first:last]))
                    if opened:
                        yield lines[first].start(), lines[last - 1].end(), opened
                        end = free = last
                        break
            full = end


def _stretches(text: str) -> Iterator[tuple[int, int, Iterator[str]]]:
    """Base64 within a line: start, end and what it says.

    A slash may belong to base64 or, as in a url, stand before it; so where the
    whole says nothing, what follows each slash is tried, by its beginning first.
    """
    for m in ENCODED.finditer(text):
        start = m.start()
        while start >= m.start() and m.end() - start >= LEAST_WIDTH:
            head = _decoded(text[start : min(start + 48, m.end())])
            if start == m.start() or _is_packed(head) or _readable(head):
                opened = _opened(text[start : m.end()])
                if opened:
                    yield start, m.end(), opened
                    break
            start = text.find("/", start, m.end()) + 1 or -1


def _layers(text: str, places: Places) -> Iterator[tuple[str, Places]]:
    """What the encoded parts of a text say."""
    for codes, decode in ((OCTETS, _octets), (ESCAPE, _character)):
        if codes.search(text):
            yield _substituted(text, places, codes, decode)
    # lines are also read one by one, since each may be encoded on its own
    for start, end, layers in chain(_wrapped(text), _stretches(text)):
        for layer in layers:
            yield layer, _whole(len(layer), *places.span(start, end))


def secrets(text: str | None) -> tuple[set, set]:
    """Secrets as the text stands, and those with all layers."""
    text = text or ""
    base = plain_secrets(text)
    found = set(base)
    seen = set()  # a layer can be reached in several orders
    work = [_layers(text, _whole(len(text), 0, len(text), True))]
    while work:
        layer, places = next(work[-1], (None, None))
        if layer is None:
            work.pop()
        elif layer and (key := (hash(layer), len(layer), places.span(0, len(layer)))) not in seen:
            seen.add(key)
            for start, kind, end in plain_secrets(layer):
                a, b = places.span(start, end)
                found.add((a, kind, b))
            work.append(_layers(layer, places))
    return base, found


def _told(found: set[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            base, found = secrets(text)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
            rows.append((*counts, _told(base), _told(found)))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.record_batch(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"],
        )


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    Returns ``doc_id``; the numbers of assignments, access keys and long
    hexadecimal strings in the text as it stands; ``base_spans`` for these and
    ``spans`` with those found in encoded layers, as ``kind:start:end`` in code
    points, end exclusive, joined by commas. One row for each input row; null
    and empty texts have no secrets. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string",
    )
