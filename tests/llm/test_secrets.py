"""Secrets behind many, large and unusual layers; all of them are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import random
import re
import time
import zlib
from urllib.parse import quote

import pytest

from bidlab.llm.secrets import KINDS, plain_secrets, secret_spans, secrets

SECRET = "password=abcdefgh12345678"


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def hidden(text: str) -> list[str]:
    base, found = secrets(text)
    return [text[a:b] for a, _, b in sorted(found - base)]


@pytest.mark.parametrize("sign, escape", [("=", "%" + "25" * 5000 + "3D"), ("=", "\\" + "u005c" * 5000 + "u003d")])
def test_thousands_of_layers(sign, escape):
    text = "see " + SECRET.replace(sign, escape) + " end"
    started = time.monotonic()
    assert hidden(text) == [text[4:-4]] and time.monotonic() - started < 5


def test_layers_of_mixed_kinds():
    text = SECRET
    for i in range(400):
        text = text.replace("\\", "%5C") if i % 2 else text.replace("%", "\\u0025").replace("=", "\\u003d")
    assert hidden(f"é {text} .") == [text]


def test_secret_behind_much_unpacked_text():
    far = gzip.compress(b"word " * 14_000_000 + SECRET.encode() + b" " + b"word " * 1000)
    unbroken = zlib.compress(b"A" * 70_000_000 + b" " + SECRET.encode())
    for packed in (far, unbroken):
        text = f"data: {b64(packed)} end"
        assert hidden(text) == [b64(packed)]


def test_secrets_across_pieces():
    for shift in range(-40, 40, 7):
        packed = b64(zlib.compress(b"x" * ((1 << 22) - 2000) + b" " + b"y" * (1980 + shift) + b" token: " + b"abcdefgh " * 300))
        assert packed in hidden(f"{packed}")


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(b"first member ") + gzip.compress(SECRET.encode()), f"\x01 {SECRET}".encode(), SECRET.encode("utf-16"),
        SECRET.encode("utf-16-le"), f"contrase\xf1a {SECRET}".encode("latin-1"), gzip.compress(SECRET.encode() * 50)[:-12],
    ],
    ids=["second member", "control character", "utf-16", "utf-16 without a mark", "latin-1", "cut short"],
)
def test_unusual_layers(data):
    assert hidden(f"see {b64(data)} end") == [b64(data)]


def test_base64_after_a_path():
    for path in ("https://example.org/a/", "https://example.org/files/of/today/", "x/"):
        packed = b64("some text " + SECRET + " and more \u00ff\u00fe text")
        assert any(found.endswith(packed) for found in hidden(path + packed))


def test_plain_spans_equal_a_search():
    rng = random.Random(6)
    parts = ["password", "Token", "api_key", "=", ": ", "'", '"', "AKIA", "ABCDEFGH1234", "deadbeef", "0123456789abcdef", " ", "é", "%41", "\n", "x"]
    patterns = [
        (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        (r"(AKIA[A-Z0-9]+)", 16), (r"([0-9a-f]+)", 32),
    ]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        want = {(m.start(), k, m.end()) for k, (p, least) in enumerate(patterns) for m in re.finditer(p, text) if len(m[1]) >= least}
        assert plain_secrets(text) == want and secrets(text)[0] == want <= secrets(text)[1]


def test_random_wrappings_are_found():
    rng = random.Random(7)
    wraps = [b64, lambda t: b64(gzip.compress(t.encode())), lambda t: quote(t, safe=""), lambda t: "".join(f"\\u{ord(c):04x}" for c in t)]
    for _ in range(200):
        text = f"a {SECRET} b"
        for _ in range(rng.randint(1, 4)):
            text = "see: " + rng.choice(wraps)(text)
        assert any(kind == KINDS.index("assign") for _, kind, _ in secrets(text)[1])


def test_odd_tables(spark):
    schema = "doc_id long, text string, spans string, n_hex int"
    rows = [(None, SECRET, "x", 1), (1, None, None, None), (1, SECRET, "x", 1), (1, SECRET, "x", 1)]
    got = sorted(str(r.doc_id) + r.spans for r in secret_spans(spark.createDataFrame(rows, schema)).collect())
    assert got == ["1", "1assign:0:25", "1assign:0:25", "Noneassign:0:25"]
    assert secret_spans(spark.createDataFrame([], schema)).count() == 0
