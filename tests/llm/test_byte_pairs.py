"""Encoding against the tokenizer library on whole texts; decoding as a round trip."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from bidlab.llm import vocabulary
from bidlab.llm.byte_pairs import PATTERN, Tokenizer, decode, encode, round_trip_digests


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.read(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def test_equals_whole_text_encoding(documents, tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 20_000)
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    rng = random.Random(2)
    signs = [chr(c) for c in [*range(1, 0x500), *range(0x2000, 0x2070), 0x3000, 0x4E2D, 0xFEFF, 0x1F600, 0x10FFFF]]
    texts = [None, "", " ", "it's  we'll\n\n 12ab", "<|endoftext|>", "a" * 30000, "word " * 20000]
    texts += ["".join(rng.choices(signs + [" ", "'s", "  ", "ab"] * 200, k=rng.randint(1, 200))) for _ in range(300)]
    texts += texts[:20]
    docs = documents(texts)
    want = {i: whole.encode_ordinary(t or "") for i, t in enumerate(texts)}
    ids = encode(docs, tokenizer)
    assert {r.doc_id: r.ids for r in ids.collect()} == want
    assert {r.doc_id: bytes(r.bytes) for r in decode(ids, tokenizer).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    for r in round_trip_digests(docs, tokenizer).collect():
        own = want[r.doc_id]
        assert r.n_tokens == len(own) and r.ids_sha256 == hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_odd_tables(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a", 1), (1, "a", None), (1, "a", None)], "doc_id long, text string, block int")
    assert sorted(str(r.doc_id) for r in encode(docs, tokenizer).collect()) == ["1", "1", "None"]
    assert encode(docs.limit(0), tokenizer).count() == 0
