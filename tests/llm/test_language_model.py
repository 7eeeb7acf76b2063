"""Counts and base scores by hand; the model by held-out likelihood and total probability."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from bidlab.llm import vocabulary, word_order
from bidlab.llm.language_model import LanguageModel, _hashes, _masses, _sums, _tally, _words, learn, score_documents
from bidlab.llm.spelling import SpellingModel, count_bits


def test_base_score_and_held_out_likelihood(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 30_000)
    rng = random.Random(4)
    parts = {"x": ["ab", "cd", "ef", "gh"], "y": ["ü", "öl", "mn", "op"]}
    words = {k: ["".join(rng.choices(p, k=rng.randint(1, 5))) for _ in range(300)] for k, p in parts.items()}
    rows = [(1000, None, None), (1001, "", "x"), (1002, " \t", "zz"), (1003, "A a\xa0a\nÄ", None), (None, "ab cd", "x"), (3, "AB", "x")]
    for i in range(400):
        lang = rng.choice("xy")
        rows.append((i, " ".join(rng.choices(words[lang][: rng.randint(20, 300)], k=rng.randint(1, 150))), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    split = lambda t: [*re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t, _ in rows if not out(i) for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), out(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in split(t)), 6)) for i, t, _ in rows
    )
    got = score_documents(docs).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6)) for r in got) == want
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 < r.bits_per_byte for r in got)
    assert score_documents(docs.limit(0)).count() == 0
    assert score_documents(docs.select("doc_id", "text").where("doc_id = 1000")).count() == 1


def _model(docs, lang, vocabulary_list):
    """A model of ``docs`` (lists of words), built without Spark."""
    counts = np.zeros((2, len(vocabulary_list)), np.int64)
    for words, group in zip(docs, lang):
        for word in words:
            counts[group, vocabulary_list.index(word)] += 1
    hashes = _hashes(vocabulary_list)
    seen = [w for w, c in zip(vocabulary_list, counts.sum(0)) if c]
    table = np.zeros((word_order.ORDERS, 2 * word_order.SLOTS), np.uint32)
    hashed = [_hashes(words) for words in docs]
    for one in hashed:
        word_order.count_followers(table, one, np.array([0]))
    spelled = SpellingModel(count_bits(seen), seen)
    model = LanguageModel(_sums(counts), _masses(hashes, counts), spelled, word_order.in_bytes(table), hashed)
    return model, counts, hashes


def test_next_word_probabilities_sum_to_one_at_most():
    rng = random.Random(0)
    words = [bytes(w) for n in (1, 2) for w in itertools.product(b"abc", repeat=n)]
    docs = [rng.choices(words[1:], k=40) for _ in range(60)]
    model, counts, hashes = _model(docs, [i % 2 for i in range(60)], words)
    within = model.within_code(words, hashes, counts)
    known = counts.sum(0) > 0
    assert known.tolist() == [False] + [True] * (len(words) - 1)
    for before in ([], [3], [4, 0, 7]):
        total = 0
        for i in range(len(words)):
            line = np.array([*before, i])
            total += 10 ** model.log10(hashes[line], known[line], [w[line] for w in within], np.array([0]))[-1]
        assert 0.4 < total <= 1.001


def test_word_order_changes_the_score(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    after = {w: rng.sample(words, 3) for w in words}

    def text():
        line = [rng.choice(words)]
        while len(line) < 80:
            line.append(rng.choice(after[line[-1]]))
        return line

    rows = [(i, " ".join(text()), "x") for i in range(300)]
    test = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2]
    lines = {i: text() for i in test[::2]}
    rows += [(i, " ".join(line), None) for i, line in lines.items()]
    shuffled = {j: rng.sample(lines[i], 80) for i, j in zip(test[::2], test[1::2])}
    rows += [(j, " ".join(line), None) for j, line in shuffled.items()]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    for i, j in zip(lines, shuffled):
        assert abs(got[i].base_score - got[j].base_score) < 1e-6
        assert got[i].score > 0.7 * got[j].score and got[i].score > 0.7 * got[i].base_score


def test_context_mixing_beats_even_weights():
    rng = random.Random(1)
    parts = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(25)]
    words = sorted({"".join(rng.choices(parts, k=rng.randint(1, 4))).encode() for _ in range(9000)})
    rng.shuffle(words)
    counts = count_bits(words[1000:])
    learned, even = SpellingModel(counts, words[1000:4000]), SpellingModel(counts, [])
    assert learned.log10(words[:1000], False).mean() > even.log10(words[:1000], False).mean()


def test_weights_are_learned_from_all_training_documents(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["ab", "cd", "efg", f"w{i}"], k=2_500 if i < 3 else 20)) for i in range(400)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, language string")
    model = learn(vocabulary.number_words(docs.repartition(3), _words, _tally(["x"]), hashed=True))
    training = [w for i, t in texts.items() if zlib.crc32(b"%d" % i) % 7 != 2 for w in _words(t)]
    assert model.order.mixer.seen.sum() == word_order.CODE_BITS * len(training)
    assert model.spelling.mixer.seen.sum() == 8 * sum(len(w) + 1 for w in set(training))
