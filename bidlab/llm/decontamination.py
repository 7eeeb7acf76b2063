"""Benchmark passages in documents: found exactly, then cut out.

The words of all test items go into one generalised suffix automaton, which
every task gets once. A document's words stream through it, and the automaton
tells at each word how long a passage of any item ends there. Documents are
never shuffled. Test items of more than ``BLOCK_WORDS`` words in total are
taken in blocks, one pass over the documents each, which bounds the automaton.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.stages import written
from bidlab.llm.words import LOWER, as_bytes

BLOCK_WORDS = 1_000_000
#: Words are made of digits, letters and everything beyond ASCII; all else becomes a space.
WORDS = bytes(
    LOWER[i] if i >= 128 or chr(i).isalnum() else 32 for i in range(256)
)
SPANS = "array<struct<first:int,last:int>>"


class PassageAutomaton:
    """Suffix automaton over the words of several items.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it is shorter. ``find`` returns which words of a text lie in any passage.

    States and words are numbers in plain arrays. Nearly every state has one
    next word and belongs to one item; only the others need a table of their own.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.number: dict[bytes, int] = {}
        self.link, self.size, self.word, self.next = array("i"), array("i"), array("i"), array("i")
        self.more: dict[int, dict[int, int]] = {}
        self._state(0, -1)
        items = [(name, [self.number.setdefault(w, len(self.number)) for w in words]) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # the state of the last `window` words of each state, and the items they occur in
        order = sorted(range(len(self.size)), key=self.size.__getitem__)
        self.passage = array("i", bytes(4 * len(order)))
        for state in order[1:]:
            above = self.link[state]
            self.passage[state] = state if self.size[above] < window else self.passage[above]
        self.names = [name for name, _ in items]
        self.item = array("i", [-1]) * len(order)
        self.others: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(items):
            state = 0
            for n, word in enumerate(words, 1):
                state = self._step(state, word)
                passage = self.passage[state]
                if n >= window and self.item[passage] != i:
                    if self.item[passage] < 0:
                        self.item[passage] = i
                    else:
                        self.others.setdefault(passage, set()).add(i)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), i))
        if self.short:
            for state in order[1:]:
                if above := self.short.get(self.link[state]):
                    self.short[state] = self.short.get(state, []) + above
        self.least = min([window, *(len(words) for _, words in items)])
        self.begins = array("i", [self._step(0, word) for word in range(len(self.number))])

    def _state(self, size: int, link: int) -> int:
        self.size.append(size)
        self.link.append(link)
        self.word.append(-1)
        self.next.append(-1)
        return len(self.size) - 1

    def _step(self, state: int, word: int) -> int | None:
        """The state after ``word``, if any passage goes on with it."""
        if self.word[state] == word:
            return self.next[state]
        more = self.more.get(state)
        return more.get(word) if more else None

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.next[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state`` and ``word``, parted from longer passages if need be."""
        there = self._step(state, word)
        if self.size[there] == self.size[state] + 1:
            return there
        part = self._state(self.size[state] + 1, self.link[there])
        self.word[part], self.next[part] = self.word[there], self.next[there]
        if there in self.more:
            self.more[part] = dict(self.more[there])
        self.link[there] = part
        while state >= 0 and self._step(state, word) == there:
            self._lead(state, word, part)
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if self._step(last, word) is not None:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0)
        while last >= 0 and self._step(last, word) is None:
            self._lead(last, word, new)
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (first, last exclusive; apart from each other) and the items found."""
        link, size, window, least = self.link, self.size, self.window, self.least
        own, following, more, number, begins = self.word, self.next, self.more, self.number.get, self.begins
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = length = 0
        for at, text in enumerate(words):
            word = number(text)
            if word is None:
                state = length = 0
                continue
            while state:
                if own[state] == word:
                    state = following[state]
                    break
                if state in more and word in more[state]:
                    state = more[state][word]
                    break
                state = link[state]
                length = size[state]
            else:
                # every known word begins some passage
                state = begins[word]
            length += 1
            if length < least:
                continue
            hit = 0
            if length >= window:
                hit = window
                passage = self.passage[state]
                found.add(self.item[passage])
                found.update(self.others.get(passage, ()))
            for words_long, item in self.short.get(state, ()):
                if words_long <= length:
                    hit = max(hit, words_long)
                    found.add(item)
            if hit:
                first = at + 1 - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, {self.names[i] for i in found}


def _automata(benchmark: DataFrame, window: int) -> Iterator[PassageAutomaton]:
    """Automata that hold all items between them, each built from a bounded number of words."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text")
    ).where("text is not null")
    # an item has at most as many words as half its length, rounded up
    size = items.agg(F.sum(F.ceil(F.length("text") / 2))).first()[0] or 0
    blocks = int(size // BLOCK_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield PassageAutomaton([(r.item, r.text.encode().translate(WORDS).split()) for r in rows], window)


def _scan(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            known = zip(as_bytes(batch.column(1)), batch.column(3).to_pylist(), batch.column(4).to_pylist())
            for text, before, items in known:
                words = (text or b"").translate(WORDS).split()
                spans, found = automaton.value.find(words)
                counts.append(len(words))
                all_spans.append(_joined([(s["first"], s["last"]) for s in before] + spans) if before else spans)
                all_items.append(sorted(found.union(items)))
            yield pa.record_batch([
                batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                pa.array([[{"first": a, "last": b} for a, b in s] for s in all_spans], batch.schema.field(3).type),
                pa.array(all_items, batch.schema.field(4).type),
            ], batch.schema.names)

    return run


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents contain passages of test items.

    Returns ``doc_id, text, n_words, spans`` (of words: first, last exclusive)
    and ``items`` (sorted ids, as strings, of the items with passages found),
    one row for each input row. A passage is ``window`` consecutive words of an
    item, or all of a shorter item. Null and blank texts have no words and no
    passages. An item without an id is named by an empty string, and items that
    share an id count as one. Other columns are ignored.
    """
    found = docs.select(
        F.col("doc_id"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    for block, automaton in enumerate(_automata(benchmark, window)):
        if block:
            found = written(found, "passages")
        found = found.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
    return found


def _mark(automaton, text_at: int):
    """Adds the passages in each text to the spans in the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, known = batch.columns
            all_spans = []
            for text, before in zip(as_bytes(batch.column(text_at)), known.to_pylist()):
                spans, _ = automaton.value.find((text or b"").translate(WORDS).split())
                all_spans.append(_joined([(s["first"], s["last"]) for s in before] + spans) if before else spans)
            marked = pa.array([[{"first": a, "last": b} for a, b in s] for s in all_spans], known.type)
            yield pa.record_batch([*others, marked], schema=batch.schema)

    return run


def _cut(most: float, text_at: int):
    """Takes the spans in the last column out of each text, or drops the row if they cover too much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, known = batch.columns
            texts, keep = as_bytes(batch.column(text_at)), []
            for i, (text, spans) in enumerate(zip(texts, known.to_pylist())):
                if not spans:
                    keep.append(True)
                    continue
                places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORDS))]
                keep.append(sum(s["last"] - s["first"] for s in spans) <= most * len(places))
                if keep[-1]:
                    pieces, end = [], 0
                    for span in spans:
                        pieces.append(text[end : places[span["first"]][0]])
                        end = places[span["last"] - 1][1]
                    texts[i] = b"".join([*pieces, text[end:]])
            columns[text_at] = pa.array(texts, pa.binary()).cast(batch.schema.field(text_at).type)
            yield pa.record_batch(columns, batch.schema.names[:-1]).filter(pa.array(keep, pa.bool_()))

    return run


def without_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most_coverage: float = 0.5
) -> DataFrame:
    """``docs`` with passages of test items cut out of their texts.

    A document is dropped if the passages of all items together cover more than
    ``most_coverage`` of its words; a document without any stays as it is. ``n_chars``, where there is
    such a column, follows the text. Null texts stay null.
    """
    text_at = docs.columns.index("text")
    # longer than any other column's name, so it is none of them
    spans = "spans".ljust(max(map(len, docs.columns)) + 1, "_")
    marked = docs.withColumn(spans, F.array().cast(SPANS))
    for block, automaton in enumerate(_automata(benchmark, window)):
        if block:
            marked = written(marked, "marked")
        marked = marked.mapInArrow(_mark(docs.sparkSession.sparkContext.broadcast(automaton), text_at), marked.schema)
    docs = marked.mapInArrow(_cut(most_coverage, text_at), docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return docs
