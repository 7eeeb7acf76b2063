"""Near-duplicate documents: similarity sketches, banding and exact checks.

Two documents are linked when their sets of word shingles overlap by at least
``similarity`` (intersection over union); linked documents form groups, and
the one with the smallest id stays.

How it scales
    A sketch is filled by hashing the shingles into its bins, round after
    round, until no bin is empty, which takes one or two rounds for all but
    the shortest texts. Documents with equal sets collapse into one class by
    the digest of their sets. Classes that agree on some band of their
    sketches share a bucket. First every member is compared with the smallest
    member of its buckets; then, in buckets that still span several
    components, the members outside the largest component are compared with
    all others. Comparisons run on full shingle sets, in blocks of bounded
    size, so a bucket of any size is spread over many tasks and no pair of
    documents becomes a row unless it is a confirmed link.

A true pair at exactly 80 % shares none of the 24 bands of four coordinates
with a chance of 3 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.components import connected_components
from bidlab.llm.stages import written
from bidlab.llm.words import LOWER, as_bytes, mix, shingle_set

BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
BLOCK = 256
EMPTY = np.iinfo(np.uint64).max


def similarity_sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value per bin; two sets agree on a bin with a chance near their similarity.

    In round ``i`` each shingle draws a bin and a value above those of earlier
    rounds, and a bin keeps its least value. After ``bins`` rounds, each further
    round sends all shingles to one given bin, so every bin of a non-empty set
    is filled in the end.
    """
    sketch = np.full(bins, EMPTY)
    for i in range(2 * bins):
        drawn = mix(shingles + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        value = (drawn & np.uint64(2**48 - 1)) | np.uint64(i << 48)
        if i < bins:
            np.minimum.at(sketch, (drawn >> np.uint64(48)).astype(np.int64) * bins >> 16, value)
        else:
            sketch[i - bins] = min(sketch[i - bins], value.min())
        if not (sketch == EMPTY).any():
            break
    return sketch


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sketches(words: int):
    """Sketches of (id, text, mark); ``node`` is a digest of the set, so equal sets are one node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in as_bytes(batch.column(1)):
                shingles = shingle_set((text or b"").translate(LOWER), words)
                sizes.append(len(shingles))
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                nodes.append(int.from_bytes(digest, "little", signed=True) if len(shingles) else None)
                bands.append(_band_keys(similarity_sketch(shingles)) if len(shingles) else None)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "mark", "n_shingles", "node", "bands"],
            )

    return run


def _confirmed(words: int, percent: int):
    """Links between the probes and the members of one block, as stars around the smallest node."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        root = {n: n for n in block["node"]}

        def find(n):
            while root[n] != n:
                root[n] = n = root[root[n]]
            return n

        sets = [shingle_set(t.encode().translate(LOWER), words) for t in block["text"]]
        members, probes = np.flatnonzero(~block["probe"]), np.flatnonzero(block["probe"])
        if len(members) and len(probes):
            nodes = block["node"].to_numpy()
            sizes = np.array([len(sets[i]) for i in members])
            known, columns = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            for i in probes:
                at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
                present = np.zeros(len(known), np.int64)
                present[at[known[at] == sets[i]]] = 1
                common = np.add.reduceat(present[columns], starts)
                alike = 100 * common >= percent * (sizes + len(sets[i]) - common)
                for n in nodes[members[alike]]:
                    a, b = find(nodes[i]), find(n)
                    root[max(a, b)] = min(a, b)
        found = [(n, find(n)) for n in root if find(n) != n]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


def _compare(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between probes and members of each group.

    ``pairs`` has ``group``, ``node``, ``member`` and ``probe`` (may be both).
    Members and probes are dealt into blocks, and each task gets one block of
    either, so no task grows with the size of a group.
    """
    size = pairs.groupBy("group").agg(
        F.ceil(F.sum(F.col("member").cast("int")) / BLOCK).alias("member_blocks"),
        F.ceil(F.sum(F.col("probe").cast("int")) / BLOCK).alias("probe_blocks"),
    )
    dealt = pairs.join(written(size, "group-sizes"), "group")
    own = F.xxhash64("node", F.lit(7))
    members = dealt.where("member").select(
        "group", "node", F.lit(False).alias("probe"), F.pmod(own, "member_blocks").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("probe_blocks") - 1)).alias("j"),
    )
    probes = dealt.where("probe").select(
        "group", "node", F.lit(True).alias("probe"),
        F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("i"),
        F.pmod(own, "probe_blocks").alias("j"),
    )
    return (
        members.unionByName(probes).join(texts, "node")
        .groupBy("group", "i", "j").applyInPandas(_confirmed(words, percent), "a long, b long")
    )


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with the ``component`` of its text.

    Returns ``doc_id``, ``mark`` (a hash of the text, to tell rows of one id
    apart), ``n_shingles``, ``component`` and ``component_id``, its smallest
    ``doc_id``; both are null for rows without an id or shingles.
    """
    docs = docs.withColumn("mark", F.xxhash64("text"))
    sketches = written(
        docs.mapInArrow(_sketches(words), "doc_id long, mark long, n_shingles long, node long, bands array<long>"),
        "sketches",
    )
    filled = sketches.where("node is not null and doc_id is not null")
    classes = written(filled.groupBy("node").agg(F.min(F.struct("doc_id", "mark")).alias("first")).select("node", "first.*"), "classes")

    first = filled.join(classes, ["node", "doc_id", "mark"])
    banded = first.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    buckets = written(banded.join(shared.select("band", "pivot"), "band").distinct(), "buckets")
    wanted = classes.join(buckets.select("node").distinct(), "node")
    # repeated rows have one text, which is taken once
    texts = written(
        docs.where("text is not null").join(wanted, ["doc_id", "mark"]).select("node", "text").dropDuplicates(["node"]), "texts"
    )

    starts = buckets.select("pivot", "node").distinct()
    links = written(
        _compare(
            starts.select(
                F.col("pivot").alias("group"), "node",
                (F.col("node") != F.col("pivot")).alias("member"), (F.col("node") == F.col("pivot")).alias("probe"),
            ),
            texts, words, percent,
        ),
        "links",
    )
    rest = _unsettled(buckets, written(connected_components(links), "components"))
    links = links.union(_compare(rest, texts, words, percent))
    roots = connected_components(links)
    placed = written(
        classes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component")), "components"
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    nodes = placed.select("node", "component").join(smallest, "component")
    # rows without an id stay apart, even if their text is known
    own = F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")
    return sketches.select("doc_id", "mark", "n_shingles", own).join(nodes, "node", "left").drop("node")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether
    that is the document itself), one row for each input row. A-Z count as
    a-z; words end at ASCII white space; a text of fewer than ``words`` words
    is one shingle. Null, empty and blank texts have no shingles and no links.
    Rows that repeat an id are judged one by one, each by its own text. A row
    without an id has no component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    component = F.coalesce("component_id", "doc_id")
    return _grouped(docs, words, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _unsettled(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets whose untested pairs could still join two components.

    Pairs with the smallest member are already tested, so only buckets of three
    or more matter. Equal buckets of several bands are taken once.
    """
    labelled = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = labelled.groupBy("band", "component").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("mark")
    )
    open_buckets = (
        parts.groupBy("band").agg(
            F.sum("size").alias("size"), F.count("*").alias("parts"), F.sum("mark").alias("mark"),
            F.max(F.struct("size", "component"))["component"].alias("main"),
        )
        .where("parts > 1 and size > 2")
        .groupBy("size", "mark", "main").agg(F.min("band").alias("band"))
    )
    outside = F.col("component") != F.col("main")
    return labelled.join(written(open_buckets, "open-buckets").select("band", "main"), "band").select(
        F.col("band").alias("group"), "node", F.lit(True).alias("member"), outside.alias("probe")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``docs`` in their order.

    The row with the smallest ``doc_id`` stays. Rows are judged by their own
    text, also where several share an id; of rows that repeat id and text, one
    stays. Rows without an id, or whose text has no words, all stay.
    """
    mark = F.xxhash64(F.col("text").cast("string"))
    grouped = _grouped(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), words, percent)
    rows = written(grouped.where("component is not null").groupBy("component", "doc_id", "mark").agg(F.count("*").alias("n")), "members")
    kept = rows.groupBy("component").agg(F.min(F.struct("doc_id", "mark", "n")).alias("kept")).select("component", "kept.*")
    dropped = rows.join(kept, ["component", "doc_id", "mark"], "left_anti").select(F.col("doc_id").alias("id"), F.col("mark").alias("text_mark"))
    same = (F.col("doc_id") == F.col("id")) & (mark == F.col("text_mark"))
    left = docs.join(dropped, same, "left_anti")
    repeated = written(kept.where("n > 1").select(F.col("doc_id").alias("id"), F.col("mark").alias("text_mark")), "repeated")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, same, "left_anti").unionByName(once)
