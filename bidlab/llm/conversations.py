"""The trie of conversation prefixes: which openings conversations share.

A node is a distinct sequence of first turns; the conversations that start
with it are its members. Turns become fixed-size ids, and a conversation
becomes rows of eight positional columns. One ROLLUP over these columns groups
all prefixes at once. A longer conversation continues in further rows, each
keyed by the node that its last row ended at.

How it scales
    Texts travel once, to be sorted; after that only ids and numbers do.
    Numbering turns and summing along a conversation are spread over slices
    (``running``), groups are combined before they travel, and the ids of a
    node's conversations are gathered in pieces of bounded size, so neither a
    very long conversation nor a very common one meets in a single task. Only
    the digest over a node's ids reads them one after the other, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlab.llm.running import running
from bidlab.llm.stages import written

WIDTH = 8
SLOTS = [f"t{i}" for i in range(1, WIDTH + 1)]
SHARED_GROUP, SHARED_TURNS = 5, 9
PIECE_BITS = 12


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as an id and a size in bytes, with its place in its conversation.

    Returns ``conv_id``, ``place`` from 1, and ``turn`` with ``id`` (a digest of
    role and text) and ``size``. Turns are ordered by ``turn``, null first, then
    by role and text. Null roles and texts are empty; rows without a ``conv_id``
    are left out.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = ["conv_id", "turn", "role", "text"]
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("at"),
        F.struct(
            F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))).alias("id"),
            F.octet_length("text").cast("long").alias("size"),
        ).alias("turn"),
    )
    return running(numbered, "conv_id", "at", place=F.lit(1)).select("conv_id", (F.col("place") + 1).alias("place"), "turn")


def shared_openings(turns: DataFrame, group: int = SHARED_GROUP, most: int = SHARED_TURNS) -> DataFrame:
    """Conversations whose first turns are taken from the first one of their group.

    Ids are grouped by ``group`` in a row. The first ``h`` turns of conversation
    ``c`` become those of its group's first id, with ``h = crc32(c) mod most``;
    if that has fewer turns, or does not exist, later turns move up. Takes and
    returns ``conv_id``, ``place`` and ``turn``; a conversation left without
    turns keeps one row, with null ``place`` and ``turn``.
    """
    taken = lambda c: F.crc32(F.col(c).cast("string")) % most
    sizes = written(turns.groupBy("conv_id").agg(F.count("*").alias("own")), "conversation-sizes")
    first = sizes.where(F.pmod("conv_id", F.lit(group)) == 0).select(F.col("conv_id").alias("first"), F.col("own").alias("offered"))
    plan = (
        sizes.withColumn("first", F.col("conv_id") - F.pmod("conv_id", F.lit(group))).join(first, "first", "left")
        .select(
            "conv_id", "own", taken("conv_id").alias("taken"),
            F.least(taken("conv_id"), F.coalesce("offered", F.lit(0))).alias("given"),
        )
    )
    plan = written(plan, "openings")
    opening = (
        turns.where((F.pmod("conv_id", F.lit(group)) == 0) & (F.col("place") < most))
        .withColumn("conv_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(group - 1)), lambda i: F.col("conv_id") + i)))
        .where(F.col("place") <= taken("conv_id"))
        .join(plan, "conv_id", "left_semi")
    )
    moved = plan.where("given < taken").select("conv_id", (F.col("given") - F.col("taken")).alias("by"))
    rest = (
        turns.where(F.col("place") > taken("conv_id")).join(moved, "conv_id", "left")
        .select("conv_id", (F.col("place") + F.coalesce("by", F.lit(0))).alias("place"), "turn")
    )
    empty = plan.where("given = 0 and own <= taken").select("conv_id")
    return opening.select("conv_id", "place", "turn").unionByName(rest).unionByName(empty, allowMissingColumns=True)


def _node(start: Column, block: Column, turns: Column) -> Column:
    """Key of the node that ``turns`` lead to from the node ``start``, at which their block begins."""
    step = lambda name, salt: start[name].bitwiseXOR(F.xxhash64(F.lit(salt), block, turns)).alias(name)
    return F.when(F.size(turns) == 0, start).otherwise(
        F.struct((block * WIDTH + F.size(turns)).alias("depth"), step("a", 1), step("b", 2))
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows of eight turns: ``turns``, the ``start`` node, and ``last`` with the node where the conversation ends."""
    block = F.coalesce(F.floor((F.col("place") - 1) / WIDTH), F.lit(0))
    rows = turns.groupBy("conv_id", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "turn")))).alias("turns"),
        F.max(F.coalesce("place", F.lit(0))).alias("until"),
    ).withColumn("turns", F.col("turns.turn"))
    sizes = rows.groupBy("conv_id").agg(F.max("until").alias("length"))
    hashed = lambda salt: F.xxhash64(F.lit(salt), "block", "turns")
    rows = running(rows, "conv_id", "block", exclusive_or=True, a=hashed(1), b=hashed(2)).join(sizes, "conv_id")
    start = F.struct((F.col("block") * WIDTH).alias("depth"), "a", "b")
    rows = rows.withColumn("start", start).select(
        "conv_id", "block", "start", "turns",
        F.when(F.col("until") == F.col("length"), _node(F.col("start"), F.col("block"), F.col("turns"))).alias("last"),
    )
    return written(rows, "turn-blocks")


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the members of every node: ``node``, its ``parent`` and the ``size`` of its last text."""
    wide = blocks.select("*", *(F.try_element_at("turns", F.lit(i)).alias(t) for i, t in enumerate(SLOTS, 1)))
    groups = blocks.sparkSession.sql(
        f"""
        SELECT block, start, {WIDTH} - bit_count(grouping_id()) AS slot, array({', '.join(SLOTS)}) AS turns, {aggregates}
        FROM {{wide}} GROUP BY block, start, ROLLUP ({', '.join(SLOTS)})
        """,
        wide=wide,
    )
    # a group whose last column is empty holds the conversations that ended before it
    nodes = groups.where((F.col("slot") > 0) & F.try_element_at("turns", "slot").isNotNull() | (F.col("slot") == 0) & (F.col("block") == 0))
    upto = lambda n: F.slice("turns", F.lit(1), n)
    node = lambda n: _node(F.col("start"), F.col("block"), upto(n))
    return nodes.select(
        node(F.col("slot")).alias("node"), F.when(F.col("slot") > 0, node(F.col("slot") - 1)).alias("parent"),
        F.when(F.col("slot") > 0, F.try_element_at("turns", "slot")["size"]).otherwise(0).alias("size"),
        *groups.columns[4:],
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's pieces, which come one after the other."""
    node, digest, done = None, None, []
    for batch in batches:
        for own, text in zip(*(c.to_pylist() for c in batch.columns)):
            if own == node:
                digest.update(b"," + text.encode())
            else:
                if node:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(text.encode())
        if done:
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in ((0, batch.schema.types[0]), (1, pa.string()))], ["node", "ends"])
            done = []
    if node:
        yield pa.record_batch([pa.array([node], batch.schema.types[0]), pa.array([digest.hexdigest()])], ["node", "ends"])


def _ends(blocks: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node."""
    pieces = (
        blocks.where("last is not null").groupBy(F.col("last").alias("node"), F.shiftright("conv_id", PIECE_BITS).alias("piece"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    one_by_one = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return one_by_one.mapInArrow(_digests, "node struct<depth: long, a: long, b: long>, ends string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every distinct conversation prefix, from the empty one on.

    ``turns`` has ``conv_id``, ``place`` (from 1 without gaps; null for a
    conversation without turns) and ``turn``, as ``ordered_turns`` gives them.
    Returns for each node ``conv_id`` (its smallest member) and ``depth``, which
    together identify it; ``parent_conv_id`` (null for the root); ``n_convs``,
    ``n_children`` and ``n_leaves`` (childless nodes below it, itself included);
    ``saved_tokens``, the bytes saved below it by keeping each shared turn once;
    and ``ends_sha256``, a digest of the ids of the conversations that end there.
    An empty table has no nodes.
    """
    blocks = _blocks(turns)
    nodes = written(_rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").join(_ends(blocks), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        )
    )
    # What a node saves counts for its smallest member, and so for all nodes on that one's path,
    # also those further down; a node therefore takes off what its smallest member saves above it.
    nodes = written(running(nodes, "conv_id", "depth", above=F.col("saved")), "nodes")
    members = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    weighed = blocks.select("conv_id", "block", "start", "turns").join(members, "conv_id", "left")
    below = _rolled_up(weighed, "coalesce(sum(leaves), 0) AS n_leaves, coalesce(sum(saved), 0) AS saved_below")
    return nodes.join(below.select("node", "n_leaves", "saved_below"), "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("above")).alias("saved_tokens"), "ends_sha256",
    )
