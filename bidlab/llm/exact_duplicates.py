"""Exact duplicates up to white space, safe for texts with very many copies.

The rows of one text are combined in three steps: copies that lie in the same
input partition are combined before anything is shuffled; the partial groups
meet by digest, those of a very common text in several salted parts; and the
parts of such a text are combined at the end. Every step groups by the whole
normalised text next to its digest, so equal digests alone never merge rows.

Only texts that hold more than one ten-thousandth of all rows are salted.
There can be fewer than ten thousand of them, whatever the input, which bounds
the table of salts that each task receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlab.llm.stages import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_PART = 1000
MOST_SALTED = 10_000


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``id`` and ``text``) with the text's digest and, for a very common text, a salt."""
    most = max(LEAST_PART, rows.count() // MOST_SALTED)
    rows = rows.withColumn("digest", F.sha2("text", 256))
    common = (
        rows.groupBy("digest").count().where(F.col("count") > most)
        .select("digest", F.ceil(F.col("count") / most).alias("parts"))
    )
    return rows.join(F.broadcast(common), "digest", "left").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))


def _rank(id_col: str = "id") -> Column:
    """Order of preference within a group: rows without an id come last."""
    return F.struct(F.isnull(id_col).alias("missing"), F.col(id_col).alias("id"))


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, which of its exact copies stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex digest of the
    normalised text), one row for each input row. Null texts equal empty ones.
    Of rows that also repeat the id, exactly one is kept. Rows without an id
    come last in their group: one is kept only if no row of the group has an
    id, and ``keep_id`` is then null. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("text"))
    parts = (
        _dealt(rows).groupBy("digest", "part", "text")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("size"), F.collect_list(_rank()).alias("ids"))
        # only the parts of a very common text are compared again
        .withColumn("text", F.when(F.col("part").isNotNull(), F.col("text")))
    )
    parts = written(parts, "exact-groups")
    same = Window.partitionBy("digest", "text")
    salted = parts.where("part is not null")
    # the parts' ids stay where they are; only what the parts have in common is brought together
    whole = salted.select(
        "digest", "part", "text", F.min("first_id").over(same).alias("keep_id"), F.sum("size").over(same).alias("whole_size")
    )
    groups = parts.where("part is null").select("digest", "ids", "first_id", F.col("first_id").alias("keep_id"), "size")
    groups = groups.union(
        salted.join(whole, ["digest", "part", "text"]).select("digest", "ids", "first_id", "keep_id", "whole_size")
    )
    return groups.select("*", F.posexplode(F.array_sort("ids")).alias("place", "own")).select(
        F.col("own.id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"),
        ((F.col("place") == 0) & F.col("first_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text stays, whole and with all columns of ``docs``.

    The same rows stay as in ``exact_duplicate_groups``; the documents travel
    with their texts, so none has to be looked up again.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("text"), F.struct("*").alias("row")
    )
    parts = written(
        _dealt(rows).groupBy("digest", "part", "text").agg(F.min_by("row", _rank()).alias("row"))
        .select("digest", "part", "row"),
        "exact-winners",
    )
    salted = parts.where("part is not null").groupBy("digest", normalised(F.col("row")[text_col]).alias("text"))
    winners = salted.agg(F.min_by("row", _rank(f"row.{id_col}")).alias("row"))
    return parts.where("part is null").select("row.*").union(winners.select("row.*"))
