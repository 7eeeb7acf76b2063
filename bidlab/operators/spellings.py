"""One spelling per name.

The feed writes some companies and fuels in several ways: in another case, with
more white space, or with accents as separate marks. Only distinct labels are
compared, and only those that change are joined back.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bidlab import FUELS
from bidlab.operators.sizing import broadcast_if_small


def plain_spelling(text: str) -> str:
    """What all spellings of a name share: composed accents, lower case, single spaces."""
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(StringType())
def _plain_spellings(labels: pd.Series) -> pd.Series:
    return labels.map(plain_spelling, na_action="ignore")


def _replaced(df: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``df`` with ``column`` changed as ``changes`` (``label``, ``spelling``) says; others stay."""
    joined = df.join(broadcast_if_small(changes), F.col(column) == F.col("label"), "left")
    return joined.withColumn(column, F.coalesce("spelling", column)).select(*df.columns)


def common_spelling(df: DataFrame, column: str) -> DataFrame:
    """Write each name in ``column`` as most rows write it; on a tie, the first by code point.

    Accents still tell names apart. Null stays null.
    """
    labels = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    labels = labels.withColumn("plain", _plain_spellings("label"))
    chosen = labels.groupBy("plain").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("spelling"))
    return _replaced(df, column, labels.join(chosen, "plain").where("label != spelling").select("label", "spelling"))


def given_spelling(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Write every spelling of one of ``names`` in ``column`` as given there; other text stays."""
    plain = {plain_spelling(n): n for n in names}
    known = F.create_map(*(F.lit(x) for pair in plain.items() for x in pair))
    labels = df.where(F.col(column).isNotNull()).select(F.col(column).alias("label")).distinct()
    changes = labels.withColumn("spelling", F.try_element_at(known, _plain_spellings("label")))
    return _replaced(df, column, changes.where("spelling is not null and label != spelling"))


def unified_bids(bids: DataFrame) -> DataFrame:
    """Bids with one spelling per company, and coal and gas spelled as the pipeline expects them."""
    return given_spelling(common_spelling(bids, "Company"), "Fuel", FUELS)
