"""Running totals within groups of any size.

A window over a whole group holds it in one task. Here the sorted rows are cut
into slices, each slice is totalled on its own, and the totals of a group's
earlier slices are added, so one group may hold most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlab.llm.stages import written


def running(df: DataFrame, group: str, order: str, exclusive_or: bool = False, **values: Column) -> DataFrame:
    """``df`` with the total of each of ``values`` over the earlier rows of its group; 0 for the first row.

    Totals are sums, or with ``exclusive_or`` the values joined bit by bit.
    Rows of a group must differ in ``order``.
    """
    fold = F.bit_xor if exclusive_or else F.sum
    rows = df.withColumns({f"_{name}": value for name, value in values.items()})
    rows = written(rows.repartitionByRange(group, order).withColumn("_slice", F.spark_partition_id()), "slices")

    def before(window) -> dict[str, Column]:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.coalesce(fold(f"_{name}").over(earlier), F.lit(0)) for name in values}

    parts = rows.groupBy(group, "_slice").agg(*(fold(f"_{name}").alias(f"_{name}") for name in values))
    starts = parts.select(
        group, "_slice", *(v.alias(f"_{n}_start") for n, v in before(Window.partitionBy(group).orderBy("_slice")).items())
    )
    inside = rows.withColumns(before(Window.partitionBy(group, "_slice").orderBy(order))).join(starts, [group, "_slice"])
    joined = {
        name: F.col(name).bitwiseXOR(F.col(f"_{name}_start")) if exclusive_or else F.col(name) + F.col(f"_{name}_start")
        for name in values
    }
    return inside.withColumns(joined).select(*df.columns, *values)
