"""Plan checks: broadcasts only behind a size check, and a feature plan with no
Python UDF, no cartesian product and no single-partition exchange."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlab.operators.sizing import broadcast_if_small
from bidlab.plans.features import build_features
from bidlab.sources.readers import load_bids, read_holiday_rows, table_path


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_small_side_is_computed_once_and_not_cached(spark):
    side = spark.range(10).select("id", F.uuid().alias("drawn"), F.current_date().alias("day"))
    small = broadcast_if_small(side, max_rows=10)
    assert small.collect() == small.collect() and small.schema == side.schema
    assert not side.storageLevel.useMemory and not small.storageLevel.useMemory
    assert broadcast_if_small(side, max_rows=9) is side


def test_broadcast_only_within_the_limit(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100).withColumnRenamed("id", "k")
        side = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
        hinted = big.join(broadcast_if_small(side, max_rows=3), "k")
        plain = big.join(broadcast_if_small(side, max_rows=2), "k")
        assert "BroadcastHashJoin" in _plan(hinted, capsys)
        assert "BroadcastHashJoin" not in _plan(plain, capsys)
        assert sorted(hinted.collect()) == sorted(plain.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_feature_plan_stays_in_the_jvm_and_partitioned(spark, sample_dir, capsys):
    bids = load_bids(spark, table_path(sample_dir, "bids"))
    holidays = read_holiday_rows(spark, table_path(sample_dir, "holidays"))
    plan = _plan(build_features(bids, holidays, share_hourly=False), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "SinglePartition"):
        assert bad not in plan, bad
    # the raw feed is read with its filters pushed to the scan and only the needed columns
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [In(Fuel" in scan or "PushedFilters: [IsNotNull(Fuel)" in scan
    assert "received_at" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_chain_shuffles_plant_rows_only_by_plant(spark, sample_dir, capsys):
    from bidlab.operators.bids import hourly_means
    from bidlab.plans.features import lagged_history

    hourly = hourly_means(load_bids(spark, table_path(sample_dir, "bids")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(lagged_history(hourly), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    exchanges = [
        line for line in plan.splitlines()
        if line.startswith("Arguments: hashpartitioning(") and "company#" in line
    ]
    by_plant = [e for e in exchanges if "REPARTITION_BY_COL" in e and "date#" not in e]
    assert by_plant, "no repartition by plant"
    for e in exchanges:
        # the salted raw-bid exchange, the hourly means' own exchange, or the repartition by plant
        assert "Hour#" in e or ("REPARTITION_BY_COL" in e and "date#" not in e), e


def test_feature_plan_equals_the_written_feature_table(spark, sample_dir):
    from bidlab.plans import catalog

    bids = load_bids(spark, table_path(sample_dir, "bids"))
    holidays = read_holiday_rows(spark, table_path(sample_dir, "holidays"))
    built = build_features(bids, holidays)
    written = catalog.feature_table_build(spark, sample_dir)
    assert built.columns == written.columns
    assert built.exceptAll(written).count() == 0
    assert written.exceptAll(built).count() == 0
