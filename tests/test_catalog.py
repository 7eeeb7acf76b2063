"""Jobs over a folder: fresh results, pruned scans, savable tables, a reusable model."""

from __future__ import annotations

import re
from pyspark.sql import functions as F

from bidlab.modeling.model import score
from bidlab.operators.monitoring import cost_label_coverage
from bidlab.plans import catalog

from builders import bid_rows, holiday_rows


def test_replaced_input_gives_new_results(spark, scratch):
    holiday_rows(spark, []).write.parquet(f"{scratch}/holidays.parquet")
    for plants in (["A", "B", "C"], ["D"]):
        rows = [{"PP": p} for p in plants]
        bid_rows(spark, rows).write.mode("overwrite").parquet(f"{scratch}/bids.parquet")
        assert {r.PP for r in catalog.plant_roster(spark, f"file://{scratch}").collect()} == set(plants)


def scans(df):
    return re.findall(r"PartitionFilters: \[(.*?)\], ", df._jdf.queryExecution().executedPlan().toString())


def test_bounds_read_two_columns_of_the_hourly_table(spark, sample_dir):
    plan = catalog.month_day_bounds(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {"fuel:string,date:date"}


def test_date_jobs_can_be_saved(spark, sample_dir, scratch):
    for job in (catalog.market_dates, catalog.folded_dates):
        job(spark, sample_dir).write.parquet(f"{scratch}/{job.__name__}")


def test_label_coverage_by_hand(spark):
    rows = [("2018-01-30", 1.0, [1.0] * 24), ("2018-01-31", None, [1.0] * 24), ("2018-02-01", 2.0, [None] * 24)]
    df = spark.createDataFrame([("Coal", "X", "P", *r) for r in rows], "fuel string, company string, PP string, day string, Mc double, prices array<double>")
    got = cost_label_coverage(df.withColumn("date", F.to_date("day"))).orderBy("month_start").collect()
    assert [tuple(r)[4:] for r in got] == [(2, 1, 2, 0.5, 1.0), (1, 1, 0, 1.0, 0.0)]
