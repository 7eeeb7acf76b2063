"""Model jobs over a feed whose every market day lacks some clearing price, so that no row has all predictors."""

from __future__ import annotations

import datetime as dt

import pytest

from bidlab.plans import catalog

from builders import bid_rows, holiday_rows


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Bids made up for the test: one plant bids every day, and its clearing prices are missing."""
    folder = str(tmp_path_factory.mktemp("feed"))
    days = [dt.date(2018, month, day) for month in (1, 2, 6, 9, 11, 12) for day in range(1, 15)]
    rows = [{"bid_id": i, "Date": f"{d:%Y/%m/%d}", "Clearing": None} for i, d in enumerate(days)]
    bid_rows(spark, rows).write.parquet(f"{folder}/bids.parquet")
    holiday_rows(spark, [dt.date(2018, 1, 1)]).write.parquet(f"{folder}/holidays.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "feature_assembly", "marginal_cost_model", "fuel_evaluation", "gbt_training", "feature_importance", "important_features", "saved_model_scoring", "test_scoring",
])
def test_jobs_return_no_rows(spark, feed, job):
    assert catalog.feature_table_build(spark, feed).count() > 0
    assert getattr(catalog, job)(spark, feed).collect() == []


def test_report_counts_no_scored_row(spark, feed):
    assert [tuple(r) for r in catalog.model_scoring_report(spark, feed).collect()] == [("all", 0, None, None, None)]
    assert catalog.model_result(spark, feed).n_set_aside > 0
