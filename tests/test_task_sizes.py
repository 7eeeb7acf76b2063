"""Large feeds are dealt to more tasks, with the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from bidlab.operators import bids as bidops
from bidlab.plans import features
from bidlab.sources import ingest

from builders import bid_rows, holiday_rows


@pytest.fixture()
def feed(spark):
    """Bids made up for the test, half of them delivered twice."""
    rows = [
        {"bid_id": i, "Date": f"{dt.date(2018, 1, 1) + dt.timedelta(days=i % 40):%Y/%m/%d}", "PP": f"P{i % 3}", "Price": 1.0 + i % 7}
        for i in range(240)
    ]
    return bid_rows(spark, rows + rows[::2])


def found(df):
    return sorted(map(str, df.collect()))


def test_hourly_means_of_a_large_feed(feed, monkeypatch):
    usual = found(bidops.hourly_means(feed))
    monkeypatch.setattr(bidops, "is_large", lambda *_: True)
    assert found(bidops.hourly_means(feed)) == usual


def test_clean_bids_of_a_large_feed(feed, monkeypatch):
    usual = found(ingest.validate_bids(feed)[0])
    monkeypatch.setattr(ingest, "is_large", lambda *_: True)
    assert found(ingest.validate_bids(feed)[0]) == usual and len(usual) == 240


def test_features_of_many_plant_days(spark, feed, scratch, monkeypatch):
    holidays = holiday_rows(spark, [dt.date(2018, 1, 1)])
    usual = found(features.write_features(feed, holidays, f"{scratch}/usual").features)
    monkeypatch.setattr(features, "PLANT_DAYS_A_TASK", 5)
    table = features.write_features(feed, holidays, f"{scratch}/spread").features
    assert found(table) == usual
    assert len(table.inputFiles()) > 8
