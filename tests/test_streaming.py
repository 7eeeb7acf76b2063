"""Streaming jobs equal their batch counterparts, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt

import pytest

from bidlab.operators.bids import hourly_means
from bidlab.operators.profiles import daily_profiles
from bidlab.sources.ingest import validate_bids
from bidlab.streaming.hourly import read_hourly_means, start_hourly_means
from bidlab.streaming.ingest import read_bid_stream, read_clean_bids, start_bid_ingest
from bidlab.streaming.upsert import read_profiles, start_profile_upsert

from builders import bid_rows


@pytest.fixture()
def deliveries(spark):
    """Bids made up for the test: newest first, one market day far ahead, copies in later files."""
    rows = []
    for i in range(120):
        day = dt.date(2018, 1, 1) + dt.timedelta(days=i // 3)
        rows.append({
            "bid_id": i, "Date": f"{day:%Y/%m/%d}", "Hour": i % 24 + 1, "PP": None if i % 17 == 0 else f"P{i % 5}",
            "Price": float(i % 7), "Fuel": ("Coal", "Natural Gas", "Wind")[i % 3],
            "received_at": dt.datetime.combine(day, dt.time(8)),
        })
    rows[119]["Date"] = "2030/01/01"
    rows[7]["Date"] = "x"
    rows.reverse()
    files = [rows[i : i + 30] for i in range(0, 120, 30)]
    files[2] += files[0][:5] + files[2][:2]
    files[3] += [r for r in files[0] if r["bid_id"] in (119, 100)] + [r for r in rows if r["bid_id"] == 7]
    return files


def sent(spark, files, landing):
    for rows in files:
        bid_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def same(got, want):
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_ingest_in_any_order_with_restart(spark, scratch, deliveries):
    for part in (deliveries[:2], deliveries[2:]):
        sent(spark, part, f"{scratch}/in")
        start_bid_ingest(
            spark, f"{scratch}/in", f"{scratch}/clean", f"{scratch}/aside", f"{scratch}/state", max_files_per_trigger=1
        ).awaitTermination()
    clean, aside = validate_bids(bid_rows(spark, [r for rows in deliveries for r in rows]))
    same(read_clean_bids(spark, f"{scratch}/clean").select(*clean.columns), clean)
    assert spark.read.parquet(f"{scratch}/aside").count() == aside.count()


@pytest.mark.parametrize("start, read, expected", [
    (start_hourly_means, read_hourly_means, hourly_means),
    (start_profile_upsert, read_profiles, lambda bids: daily_profiles(hourly_means(bids))),
])
def test_tables_equal_a_full_rebuild(spark, scratch, deliveries, start, read, expected):
    for part in (deliveries[:2], deliveries[2:]):
        sent(spark, part, f"{scratch}/in")
        stream = read_bid_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        start(stream, f"{scratch}/store", f"{scratch}/table", f"{scratch}/state", f"{scratch}/staging").awaitTermination()
    got = read(spark, f"{scratch}/table")
    same(got, expected(bid_rows(spark, [r for rows in deliveries for r in rows])).select(*got.columns))


def test_weeks_of_bids_take_few_files(spark, scratch):
    sent(spark, [[{"bid_id": day, "Date": f"2018/01/{day:02d}"} for day in range(1, 29)]], f"{scratch}/in")
    start_hourly_means(
        read_bid_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/table", f"{scratch}/state", f"{scratch}/staging"
    ).awaitTermination()
    assert len(spark.read.parquet(f"{scratch}/table").inputFiles()) == 4


def test_stored_bids_are_not_written_again(spark, scratch):
    stored = []
    for i in (1, 2):
        sent(spark, [[{"bid_id": i, "Price": 10.0 * i}]], f"{scratch}/in")
        start_hourly_means(
            read_bid_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/table", f"{scratch}/state"
        ).awaitTermination()
        stored.append(set(spark.read.parquet(f"{scratch}/store").inputFiles()))
    assert len(stored[0]) == 1 and stored[0] < stored[1]
    assert [r.Price for r in read_hourly_means(spark, f"{scratch}/table").collect()] == [15.0]


def test_ingest_of_many_arrival_days_takes_few_files(spark, scratch):
    days = [{"bid_id": d, "MC": -0.0, "received_at": dt.datetime(2018, 1, d, 8)} for d in range(1, 29)]
    sent(spark, [days], f"{scratch}/in")
    start_bid_ingest(spark, f"{scratch}/in", f"{scratch}/clean", f"{scratch}/aside", f"{scratch}/state").awaitTermination()
    clean = read_clean_bids(spark, f"{scratch}/clean")
    assert clean.count() == 28 and len(clean.inputFiles()) <= 8
    assert {str(r.MC) for r in clean.collect()} == {"-0.0"}
