"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bidlab.functions import parse_market_date
from bidlab.modeling.model import important_features, temporal_split
from bidlab.operators import (
    company_missing_rate,
    daily_clearing_stats,
    daily_profiles,
    day_types,
    densify_days,
    distinct_clearing,
    drop_zero_bids,
    fuel_calendar,
    fuel_month_ranges,
    hourly_means,
    lag_profiles,
    offered_plant_bids,
    rebuild_date,
    season_labels,
    trim_warmup,
)
from bidlab.plans.features import imputed_plant_days, lagged_history

from builders import bid_rows, holiday_rows

D = dt.date


def test_hourly_mean_skips_missing_and_zero_prices(spark):
    bids = bid_rows(spark, [
        {"Price": 10.0, "Energy": 100.0, "Clearing": 50.0, "MC": 30.0},
        {"Price": 20.0, "Energy": 200.0, "Clearing": 50.0, "MC": None},
        {"Price": 0.0, "Energy": 900.0, "Clearing": 50.0, "MC": 99.0},
        {"Price": None, "Energy": 900.0, "Clearing": 50.0, "MC": 99.0},
    ])
    row = hourly_means(bids).first()
    assert (row.Price, row.Energy, row.Clearing, row.MC) == (15.0, 150.0, 50.0, 30.0)


def test_repeated_delivery_counts_once(spark):
    bids = bid_rows(spark, [
        {"bid_id": 1, "Price": 10.0},
        {"bid_id": 1, "Price": 10.0},
        {"bid_id": 2, "Price": 40.0},
    ])
    assert hourly_means(bids).first().Price == 25.0


def test_offered_price_filter_keeps_negatives(spark):
    bids = bid_rows(spark, [{"Price": p} for p in (-5.0, 0.0, float("nan"), None, 7.0)])
    assert sorted(r.Price for r in drop_zero_bids(bids).collect()) == [-5.0, 7.0]


def test_date_parsing_accepts_unpadded_and_rejects_impossible(spark):
    df = spark.createDataFrame(
        [("2018/1/5",), ("2018/01/05",), ("x",), ("2018/02/29",), (None,), ("31/12/2018",), ("2018/1/5 ",)],
        "Date string",
    )
    got = [r[0] for r in df.select(parse_market_date("Date")).collect()]
    assert got == [D(2018, 1, 5), D(2018, 1, 5), None, None, None, None, None]


def test_fold_to_year_drops_leap_day(spark):
    df = spark.createDataFrame([("2016/02/29",), ("2016/3/1",), ("bad",)], "Date string")
    got = [r.folded_date for r in rebuild_date(df, 2018).collect()]
    assert got == [None, D(2018, 3, 1), None]


def _hourly(spark, rows):
    """Hourly rows (fuel, company, PP, date, Hour, Price, MC, Clearing)."""
    data = [
        (r.get("fuel", "Coal"), r.get("company", "Alpha"), r.get("PP", "P1"), r["date"], r["Hour"],
         r.get("Price"), 1.0, r.get("Clearing", 50.0), r.get("MC"))
        for r in rows
    ]
    return spark.createDataFrame(
        data,
        "fuel string, company string, PP string, date date, Hour int, "
        "Price double, Energy double, Clearing double, MC double",
    )


def test_profile_by_position_and_by_hour(spark):
    hourly = _hourly(spark, [
        {"date": D(2018, 1, 2), "Hour": 5, "Price": 40.0},
        {"date": D(2018, 1, 2), "Hour": 1, "Price": 15.0},
        {"date": D(2018, 1, 2), "Hour": 3, "Price": -5.0},
    ])
    by_pos = daily_profiles(hourly, slots=5).first().prices
    by_hour = daily_profiles(hourly, slots=5, align="hour").first().prices
    assert by_pos == [15.0, -5.0, 40.0, None, None]
    assert by_hour == [15.0, None, -5.0, None, 40.0]


def test_twenty_fifth_hour_counts_toward_cost_only(spark):
    hourly = _hourly(spark, [
        {"date": D(2018, 10, 28), "Hour": h, "Price": float(h), "MC": float(h)} for h in range(1, 26)
    ])
    row = daily_profiles(hourly).first()
    assert len(row.prices) == 24 and row.prices[23] == 24.0
    assert row.Mc == 13.0


def test_daily_cost_is_mean_of_hourly_means(spark):
    bids = bid_rows(spark, [
        {"Hour": 1, "MC": 10.0}, {"Hour": 1, "MC": 20.0}, {"Hour": 2, "MC": 45.0},
    ])
    assert daily_profiles(hourly_means(bids)).first().Mc == 30.0


def test_calendar_starts_at_month_start_or_first_seen(spark):
    hourly = _hourly(spark, [
        {"date": D(2018, 1, 3), "Hour": 1, "Price": 1.0},
        {"date": D(2018, 1, 5), "Hour": 1, "Price": 1.0},
    ])
    full = sorted(r.date.day for r in fuel_calendar(hourly).collect())
    seen = sorted(r.date.day for r in fuel_calendar(hourly, start="first_seen").collect())
    assert full == [1, 2, 3, 4, 5]
    assert seen == [3, 4, 5]


def test_dense_grid_covers_each_plant_on_every_calendar_day(spark):
    hourly = _hourly(spark, [
        {"PP": "P1", "date": D(2018, 1, 2), "Hour": 1, "Price": 1.0, "MC": 1.0},
        {"PP": "P2", "date": D(2018, 1, 4), "Hour": 1, "Price": 2.0, "MC": 1.0},
        {"PP": "P2", "date": D(2018, 2, 2), "Hour": 1, "Price": 3.0, "MC": 1.0},
    ])
    dense = densify_days(daily_profiles(hourly, slots=1), fuel_month_ranges(hourly), slots=1)
    got = sorted((r.PP, r.date, r.observed) for r in dense.collect())
    days = [D(2018, 1, d) for d in range(1, 5)] + [D(2018, 2, 1), D(2018, 2, 2)]
    seen = {("P1", D(2018, 1, 2)), ("P2", D(2018, 1, 4)), ("P2", D(2018, 2, 2))}
    assert got == sorted((pp, d, (pp, d) in seen) for pp in ("P1", "P2") for d in days)


def _gap_case(spark):
    """1-12 January; every price equals the day number; no bids on the 5th;
    no cost on the 11th."""
    rows = []
    for day in range(1, 13):
        if day == 5:
            continue
        mc = None if day == 11 else 30.0
        rows += [{"date": D(2018, 1, day), "Hour": h, "Price": float(day), "MC": mc} for h in range(1, 25)]
    return _hourly(spark, rows)


def test_lags_cross_gaps_and_unlabelled_days_feed_history(spark):
    lagged = lagged_history(_gap_case(spark))
    labelled = lagged.where(F.col("Mc").isNotNull()).collect()
    assert [r.date for r in labelled] == [D(2018, 1, 12)]
    lag = labelled[0].lag_prices
    assert len(lag) == 240
    assert lag[0] == 11.0                      # lag 1, slot 1: the unlabelled 11th
    assert all(v is None for v in lag[6 * 24:7 * 24])  # lag 7: the 5th, no bids
    assert lag[9 * 24] == 2.0                  # lag 10: the 2nd


def test_row_mean_imputation(spark):
    row = imputed_plant_days(lagged_history(_gap_case(spark))).first()
    assert row.pr_mean == pytest.approx(7.2)
    assert row.lag_prices[6 * 24:7 * 24] == [pytest.approx(7.2)] * 24
    assert row.prices == [12.0] * 24


def test_lags_never_cross_plants(spark):
    rows = []
    for pp, base in (("P1", 100.0), ("P2", 200.0)):
        rows += [{"PP": pp, "date": D(2018, 1, d), "Hour": 1, "Price": base + d, "MC": 1.0} for d in range(1, 4)]
    hourly = _hourly(spark, rows)
    dense = densify_days(daily_profiles(hourly, slots=1), fuel_month_ranges(hourly), slots=1)
    out = {(r.PP, r.date.day): r.lag_prices for r in lag_profiles(dense, lags=2, slots=1).collect()}
    assert out[("P1", 1)] == [None, None]
    assert out[("P2", 3)] == [202.0, 201.0]
    assert trim_warmup(lag_profiles(dense, lags=2, slots=1), 2).count() == 2


def test_missing_rate_inner_and_full(spark):
    counts = spark.createDataFrame(
        [("Coal", "A", 3, 1), ("Coal", "B", 4, 0), ("Coal", "C", 0, 4)],
        "fuel string, company string, not_na bigint, na bigint",
    )
    inner = {r.company: r.na_rate for r in company_missing_rate(counts).collect()}
    full = {r.company: r.na_rate for r in company_missing_rate(counts, how="full").collect()}
    assert inner == {"A": 0.25}
    assert full == {"A": 0.25, "B": 0.0, "C": 1.0}


def test_clearing_stats_count_each_distinct_price_once(spark):
    hourly = _hourly(spark, [
        {"Hour": 1, "date": D(2018, 1, 2), "Clearing": 50.0, "PP": "P1"},
        {"Hour": 1, "date": D(2018, 1, 2), "Clearing": 50.0, "PP": "P2"},
        {"Hour": 2, "date": D(2018, 1, 2), "Clearing": 60.0},
        {"Hour": 3, "date": D(2018, 1, 2), "Clearing": 60.0},
        {"Hour": 3, "date": D(2018, 1, 2), "Clearing": 70.0, "PP": "P2"},
    ])
    row = daily_clearing_stats(distinct_clearing(hourly)).first()
    assert (row.min_clr, row.mean_clr, row.max_clr) == (50.0, 60.0, 70.0)


def test_clearing_float_noise_rounds_to_one_value(spark):
    bids = bid_rows(spark, [
        {"bid_id": 1, "Hour": 1, "Clearing": 50.05, "PP": "P1"},
        {"bid_id": 2, "Hour": 1, "Clearing": 50.05, "PP": "P1", "Price": 11.0},
        {"bid_id": 3, "Hour": 1, "Clearing": 50.05, "PP": "P1", "Price": 12.0},
        {"bid_id": 4, "Hour": 1, "Clearing": 50.05, "PP": "P2"},
        {"bid_id": 5, "Hour": 2, "Clearing": 60.05, "PP": "P1"},
    ])
    dc = distinct_clearing(hourly_means(bids))
    assert dc.count() == 2
    assert daily_clearing_stats(dc).first().mean_clr == pytest.approx(55.05, abs=1e-12)


def test_missing_clearing_blanks_the_day_unless_skipped(spark):
    hourly = _hourly(spark, [
        {"Hour": 1, "date": D(2018, 1, 2), "Clearing": 50.0},
        {"Hour": 2, "date": D(2018, 1, 2), "Clearing": None},
    ])
    strict = daily_clearing_stats(distinct_clearing(hourly)).first()
    loose = daily_clearing_stats(distinct_clearing(hourly), skip_nulls=True).first()
    assert (strict.min_clr, strict.mean_clr, strict.max_clr) == (None, None, None)
    assert (loose.min_clr, loose.mean_clr, loose.max_clr) == (50.0, 50.0, 50.0)


def test_day_types_and_seasons(spark):
    dates = spark.createDataFrame(
        [(D(2018, 1, 1),), (D(2018, 1, 2),), (D(2018, 1, 6),), (D(2018, 1, 7),), (None,)], "date date"
    )
    hol = holiday_rows(spark, [D(2018, 1, 1), D(2018, 1, 6), D(2018, 1, 6), None])
    got = {r.date: r.daytype for r in day_types(dates, hol).collect()}
    assert got == {D(2018, 1, 1): "hlday", D(2018, 1, 2): "wrkday", D(2018, 1, 6): "hlday",
                   D(2018, 1, 7): "hlday", None: "hlday"}
    months = spark.createDataFrame([(D(2018, m, 1),) for m in (2, 3, 5, 6, 8, 9, 11, 12)], "date date")
    seasons = [r.season for r in season_labels(months).orderBy("date").collect()]
    assert seasons == ["wint", "spr", "spr", "sum", "sum", "aut", "aut", "wint"]


def test_split_edges(spark):
    df = spark.createDataFrame(
        [(D(2018, 7, 31),), (D(2018, 8, 1),), (D(2018, 10, 31),), (D(2018, 11, 1),)], "date date"
    )
    got = {r.date: r.split for r in temporal_split(df).collect()}
    assert got == {D(2018, 7, 31): "train", D(2018, 11, 1): "test"}


def _scores(spark, rows):
    return spark.createDataFrame(rows, "company string, Mc double, prediction double")


def test_importance_threshold_is_strict(spark):
    imp = spark.createDataFrame([("a", 0.021), ("b", 0.022), ("c", 0.957)], "feature string, importance double")
    assert [r.feature for r in important_features(imp).collect()] == ["c"]


def test_profiles_do_not_depend_on_partitioning(spark, sample_dir):
    from bidlab.sources import load_bids

    bids = load_bids(spark, f"{sample_dir}/bids.parquet")
    one = daily_profiles(hourly_means(bids.repartition(1))).collect()
    many = daily_profiles(hourly_means(bids.repartition(7, "bid_id"))).collect()

    def key(r):
        return (r.fuel, r.company, r.PP, r.date)

    a = {key(r): (r.Mc, r.prices) for r in one}
    b = {key(r): (r.Mc, r.prices) for r in many}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0]) if a[k][0] is not None else b[k][0] is None
        assert a[k][1] == [pytest.approx(v) if v is not None else None for v in b[k][1]]


def test_hourly_means_do_not_depend_on_the_salt(spark):
    # one hot plant-hour with 300 bid steps (some at price zero, some negative, some
    # without cost), every third delivered twice, plus a quiet plant
    rows = []
    for i in range(300):
        mc = None if i % 5 == 0 else 20.0 + i % 3
        row = {"bid_id": i, "Price": float(i % 17) - 3.0, "Energy": float(i), "MC": mc}
        rows += [row, row] if i % 3 == 0 else [row]
    rows.append({"bid_id": 1000, "PP": "P2", "Hour": 2, "Price": 7.0, "MC": 3.0})
    bids = bid_rows(spark, rows).repartition(5)
    plain = offered_plant_bids(bids).groupBy("fuel", "company", "PP", "date", "Hour").agg(
        *[F.avg(m).alias(m) for m in ("Price", "Energy", "Clearing", "MC")]
    )
    want = {(r.PP, r.Hour): r for r in plain.collect()}
    for salt in (1, 7, 32):
        got = {(r.PP, r.Hour): r for r in hourly_means(bids, salt=salt).collect()}
        assert set(got) == set(want)
        for k, w in want.items():
            for m in ("Price", "Energy", "Clearing", "MC"):
                assert got[k][m] == pytest.approx(w[m], rel=1e-12), (salt, k, m)


def test_dense_grid_keeps_calendar_days_only_and_one_row_each(spark):
    hourly = _hourly(spark, [
        {"date": D(2018, 1, 2), "Hour": 1, "Price": 1.0, "MC": 1.0},
        {"date": D(2018, 1, 2), "Hour": 2, "Price": 2.0, "MC": 1.0},
        {"date": D(2018, 1, 9), "Hour": 1, "Price": 3.0, "MC": 1.0},
    ])
    ranges = spark.createDataFrame(
        [("Coal", D(2018, 1, 1), D(2018, 1, 3))], "fuel string, first_day date, last_day date"
    )
    dense = densify_days(daily_profiles(hourly, slots=2), ranges, slots=2)
    got = sorted((r.date.day, r.observed, r.prices) for r in dense.collect())
    assert got == [(1, False, [None, None]), (2, True, [1.0, 2.0]), (3, False, [None, None])]


def test_lagged_history_does_not_depend_on_shuffle_partitions(spark, sample_dir):
    from bidlab.sources import load_bids

    hourly = hourly_means(load_bids(spark, f"{sample_dir}/bids.parquet"))
    rows = {}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows[n] = {
                (r.fuel, r.company, r.PP, r.date): (r.day_index, r.Mc, r.prices, r.lag_prices)
                for r in lagged_history(hourly).collect()
            }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows["3"].keys() == rows["11"].keys()
    for k, (idx, mc, prices, lags) in rows["3"].items():
        other = rows["11"][k]
        assert idx == other[0]
        assert (mc is None and other[1] is None) or mc == pytest.approx(other[1])
        for a, b in zip(prices + lags, other[2] + other[3]):
            assert (a is None and b is None) or a == pytest.approx(b)
