"""Market-hour reports, spelling unification and folded years, on small hand-made bids."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from bidlab.operators.bids import dated_bids
from bidlab.operators.calendars import in_model_year
from bidlab.operators.market_hours import competitive_benchmark, hourly_clearing, pivotal_companies, price_setting_plants
from bidlab.operators.spellings import plain_spelling, unified_bids
from bidlab.plans.features import FEATURE_COLUMNS, write_features
from bidlab.sources.ingest import validate_bids

from builders import bid_rows, holiday_rows


def made_up_bids(seed=3, n=600):
    rng = random.Random(seed)
    nan = float("nan")
    for i in range(n):
        yield {
            "bid_id": i, "Hour": rng.randint(1, 12), "Company": rng.choice(["Alpha", "alpha ", "Beta", None]),
            "PP": rng.choice(["P1", "P2", "P3", None]), "Fuel": rng.choice(["Coal", "Hydro"]),
            "Price": rng.choice([0.0, nan, None, -3.0, 10.0, 20.0, 20.5, 30.0]), "Energy": rng.choice([None, 0.0, 0.5, 1.25, 7.0]),
            "MC": rng.choice([None, nan, 4.2, 4.7, 11.0, 26.0]), "Clearing": rng.choice([20.0, 20.0, 20.01, nan, None]),
        }


def known(x):
    return x is not None and x == x


def hours_of(rows):
    hours = defaultdict(list)
    for r in rows:
        hours[r["Hour"]].append(r)
    for hour, bids in hours.items():
        counts = Counter(r["Clearing"] for r in bids if known(r["Clearing"]))
        if counts:
            yield hour, min(counts, key=lambda c: (-counts[c], c)), bids


def test_clearing_is_the_most_reported_price(spark):
    rows = [{"bid_id": i, "Clearing": c} for i, c in enumerate((7.0, 7.0, 5.0, 5.0, 4.0, float("nan")))]
    rows += [{"bid_id": 9, "Hour": 2, "Clearing": None}]
    got = hourly_clearing(dated_bids(bid_rows(spark, rows + rows[:1]))).collect()
    assert [(r.Hour, r.clearing) for r in got] == [(1, 5.0)]


def test_price_setting_plants_equal_a_search(spark):
    rows = list(made_up_bids())
    got = price_setting_plants(dated_bids(bid_rows(spark, rows + rows[:100]).repartition(4))).collect()
    expected = []
    for hour, clearing, bids in hours_of(rows):
        offers = [r for r in bids if r["Company"] and r["PP"] and known(r["Price"]) and 0 != r["Price"] <= clearing]
        top = max((r["Price"] for r in offers), default=None)
        setters = {(r["Fuel"], r["Company"], r["PP"]) for r in offers if r["Price"] == top}
        expected += [(dt.date(2018, 1, 2), hour, *plant, top, clearing) for plant in setters]
    assert len(expected) > 12 and sorted(map(tuple, got)) == sorted(expected)


def test_competitive_price_equals_a_search(spark):
    rows = [r | {"PP": r["PP"] or "P4"} for r in made_up_bids(seed=4)]
    got = {r.Hour: r for r in competitive_benchmark(validate_bids(bid_rows(spark, rows))[0]).collect()}
    expected = {}
    for hour, clearing, bids in hours_of(rows):
        offers = [r for r in bids if known(r["Price"]) and r["Price"] and (r["Energy"] or 0) > 0]
        accepted = round(sum(r["Energy"] for r in offers if r["Price"] <= clearing), 3)
        cost = lambda r: r["MC"] if known(r["MC"]) else r["Price"]
        enough = lambda c: round(sum(r["Energy"] for r in offers if cost(r) <= c), 3) >= accepted
        if accepted > 0:
            expected[hour] = (clearing, accepted, min(c for c in map(cost, offers) if enough(c)))
    assert {h: (r.clearing, r.accepted_energy, r.competitive_price) for h, r in got.items()} == expected
    assert all(abs(r.markup - (r.clearing - r.competitive_price)) < 1e-12 for r in got.values())


def test_pivotal_companies_by_hand(spark):
    """60 MWh are accepted; the others of Alpha offer exactly that, the others of Beta less."""
    rows = [
        {"Company": "Alpha", "Energy": 20.0, "Price": 10.0}, {"Company": "Beta", "Energy": 40.0, "Price": 20.0},
        {"Company": "Beta", "Energy": 15.0, "Price": 90.0}, {"Company": None, "Energy": 5.0, "Price": 99.0},
        {"Company": "Gamma", "Energy": None, "Price": 10.0}, {"Company": "Beta", "Energy": 9.0, "Price": 0.0},
    ]
    got = pivotal_companies(validate_bids(bid_rows(spark, rows))[0]).collect()
    assert sorted((r.company, r.offered_energy, r.accepted_energy, round(r.residual_supply, 6), r.pivotal) for r in got) == [
        ("Alpha", 20.0, 60.0, 1.0, False), ("Beta", 55.0, 60.0, round(25 / 60, 6), True),
    ]


def test_one_spelling_per_name(spark):
    """Made-up companies, some with accents as separate marks."""
    names = ["R\u00edo Sol", "R\u00edo Sol", "Ri\u0301o Sol", "R\u00cdO  SOL ", "Rio Sol", "b a", "B  A", " ", None]
    fuels = ["COAL ", "Coal", "natural\tgas", "Hydro", "coal-fired", "hydro", "Coal", "Coal", "Wind"]
    bids = bid_rows(spark, [{"Company": n, "Fuel": f} for n, f in zip(names, fuels)])
    once = unified_bids(bids)
    got = {r.bid_id: (r.Company, r.Fuel) for r in once.collect()}
    assert [got[i][0] for i in range(1, 10)] == ["R\u00edo Sol"] * 4 + ["Rio Sol", "B  A", "B  A", " ", None]
    assert [got[i][1] for i in range(1, 10)] == ["Coal", "Coal", "Natural Gas", *fuels[3:]]
    assert once.columns == bids.columns and unified_bids(once).exceptAll(once).count() == 0
    companies = {c for c, _ in got.values() if c}
    assert len({plain_spelling(c) for c in companies}) == len(companies) and companies <= set(names)


def test_years_fold_into_one(spark, scratch):
    """One plant bids from 2018 only, and again with every second day moved to 2019 and a leap day added."""
    days = [dt.date(2018, 1, 1) + dt.timedelta(i) for i in range(45)]
    one = [{"Date": f"{d:%Y/%m/%d}", "Hour": h, "Price": float(d.day + h), "Fuel": "Natural Gas"} for d in days for h in (1, 2)]
    two = [r | {"Date": r["Date"].replace("2018", "2019")} if i % 2 else r for i, r in enumerate(one)] + [one[0] | {"Date": "2020/02/29"}]
    holidays = holiday_rows(spark, [dt.date(2018, 1, 25)])
    build = lambda rows, name: write_features(
        in_model_year(bid_rows(spark, rows)), holidays, f"{scratch}/{name}", start={"Natural Gas": "first_seen"}
    ).features.select(*FEATURE_COLUMNS)
    folded, plain = build(two, "two"), build(one, "one")
    assert folded.count() == 35 and folded.exceptAll(plain).count() == plain.exceptAll(folded).count() == 0
    assert build(one[6:], "late").agg({"date": "min"}).first()[0] == dt.date(2018, 1, 14)
