"""Model checks: it learns, its importances are a distribution, unseen plants score."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from bidlab.modeling.model import feature_importance, fit_model, score, temporal_split
from bidlab.plans import catalog


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    return catalog.model_result(spark, sample_dir)


def test_importances_sum_to_one(spark, sample_dir, run):
    imp = catalog.feature_importance(spark, sample_dir).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in imp)
    names = {r.feature for r in imp}
    assert {"pr_1", "pr_24_10", "pr_mean", "mean_clr", "workday", "gas"} <= names


def test_scoring_is_repeatable(spark, sample_dir, run):
    a = {(r.PP, r.date): r.prediction for r in catalog.test_scoring(spark, sample_dir).collect()}
    b = {(r.PP, r.date): r.prediction for r in catalog.test_scoring(spark, sample_dir).collect()}
    assert a == b


def test_unseen_plant_is_scored(spark):
    # made-up feature rows with one price slot and one lag
    base = dict(pr_mean=1.0, min_clr=1.0, mean_clr=1.0, max_clr=1.0, winter=1, spring=0, summer=0,
                autumn=0, workday=1, holiday=0, coal=1, gas=0, fuel="Coal")
    rows = []
    for i, company in enumerate(["a", "b", "c"] * 4):
        rows.append(dict(base, company=company, PP=f"P{company}", Mc=10.0 + i, prices=[float(i)],
                         lag_prices=[float(i)], date=dt.date(2018, 1, 1)))
    df = spark.createDataFrame(rows)
    model = fit_model(df, slots=1, lags=1)
    unseen = spark.createDataFrame([dict(base, company="z", PP="Pz", Mc=3.0, prices=[2.0],
                                         lag_prices=[1.0], date=dt.date(2018, 11, 1))])
    out = score(model, unseen, slots=1, lags=1).first()
    assert math.isfinite(out.prediction)
    names = feature_importance(model, df, slots=1, lags=1).collect()
    assert len(names) == len(model.stages[-1].featureImportances)


def test_sanitized_names_round_trip_the_price_arrays(spark, sample_dir):
    from bidlab.modeling.model import price_names

    wide = catalog.sanitize_names(spark, sample_dir)
    assert not any("-" in c for c in wide.columns)
    names = price_names(sep="_")
    assert "pr_3_2" in names and set(names) <= set(wide.columns)
    got = sorted((r.company, r.PP, r.Mc, tuple(r[n] for n in names)) for r in wide.collect())
    feats = temporal_split(catalog._features(spark, sample_dir))
    want = sorted((r.company, r.PP, r.Mc, tuple(r.prices + r.lag_prices)) for r in feats.collect())
    assert got == want


def test_assembled_vector_holds_encodings_prices_and_scalars(spark, sample_dir):
    from bidlab.modeling.model import SCALAR_PREDICTORS, complete_predictors

    out = catalog.feature_assembly(spark, sample_dir).collect()
    feats = temporal_split(catalog._features(spark, sample_dir))
    usable = {(r.PP, r.date): r for r in feats.where(complete_predictors(feats)).collect()}
    assert len(out) == len(usable)
    n_prices = 24 * 11
    for r in out:
        src = usable[(r.PP, r.date)]
        vec = r.features.toArray().tolist()
        assert r.label == src.Mc
        assert vec[-len(SCALAR_PREDICTORS):] == [float(src[c]) for c in SCALAR_PREDICTORS]
        start = len(vec) - len(SCALAR_PREDICTORS) - n_prices
        assert vec[start:start + n_prices] == src.prices + src.lag_prices
        assert sorted(vec[:start]) == [0.0] * (start - 2) + [1.0, 1.0]


def test_scoring_report_matches_numpy(spark, sample_dir, run):
    import numpy as np

    rows = run.scores.collect()
    report = {r.scope: r for r in catalog.model_scoring_report(spark, sample_dir).collect()}

    def metrics(sel):
        y = np.array([r.Mc for r in sel])
        p = np.array([r.prediction for r in sel])
        r2 = float(np.corrcoef(y, p)[0, 1] ** 2) if np.std(y) > 0 and np.std(p) > 0 else None
        return len(sel), float(np.sqrt(np.mean((p - y) ** 2))), r2, float(np.mean(np.abs(p - y)))

    groups = {"all": rows}
    for r in rows:
        if r.company is not None:
            groups.setdefault(r.company, []).append(r)
    for scope, sel in groups.items():
        n, rmse, r2, mae = metrics(sel)
        if scope != "all" and r2 is None:
            assert scope not in report
            continue
        got = report[scope]
        assert got.n_test == n
        assert got.RMSE == pytest.approx(rmse, rel=1e-9)
        assert got.MAE == pytest.approx(mae, rel=1e-9)
        assert got.Rsquared == pytest.approx(r2, rel=1e-9)
    assert set(report) <= set(groups)


def test_trees_follow_the_boosting_settings(spark, sample_dir, run):
    trees = catalog.gbt_training(spark, sample_dir).orderBy("tree").collect()
    assert [t.tree for t in trees] == list(range(20))
    assert [t.weight for t in trees] == [1.0] + [0.1] * 19
    assert all(1 <= t.num_nodes and t.depth <= 5 for t in trees)


def test_fuel_evaluation_matches_numpy(spark, sample_dir, run):
    import numpy as np

    rows = run.scores.collect()
    report = {r.fuel: r for r in catalog.fuel_evaluation(spark, sample_dir).collect()}
    assert set(report) == {r.fuel for r in rows}
    for fuel, got in report.items():
        sel = [r for r in rows if r.fuel == fuel]
        y = np.array([r.Mc for r in sel])
        p = np.array([r.prediction for r in sel])
        assert got.n_test == len(sel)
        assert got.RMSE == pytest.approx(float(np.sqrt(np.mean((p - y) ** 2))), rel=1e-9)
        assert got.MAE == pytest.approx(float(np.mean(np.abs(p - y))), rel=1e-9)
        if np.std(y) > 0 and np.std(p) > 0:
            assert got.Rsquared == pytest.approx(float(np.corrcoef(y, p)[0, 1] ** 2), rel=1e-9)
        else:
            assert got.Rsquared is None
