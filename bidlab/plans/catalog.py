"""Named jobs over a folder of input tables.

Each job takes a session and the folder that holds the ``bids``, ``holidays``
and ``scores`` parquet tables, and returns a DataFrame. The jobs cover the
whole chain from the raw feed to model accuracy, plus the feed audits; they
are thin compositions of the operators, so a data team can run any stage on
its own.

Stages that several jobs share are computed once per session and input: the
hourly means, the feature table and the fitted model are written below the
shared output folder, in a folder of the running application, and later jobs
read the columns and rows they need. New or replaced input files count as new
input.
"""

from __future__ import annotations

import hashlib
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlab import FUELS, LAGS, PLANT, SLOTS
from bidlab.modeling import evaluation as ev
from bidlab.modeling import model as mdl
from bidlab.operators import audit, bids as bidops, calendars as cal, clearing, market, market_hours, monitoring, profiles
from bidlab.operators import quality, spellings
from bidlab.plans import backtests
from bidlab.plans import features as feat
from bidlab.plans.model_run import company_models as fit_company_models
from bidlab.plans.model_run import run_model, score_with_saved_model, scoring_report, usable_splits
from bidlab.sources import ingest
from bidlab.sources.readers import (
    load_bids,
    load_holidays,
    load_scores,
    read_holiday_rows,
    table_path,
)
from bidlab.sources.storage import output_path
from bidlab.sources.writers import export_csv, read_csv_export, register_table, write_table

log = logging.getLogger(__name__)

FEW_FILES = 100
"""Input files that are listed one by one."""

_lock = threading.RLock()
_memo: dict = {}


def _bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bids(spark, table_path(data_dir, "bids"))


def _holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_holiday_rows(spark, table_path(data_dir, "holidays"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scores(spark, table_path(data_dir, "scores"))


def _stamp(spark: SparkSession, data_dir: str) -> str:
    """Identity of an input folder: its path and the name, length and time of each file.

    A few files are listed here; many by a Spark job, which reads none of their content.
    """
    parts = [data_dir]
    for name in ("bids", "holidays"):
        table = table_path(data_dir, name)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getContentSummary(path).getFileCount() > FEW_FILES:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table)
            mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
            parts.append(str(files.agg(F.count(F.lit(1)), F.sum(mark)).first()))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def run_dir(spark: SparkSession, data_dir: str) -> str:
    """This application's output folder for the jobs over ``data_dir``, below the shared folder."""
    return output_path(spark, "runs", spark.sparkContext.applicationId, _stamp(spark, data_dir))


def _memoised(spark: SparkSession, kind: str, data_dir: str, build):
    key = (spark.sparkContext.applicationId, kind, _stamp(spark, data_dir))
    with _lock:
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of offered coal and gas bids, written once per session."""

    def build():
        return write_table(bidops.hourly_means(_bids(spark, data_dir)), f"{run_dir(spark, data_dir)}/hourly")

    return _memoised(spark, "hourly", data_dir, build)


def feature_build(spark: SparkSession, data_dir: str) -> feat.FeatureBuild:
    """The written feature table (partitioned by month) and its unlabelled rows."""
    return _memoised(
        spark, "features", data_dir,
        lambda: feat.write_features(
            _bids(spark, data_dir), _holidays(spark, data_dir), run_dir(spark, data_dir),
            hourly=hourly_table(spark, data_dir),
        ),
    )


def model_result(spark: SparkSession, data_dir: str) -> mdl.ModelRun:
    """The joint model fitted on the training months, saved with its test scores."""
    return _memoised(
        spark, "model", data_dir,
        lambda: run_model(feature_build(spark, data_dir).features, run_dir(spark, data_dir)),
    )


def _by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with its partition column, for jobs that read some months only."""
    return feature_build(spark, data_dir).features


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_build(spark, data_dir).features.drop("month")


# ---------------------------------------------------------------- bid level


def coal_gas_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids whose fuel is exactly coal or natural gas; all columns unchanged."""
    return bidops.filter_fuels(_bids(spark, data_dir))


def fuel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid with 0/1 coal and gas indicators."""
    return bidops.fuel_flags(_bids(spark, data_dir)).select("bid_id", "Fuel", "coal", "gas")


def offered_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids with an offered price (zero, null and NaN prices dropped)."""
    return bidops.drop_zero_bids(_bids(spark, data_dir)).drop("received_at")


def single_fuel_bids(spark: SparkSession, data_dir: str, fuel: str = "Coal") -> DataFrame:
    """One fuel's offered bids."""
    return bidops.select_fuel(_bids(spark, data_dir), fuel).select(
        "bid_id", "Date", "Hour", "Company", "PP", "Price", "Energy", "MC", "Clearing"
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four bid measures with NaN turned into null."""
    return bidops.nan_to_null_measures(_bids(spark, data_dir)).select(
        "bid_id", *bidops.MEASURES
    )


def market_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed market date, month and day of every bid."""
    parsed = bidops.with_market_date(_bids(spark, data_dir))
    return parsed.select("bid_id", F.col("Date").alias("date_text"), "market_date", "month", "day")


def folded_dates(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Each bid's market date rebuilt in ``year``; impossible dates are null."""
    folded = cal.rebuild_date(_bids(spark, data_dir), year)
    return folded.select("bid_id", F.col("Date").alias("date_text"), F.col("folded_date").alias("market_date"))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean offered coal and gas bid per plant, market day and hour."""
    return hourly_table(spark, data_dir)


def plant_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fuel, company and plant of the offered coal and gas bids."""
    return bidops.plant_roster(hourly_table(spark, data_dir))


def month_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last offered market day per fuel and month."""
    return bidops.month_day_bounds(hourly_table(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and plant levels numbered from 1 in byte order."""
    return bidops.category_codes(_bids(spark, data_dir))


# ------------------------------------------------------------ daily profiles


def plant_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily marginal cost and 24-slot price profile of each plant-day with bids."""
    return profiles.daily_profiles(hourly_table(spark, data_dir))


def daily_marginal_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily marginal cost per plant: the mean of the hourly cost means."""
    return profiles.daily_marginal_cost(hourly_table(spark, data_dir))


def daily_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-slot daily price profile filled by position."""
    return profiles.daily_profiles(hourly_table(spark, data_dir)).drop("Mc")


def daily_price_profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-slot daily price profile keyed by hour number."""
    return profiles.daily_profiles(hourly_table(spark, data_dir), align="hour").drop("Mc")


def dense_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coal or gas plant on every day of its fuel's calendar."""
    return feat.dense_plant_days(hourly_table(spark, data_dir))


def plant_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's dense days numbered in date order from 1."""
    dense = feat.dense_plant_days(hourly_table(spark, data_dir))
    return profiles.day_index(dense).select(*PLANT, "date", "day_index")


def lagged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense plant-days with the previous ten daily profiles, no warm-up cut."""
    dense = feat.dense_plant_days(hourly_table(spark, data_dir))
    return profiles.lag_profiles(dense, LAGS, SLOTS).select(
        *PLANT, "date", "day_index", "Mc", "prices", "lag_prices"
    )


def warmup_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense plant-days after each plant's first ten days."""
    dense = feat.dense_plant_days(hourly_table(spark, data_dir))
    return profiles.trim_warmup(profiles.lag_profiles(dense), LAGS).select(
        *PLANT, "date", "day_index"
    )


def lagged_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-days after the warm-up, each with ten days of price history."""
    return feat.lagged_history(hourly_table(spark, data_dir))


# ------------------------------------------------------------------ quality


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.complete_day_split(feat.dense_plant_days(hourly_table(spark, data_dir)))


def complete_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dense plant-day flagged complete or not."""
    return _flagged(spark, data_dir).select(*PLANT, "date", "complete")


def completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete and incomplete plant-days per fuel and company."""
    return quality.completeness_counts(_flagged(spark, data_dir))


def missing_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete-day rate per fuel and company with both kinds of day; written as a report."""
    report = quality.company_missing_rate(quality.completeness_counts(_flagged(spark, data_dir)))
    return write_table(report, f"{run_dir(spark, data_dir)}/missing_data_audit")


def company_missing_rate_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete-day rate for every fuel and company, rates 0 and 1 included."""
    return quality.company_missing_rate(
        quality.completeness_counts(_flagged(spark, data_dir)), how="full"
    )


def overall_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fuel, the share of labelled lagged rows missing any price."""
    return quality.overall_missing_rate(feat.lagged_history(hourly_table(spark, data_dir)))


def labelled_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged plant-days that carry a marginal-cost label."""
    lagged = feat.lagged_history(hourly_table(spark, data_dir))
    return quality.labelled_plant_days(lagged).drop("day_index")


def unlabelled_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged plant-days without a label, written to their own quarantine table."""
    lagged = feat.lagged_history(hourly_table(spark, data_dir))
    rows = quality.unlabelled_plant_days(lagged)
    return write_table(rows, f"{run_dir(spark, data_dir)}/unlabelled_quarantine")


def row_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each labelled row's known current and lagged prices."""
    lagged = feat.lagged_history(hourly_table(spark, data_dir))
    return quality.row_price_mean(quality.labelled_plant_days(lagged)).select(
        *PLANT, "date", "pr_mean"
    )


def row_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with every missing price filled with the row mean."""
    lagged = feat.lagged_history(hourly_table(spark, data_dir))
    return feat.imputed_plant_days(lagged).select(
        *PLANT, "date", "Mc", "prices", "lag_prices", "pr_mean"
    )


# ----------------------------------------------------------------- clearing


def distinct_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rounded clearing prices per fuel, day and hour."""
    return clearing.distinct_clearing(hourly_table(spark, data_dir))


def daily_clearing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clearing min, mean and max per fuel; null if any value is missing."""
    return feat.clearing_stats(hourly_table(spark, data_dir))


def daily_clearing_stats_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clearing min, mean and max per fuel over the known values."""
    return feat.clearing_stats(hourly_table(spark, data_dir), skip_nulls=True)


def attach_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed plant-days with their fuel-day clearing statistics."""
    hourly = hourly_table(spark, data_dir)
    imputed = feat.imputed_plant_days(feat.lagged_history(hourly))
    return clearing.attach_clearing(imputed, feat.clearing_stats(hourly)).select(
        *PLANT, "date", "min_clr", "mean_clr", "max_clr"
    )


# ---------------------------------------------------------------- calendars


def holiday_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holiday dates of the calendar workbook."""
    return load_holidays(spark, table_path(data_dir, "holidays"))


def _bid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = bidops.with_market_date(_bids(spark, data_dir)).select(F.col("market_date").alias("date"))
    return dates.where(F.col("date").isNotNull()).distinct()


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market day of the dense grid flagged as listed holiday or not."""
    hourly = hourly_table(spark, data_dir)
    with_plants = hourly.where(F.col("company").isNotNull() & F.col("PP").isNotNull()).select("fuel").distinct()
    days = profiles.fuel_calendar(hourly).join(with_plants, "fuel", "left_semi").select("date").distinct()
    return cal.mark_holidays(days, _holidays(spark, data_dir))


def holiday_bid_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids not dated on a listed holiday."""
    kept = cal.exclude_holidays(_bids(spark, data_dir), _holidays(spark, data_dir))
    return kept.select("bid_id", "Date", "Hour", "PP", "Price")


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season of every market day in the feed."""
    return cal.season_labels(_bid_days(spark, data_dir))


def day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working day or holiday for every market day in the feed."""
    return cal.day_types(_bid_days(spark, data_dir), _holidays(spark, data_dir))


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six 0/1 calendar indicators for every market day in the feed."""
    days = cal.day_types(cal.season_labels(_bid_days(spark, data_dir)), _holidays(spark, data_dir))
    return cal.calendar_indicators(days).select(
        "date", "winter", "summer", "autumn", "spring", "workday", "holiday"
    )


# ----------------------------------------------------------------- features


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table, written partitioned by month."""
    return _features(spark, data_dir)


def folded_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of all market years together, folded into one model year.

    Gas months start at the first day with a gas bid, coal months on the 1st.
    """
    build = feat.write_features(
        cal.in_model_year(_bids(spark, data_dir)), _holidays(spark, data_dir), f"{run_dir(spark, data_dir)}/folded",
        start={"Natural Gas": "first_seen"},
    )
    log.info("folded features: %d unlabelled rows set aside", build.n_unlabelled)
    return build.features.drop("month")


def fuel_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coal and gas feature rows built separately, then appended by name.

    Each fuel's build reads its own rows of the shared hourly table; every
    step after it is keyed by fuel, so the per-fuel builds see exactly what
    the joint build sees.
    """
    hourly, hol = hourly_table(spark, data_dir), _holidays(spark, data_dir)

    def one(fuel: str) -> DataFrame:
        rows = hourly.where(F.col("fuel") == fuel)
        return feat.feature_rows(feat.lagged_history(rows), rows, hol)

    coal, gas = (one(f) for f in FUELS)
    return feat.union_fuels(coal, gas).select(*PLANT, "date", "Mc", "coal", "gas")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows assigned to the training or test months."""
    return mdl.temporal_split(_by_month(spark, data_dir)).select(*PLANT, "date", "split")


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and predictors of the split rows, without fuel and date."""
    return mdl.model_table(mdl.temporal_split(_by_month(spark, data_dir)))


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide model table: lagged price columns named ``pr_<slot>-<lag>`` are
    renamed ``pr_<slot>_<lag>`` so that formula and SQL tools accept them."""
    split = mdl.temporal_split(_by_month(spark, data_dir)).drop("fuel", "date", "month")
    wide = mdl.widen_prices(split, sep="-")
    return wide.toDF(*[c.replace("-", "_") for c in wide.columns])


def train_test_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training and test tables as ``train`` and ``test``; row counts."""
    table = mdl.model_table(mdl.temporal_split(_by_month(spark, data_dir)))
    base = run_dir(spark, data_dir)
    counts = []
    for name in ("train", "test"):
        published = register_table(
            table.where(F.col("split") == name), name, f"{base}/tables/{name}"
        )
        counts.append(published.agg(F.lit(name).alias("split"), F.count(F.lit(1)).alias("n_rows")))
    return counts[0].unionByName(counts[1])


def model_table_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as semicolon text with decimal commas; read it back."""
    rows = _features(spark, data_dir).drop("date")
    wide = mdl.widen_prices(rows)
    path = f"{run_dir(spark, data_dir)}/export_csv"
    export_csv(wide, path)
    back = read_csv_export(spark, path, wide.schema)
    return back.select(*PLANT[:3], "Mc", "pr_mean", "min_clr", "mean_clr", "max_clr")


# -------------------------------------------------------------------- model


def marginal_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily marginal cost of each scored test plant-day."""
    run = model_result(spark, data_dir)
    metrics = ev.regression_metrics(run.scores).first()
    log.info("hold-out: RMSE %s, Rsquared %s, MAE %s; %d rows set aside",
             metrics["RMSE"], metrics["Rsquared"], metrics["MAE"], run.n_set_aside)
    return run.scores


def test_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test plant-days scored by the fitted model."""
    run = model_result(spark, data_dir)
    if run.model is None:
        return run.scores
    _, test, _ = usable_splits(_by_month(spark, data_dir))
    return mdl.score(run.model, test)


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and assembled predictor vector of every usable model-table row."""
    split = mdl.temporal_split(_by_month(spark, data_dir))
    usable = split.where(mdl.complete_predictors(split))
    out = mdl.assemble(usable)
    return out.select(*PLANT, "date", "split", F.col("Mc").alias("label"),
                      F.col("features_vec").alias("features"))


def gbt_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted ensemble, one row per tree: weight, depth and node count; no rows without a model."""
    model = model_result(spark, data_dir).model
    trees = zip(model.stages[-1].treeWeights, model.stages[-1].trees) if model else ()
    rows = [(i, float(w), int(t.depth), int(t.numNodes)) for i, (w, t) in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, num_nodes int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each encoded predictor, largest first; no rows without a model."""
    run = model_result(spark, data_dir)
    if run.model is None:
        return spark.createDataFrame([], "feature string, importance double")
    return mdl.feature_importance(run.model, _features(spark, data_dir))


def important_features(spark: SparkSession, data_dir: str, threshold: float = 0.022) -> DataFrame:
    """Predictors whose importance exceeds ``threshold``."""
    return mdl.important_features(feature_importance(spark, data_dir), threshold)


def model_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the joint model, overall and per company."""
    return scoring_report(model_result(spark, data_dir).scores)


def fuel_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the joint model per fuel: test rows, RMSE, Rsquared, MAE."""
    scores = model_result(spark, data_dir).scores
    return ev.group_metrics(scores, "fuel", count_as="n_test", keep_undefined=True).select(
        "fuel", "n_test", "RMSE", "Rsquared", "MAE"
    )


def company_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of one separately fitted model per company."""
    return fit_company_models(_by_month(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each month's cost estimates by a model of all earlier months."""
    return backtests.walk_forward(_features(spark, data_dir))


def unseen_plant_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost estimates for each plant by a model that has not seen it."""
    return backtests.unseen_plants(_features(spark, data_dir), f"{run_dir(spark, data_dir)}/unseen_plants")


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of each tree depth and count, and the test error of the best."""
    return backtests.tune_model(_features(spark, data_dir), f"{run_dir(spark, data_dir)}/tuned")


# ------------------------------------------------------- delivered estimates


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall accuracy of the delivered estimates."""
    return ev.regression_metrics(ev.delivered_scores(_scores(spark, data_dir)))


def company_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the delivered estimates per company."""
    return ev.group_metrics(ev.delivered_scores(_scores(spark, data_dir)), "company").select(
        "company", "RMSE", "Rsquared", "MAE"
    )


def hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against estimated cost counted in hexagonal cells."""
    return ev.hexbin_density(ev.delivered_scores(_scores(spark, data_dir)))


# ------------------------------------------------------------------ ingest


def bid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bid table written beside its quarantine; returns the clean rows."""
    base = run_dir(spark, data_dir)
    clean, _ = ingest.ingest_bids(_bids(spark, data_dir), f"{base}/bids_clean", f"{base}/bids_quarantine")
    return clean


def _clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted bids, written once per session for the jobs that build on them."""
    return _memoised(
        spark, "clean", data_dir,
        lambda: write_table(ingest.validate_bids(_bids(spark, data_dir))[0], f"{run_dir(spark, data_dir)}/clean"),
    )


def unified_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bid table with one spelling per company and fuel, written once per session."""
    return _memoised(
        spark, "unified", data_dir,
        lambda: write_table(spellings.unified_bids(_clean_bids(spark, data_dir)), f"{run_dir(spark, data_dir)}/unified"),
    )


def rejected_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined bid records with the reason they were set aside, written to
    the quarantine table beside the clean bids (the clean side is left as is)."""
    base = run_dir(spark, data_dir)
    _, rejected = ingest.validate_bids(_bids(spark, data_dir))
    return write_table(rejected, f"{base}/bids_quarantine")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid records delivered more than once."""
    return audit.duplicate_deliveries(_bids(spark, data_dir))


def late_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per market day that arrived after the day ended."""
    return audit.late_bids(_bids(spark, data_dir))


def clearing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market hours reported with more than one clearing price."""
    return audit.clearing_conflicts(_bids(spark, data_dir))


def fuel_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt coal and gas labels with their record counts."""
    return audit.fuel_label_variants(_bids(spark, data_dir))


def plant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days, bid days, bid hours and longest idle run per plant."""
    hourly = hourly_table(spark, data_dir)
    return audit.plant_activity(feat.dense_plant_days(hourly), hourly)


# --------------------------------------------------------------- monitoring


def plant_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant-day's cost against the plant's trailing 30-day mean cost."""
    return monitoring.plant_cost_history(profiles.daily_marginal_cost(hourly_table(spark, data_dir)))


def fuel_day_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants bidding, bid records, offered energy and prices per fuel, day and hour."""
    return market.fuel_day_supply(bidops.offered_plant_bids(_bids(spark, data_dir)))


def accepted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plant-day's offered energy priced at or below the clearing price."""
    return market.accepted_share(bidops.offered_plant_bids(_bids(spark, data_dir)))


def plant_merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's price rank and cumulative offered energy within its fuel's market hour."""
    return market.plant_merit_order(bidops.offered_plant_bids(_bids(spark, data_dir)))


def plant_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant-day's mean offer price against its marginal cost."""
    return market.plant_markup(hourly_table(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly level and spread of the main features per fuel."""
    return monitoring.feature_drift(_features(spark, data_dir))


def price_setting_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants whose offer set the clearing price of a market hour."""
    return market_hours.price_setting_plants(bidops.dated_bids(_bids(spark, data_dir)))


def competitive_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's clearing price against that of plants offering at cost."""
    return market_hours.competitive_benchmark(_clean_bids(spark, data_dir))


def pivotal_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies without which an hour's accepted energy could not have been supplied."""
    return market_hours.pivotal_companies(unified_bids(spark, data_dir))


def plant_bid_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid steps, their price range and the offered energy per plant and market hour."""
    return market.plant_bid_steps(bidops.dedupe_deliveries(bidops.offered_plant_rows(_bids(spark, data_dir))))


def cost_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plant's bid days per month with a cost label and with a complete profile."""
    return monitoring.cost_label_coverage(plant_day_profiles(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost estimates from the saved model for plant-days it was neither trained nor tested on."""
    run = model_result(spark, data_dir)
    build, base = feature_build(spark, data_dir), run_dir(spark, data_dir)
    unseen = build.lagged.where(
        F.col("Mc").isNull() | ((F.month("date") > mdl.TRAIN_TO) & (F.month("date") < mdl.TEST_FROM))
    )
    rows = feat.predictor_rows(unseen, hourly_table(spark, data_dir), _holidays(spark, data_dir))
    return score_with_saved_model(rows, f"{base}/model" if run.model else None, f"{base}/unseen")
