"""The marginal-cost model: split, model table, feature assembly, boosted trees.

Predictors are the plant's company and plant code (one-hot encoded; values
first seen in the test months are accepted), the 24 current and 240 lagged
prices, the row price mean, the three clearing statistics and eight 0/1
indicators. Prices travel as arrays and are widened into named columns only
here, right before the vector assembler, so the assembled vector carries a
readable name for every slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab import LAGS, SLOTS

TRAIN_TO = 7
"""Last month of the training rows."""
TEST_FROM = 11
"""First month of the test rows; the months in between are in neither set."""

CATEGORICAL = ("company", "PP")
SCALAR_PREDICTORS = (
    "pr_mean", "min_clr", "mean_clr", "max_clr",
    "winter", "spring", "summer", "autumn", "workday", "holiday", "coal", "gas",
)
"""Numeric predictors besides the prices, in model-table order."""

GBT_PARAMS = dict(
    maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, subsamplingRate=1.0,
    lossType="squared", seed=42,
)
"""Boosted-tree settings: Spark's defaults, with a fixed seed."""


def price_names(slots: int = SLOTS, lags: int = LAGS, sep: str = "_") -> list[str]:
    """Names of the widened prices: ``pr_<slot>`` then ``pr_<slot><sep><lag>``."""
    names = [f"pr_{s}" for s in range(1, slots + 1)]
    for lag in range(1, lags + 1):
        names += [f"pr_{s}{sep}{lag}" for s in range(1, slots + 1)]
    return names


def temporal_split(features: DataFrame, train_to: int = TRAIN_TO, test_from: int = TEST_FROM) -> DataFrame:
    """Add ``split``: ``train`` for months up to ``train_to``, ``test`` from
    ``test_from``; rows of the months in between are dropped.

    A ``month`` column is used where there is one: the written feature table is
    partitioned by it, so only the folders of the wanted months are read.
    """
    m = F.col("month") if "month" in features.columns else F.month("date")
    split = F.when(m <= train_to, F.lit("train")).when(m >= test_from, F.lit("test"))
    return features.where((m <= train_to) | (m >= test_from)).withColumn("split", split)


def model_table(split_features: DataFrame) -> DataFrame:
    """Label and predictors of the split rows; prices as one 264-entry array.

    ``fuel`` and the date are not carried (``coal`` and ``gas`` stand for the
    fuel), so this is exactly what the model sees.
    """
    return split_features.select(
        "split", *CATEGORICAL, "Mc",
        F.concat("prices", "lag_prices").alias("features"),
        *SCALAR_PREDICTORS,
    )


def widen_prices(df: DataFrame, slots: int = SLOTS, lags: int = LAGS, sep: str = "_") -> DataFrame:
    """Replace ``prices`` and ``lag_prices`` with one column per slot, in one select."""
    names = price_names(slots, lags, sep)
    cur = [F.col("prices")[i].alias(names[i]) for i in range(slots)]
    lagged = [F.col("lag_prices")[i].alias(names[slots + i]) for i in range(slots * lags)]
    keep = [c for c in df.columns if c not in ("prices", "lag_prices")]
    return df.select(*keep, *cur, *lagged)


def complete_predictors(df: DataFrame) -> F.Column:
    """True when no predictor of a feature row is null."""
    cond = F.forall(F.concat("prices", "lag_prices"), lambda x: x.isNotNull())
    for c in (*CATEGORICAL, *SCALAR_PREDICTORS):
        cond = cond & F.col(c).isNotNull()
    return cond


def assembly_stages(slots: int = SLOTS, lags: int = LAGS) -> list:
    """Index and one-hot encode the categories, then assemble all predictors
    into ``features_vec``. Each known level has a slot; a value unseen in
    training gets an index past them, which the encoder leaves out: all zeros."""
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return [
        StringIndexer(
            inputCols=list(CATEGORICAL), outputCols=idx,
            handleInvalid="keep", stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(
            inputCols=[*vec, *price_names(slots, lags), *SCALAR_PREDICTORS],
            outputCol="features_vec",
        ),
    ]


class PlainVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Copy ``features_vec`` without its ML attributes into ``features_plain``.

    The trees then treat the one-hot slots as ordinary 0/1 numbers (a split at
    0.5 is the same split as on a two-level category), so a small training
    set never runs into the rule that every category needs its own bin.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", F.col("features_vec").alias("features_plain", metadata={}))


def gbt_regressor(**overrides) -> GBTRegressor:
    params = {**GBT_PARAMS, **overrides}
    return GBTRegressor(featuresCol="features_plain", labelCol="Mc", predictionCol="prediction", **params)


def fit_model(train: DataFrame, slots: int = SLOTS, lags: int = LAGS, **overrides) -> PipelineModel:
    """Fit encoder, assembler and boosted trees on feature rows without null predictors."""
    stages = [*assembly_stages(slots, lags), PlainVector(), gbt_regressor(**overrides)]
    pipeline = Pipeline(stages=stages)
    return pipeline.fit(widen_prices(train, slots, lags))


def assemble(model_rows: DataFrame, slots: int = SLOTS, lags: int = LAGS) -> DataFrame:
    """Fit the encoding stages and return the rows with ``features_vec``; no rows give none."""
    wide = widen_prices(model_rows, slots, lags)
    if wide.isEmpty():
        return wide.withColumn("features_vec", F.lit(None).cast(VectorUDT()))
    fitted = Pipeline(stages=assembly_stages(slots, lags)).fit(wide)
    return fitted.transform(wide)


def score(model: PipelineModel, rows: DataFrame, slots: int = SLOTS, lags: int = LAGS) -> DataFrame:
    """Estimates for feature rows: keys, observed ``Mc`` and ``prediction``."""
    out = model.transform(widen_prices(rows, slots, lags))
    return out.select("fuel", "company", "PP", "date", "Mc", "prediction")


def feature_names(model: PipelineModel, sample: DataFrame, slots: int = SLOTS, lags: int = LAGS) -> list[str]:
    """Name of every slot of the assembled vector, from its ML attributes.

    ``sample`` is any frame of feature rows (only its schema is used).
    One-hot slots are named ``<column>_<level>``.
    """
    if "prices" in sample.columns:
        sample = widen_prices(sample, slots, lags)
    assembled = PipelineModel(stages=model.stages[:-1]).transform(sample.limit(0))
    attrs = assembled.schema["features_vec"].metadata["ml_attr"]["attrs"]
    size = assembled.schema["features_vec"].metadata["ml_attr"]["num_attrs"]
    names = [f"f{i}" for i in range(size)]
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a.get("name", names[a["idx"]])
    out = []
    for n in names:
        for c in CATEGORICAL:
            prefix = f"{c}_vec_"
            if n.startswith(prefix):
                n = f"{c}_{n[len(prefix):]}"
                break
        out.append(n)
    return out


def feature_importance(model: PipelineModel, sample: DataFrame, slots: int = SLOTS, lags: int = LAGS) -> DataFrame:
    """One row per encoded predictor with its normalised importance, largest first.

    The importance vector lives on the driver with the model (one number per
    predictor); it becomes a small DataFrame.
    """
    names = feature_names(model, sample, slots, lags)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    spark = sample.sparkSession
    rows = list(zip(names, [float(v) for v in imp]))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.desc("importance"), "feature"
    )


def important_features(importances: DataFrame, threshold: float = 0.022) -> DataFrame:
    """Predictors whose importance is strictly above ``threshold``."""
    return importances.where(F.col("importance") > threshold)


@dataclass
class ModelRun:
    """A fitted model with its scored test rows."""

    model: PipelineModel | None
    """None if every training row lacks a predictor: there is nothing to fit."""
    scores: DataFrame
    n_train: int
    n_test: int
    n_set_aside: int
