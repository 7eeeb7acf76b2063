"""MLlib layer: model table, feature assembly, boosted trees and metrics."""
from bidlab.modeling.model import (
    GBT_PARAMS,
    assemble,
    complete_predictors,
    feature_importance,
    fit_model,
    important_features,
    model_table,
    price_names,
    score,
    temporal_split,
    widen_prices,
)

__all__ = [
    "GBT_PARAMS",
    "assemble",
    "complete_predictors",
    "feature_importance",
    "fit_model",
    "important_features",
    "model_table",
    "price_names",
    "score",
    "temporal_split",
    "widen_prices",
]
