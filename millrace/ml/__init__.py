"""Train, evaluate, explain and store models on raw columns: numbers, text, dates and nulls."""

from millrace.ml.errors import TrainingError
from millrace.ml.evaluation import (
    compare_models,
    confusion_matrix,
    evaluate,
    pr_curve,
    roc_curve,
    tune_threshold,
    with_evaluation,
)
from millrace.ml.inspection import (
    centroids,
    explain_predict,
    explain_predict_query,
    feature_importance,
    training_info,
    weights,
)
from millrace.ml.models import (
    BoostedModel,
    ClusterModel,
    LinearModel,
    LogisticModel,
    Model,
)
from millrace.ml.registry import (
    has_model,
    load_model,
    publish_model,
    rolling_saver,
    save_model,
    saved_version,
)
from millrace.ml.scoring import score_latest
from millrace.ml.splits import (
    hash_holdout,
    holdout_periods,
    id_holdout,
    sequential_holdout,
)
from millrace.ml.training import (
    BoostSettings,
    losses_without_each,
    train_boosted,
    train_boosted_models,
    train_kmeans,
    train_linear,
    train_logistic,
)

__all__ = [
    "BoostSettings",
    "BoostedModel",
    "ClusterModel",
    "LinearModel",
    "LogisticModel",
    "Model",
    "TrainingError",
    "centroids",
    "compare_models",
    "confusion_matrix",
    "evaluate",
    "explain_predict",
    "explain_predict_query",
    "feature_importance",
    "has_model",
    "hash_holdout",
    "holdout_periods",
    "id_holdout",
    "load_model",
    "losses_without_each",
    "pr_curve",
    "publish_model",
    "roc_curve",
    "rolling_saver",
    "save_model",
    "saved_version",
    "score_latest",
    "sequential_holdout",
    "train_boosted",
    "train_boosted_models",
    "train_kmeans",
    "train_linear",
    "train_logistic",
    "training_info",
    "tune_threshold",
    "weights",
    "with_evaluation",
]
