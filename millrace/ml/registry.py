"""Model registry: persist models by name in a warehouse and load them in later sessions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import asdict, fields
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from millrace import storage
from millrace.ml.encoding import Category, Number
from millrace.ml.errors import TrainingError
from millrace.ml.evaluation import AnyModel, with_evaluation
from millrace.ml.models import (
    BoostedModel,
    ClusterModel,
    LinearModel,
    LogisticModel,
    Model,
)
from millrace.sources.warehouse import KEPT_VERSIONS, Warehouse

_MODELS_NAMESPACE = "models"
_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LinearModel, LogisticModel, BoostedModel, ClusterModel)
}


def _load_saved_state(warehouse: Warehouse, name: str) -> dict[str, Any]:
    is_saved = warehouse.current_version(_MODELS_NAMESPACE, name) is not None
    return warehouse.load_document(_MODELS_NAMESPACE, name)[1] if is_saved else {}


def saved_version(warehouse: Warehouse, name: str) -> int:
    """Return the latest version number saved under `name`, or 0 if there is none."""
    return _load_saved_state(warehouse, name).get("version", 0)


def save_model(warehouse: Warehouse, name: str, model: Model) -> str:
    """Save a model as the next version of `name`, which becomes current once fully written.

    Returns the version directory. A model without training rows never replaces a trained one.
    """
    if not model.training_rows and has_model(warehouse, name):
        raise TrainingError(
            f"there are no training rows, so the saved model {name} stays"
        )
    version_dir = warehouse.new_version(_MODELS_NAMESPACE, name)
    state = {field.name: getattr(model, field.name) for field in fields(model)}
    state["version"] = saved_version(warehouse, name) + 1
    state["features"] = [asdict(feature) for feature in model.features]
    if isinstance(model, BoostedModel):
        state.pop("trees").save(f"{version_dir}/trees")
    warehouse.save_document(version_dir, {"kind": type(model).__name__, **state})
    return version_dir


def rolling_saver(
    warehouse: Warehouse, name: str, kept: int = KEPT_VERSIONS
) -> Callable[[Model], None]:
    """Return a save callback for streaming refits that retains its own last `kept` versions."""
    if kept < 1:
        raise ValueError("the current model must be kept")
    version_dirs: deque[str] = deque()

    def save(model: Model) -> None:
        version_dirs.append(save_model(warehouse, name, model))
        if len(version_dirs) > kept:
            storage.remove(warehouse.spark, version_dirs.popleft())

    return save


def has_model(warehouse: Warehouse, name: str) -> bool:
    """Return whether a model trained on at least one row is saved under `name`."""
    return _load_saved_state(warehouse, name).get("training_rows", 0) > 0


def load_model(warehouse: Warehouse, name: str) -> Model:
    """Load the latest model saved under `name`."""
    version_dir, state = warehouse.load_document(_MODELS_NAMESPACE, name)
    model_class = _MODEL_CLASSES[state.pop("kind")]
    state["features"] = [
        Category(**f) if "levels" in f else Number(**f) for f in state["features"]
    ]
    if model_class is BoostedModel:
        state["trees"] = GBTClassificationModel.load(f"{version_dir}/trees")
    return model_class(**state)


def publish_model(
    warehouse: Warehouse, name: str, model: AnyModel, holdout_df: DataFrame
) -> AnyModel:
    """Evaluate a model on `holdout_df`, save it with the results and report `<name>_metrics`."""
    evaluated_model = with_evaluation(model, holdout_df)
    save_model(warehouse, name, evaluated_model)
    warehouse.report(
        f"{name}_metrics", evaluated_model.evaluation["metrics"]["rows"][0]
    )
    return evaluated_model
