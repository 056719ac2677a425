"""What all jobs share: their log lines, their place on the command line, and model upkeep."""

from __future__ import annotations

import functools
import importlib
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace import plans
from millrace.ml import publish_model
from millrace.ml.evaluation import AnyModel
from millrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

IS_HOLDOUT = "is_holdout"

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Mark a function as a job. Its runs are logged, and a failure is logged and raised."""

    @functools.wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        started = time.monotonic()
        log.info("%s started", function.__name__)
        try:
            result = function(*args, **kwargs)
        except Exception:
            log.exception(
                "%s failed after %.1f s", function.__name__, time.monotonic() - started
            )
            raise
        log.info("%s finished in %.1f s", function.__name__, time.monotonic() - started)
        return result

    _job_registry[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job in the library, by name."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def training_rows(rows: DataFrame) -> DataFrame:
    """The rows that `is_holdout` does not mark."""
    return rows.filter(~col(IS_HOLDOUT))


def train_and_publish(
    warehouse: Warehouse,
    name: str,
    train: Callable[[DataFrame, str, Sequence[str]], AnyModel],
    rows: DataFrame,
    label: str,
    features: Sequence[str],
) -> AnyModel:
    """Train outside `is_holdout`, evaluate inside it, save the model and report its metrics."""
    model = train(training_rows(rows), label, features)
    return publish_model(warehouse, name, model, rows.filter(IS_HOLDOUT))
