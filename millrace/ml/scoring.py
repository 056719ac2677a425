"""Rank entities by a classifier's predicted probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from millrace.ml.models import Classifier
from millrace.operators.ordering import get_top_n


def score_latest(
    model: Classifier,
    panel_df: DataFrame,
    entity_col: str,
    period_col: str,
    n: int = 20,
) -> DataFrame:
    """Return the top `n` entities by probability in the latest period, ranked by `risk_rank`.

    An entity with several rows appears once, with its highest probability. Ties are broken by
    `entity_col`.
    """
    probability_col = model.probability_column
    latest_period = panel_df.agg(F.max(period_col)).scalar()
    scores_df = (
        model.with_probability(panel_df.filter(col(period_col) == latest_period))
        .groupBy(entity_col, period_col)
        .agg(F.max(probability_col).alias(probability_col))
    )
    ranked_df = get_top_n(
        scores_df, [desc(probability_col), asc(entity_col)], n, "risk_rank"
    )
    return ranked_df.select("risk_rank", *scores_df.columns)
