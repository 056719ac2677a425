"""Feature encoding for raw columns, fitted on the training data only.

Numeric and date columns are numeric features, with nulls imputed to the training mean. All other
columns are categorical, with null as a separate level; unseen levels map to the most frequent one.
The fitted state is a few constants, so scoring is plain SQL arithmetic that runs unchanged on a
stream or in a stored view.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when
from pyspark.sql.types import DateType, NumericType

from millrace.functions.columns import (
    unpivot_metrics,
    quoted,
    sql_double_literal,
    sql_string_literal,
)
from millrace.ml.errors import TrainingError

log = logging.getLogger(__name__)

WEIGHT_COL = "_weight"
FEATURES_COL = "_features"
# Default limit on the total cardinality of a model's categorical features. Each level needs a
# weight, so ID columns cannot be used as categorical features.
MAX_LEVELS = 100_000


def _numeric_value_sql(name: str, is_date: bool) -> str:
    value = (
        f"double(unix_date({quoted(name)}))" if is_date else f"double({quoted(name)})"
    )
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


@dataclass(frozen=True)
class Number:
    """A numeric feature; dates use epoch days. `scale` is the standard deviation, 0 if constant."""

    name: str
    mean: float
    scale: float
    is_date: bool = False

    @property
    def width(self) -> int:
        """The number of weights that a linear model needs for this feature."""
        return 1 if self.scale else 0

    def centred_sql(self) -> str:
        """Return SQL for the mean-centred value."""
        return f"coalesce({_numeric_value_sql(self.name, self.is_date)} - {sql_double_literal(self.mean)}, 0)"

    def encoded(self) -> Column:
        """Return the standardized value (z-score)."""
        return expr(self.centred_sql()) / self.scale


@dataclass(frozen=True)
class Category:
    """A categorical feature: its levels, most frequent first, and their training proportions."""

    name: str
    levels: list[str | None]
    shares: list[float]

    @property
    def width(self) -> int:
        """The number of weights that a linear model needs; the first level is the baseline."""
        return len(self.levels) - 1

    def place_sql(self) -> str:
        """Return SQL for the value's zero-based index in `levels`.

        Spark scans literal arrays and maps linearly but uses a hash set for a long `IN` list, so
        each bit of the index is computed with an `IN` check on the levels that have that bit set.
        """
        value = f"string({quoted(self.name)})"
        terms = ["0"]
        for bit in (1 << power for power in range(self.width.bit_length())):
            levels = [level for index, level in enumerate(self.levels) if index & bit]
            if in_list := ", ".join(
                sql_string_literal(level) for level in levels if level is not None
            ):
                terms.append(f"if({value} IN ({in_list}), {bit}, 0)")
        null_index = self.levels.index(None) if None in self.levels else 0
        return f"if({value} IS NULL, {null_index}, {' + '.join(terms)})"

    def encoded(self) -> Column:
        """Return the level index from `place_sql` as a Column."""
        return expr(self.place_sql())


Feature = Number | Category


def _numeric_aggregates(name: str, is_date: bool) -> Column:
    value = expr(_numeric_value_sql(name, is_date))
    weight = col(WEIGHT_COL)
    sums = when(value.isNotNull(), weight), weight * value, weight * value * value
    return array(F.min(value), F.max(value), *map(F.sum, sums))


def _number(
    name: str, is_date: bool, stats: Sequence[float], total_weight: float
) -> Number:
    min_value, max_value, non_null_weight, value_sum, square_sum = stats
    if min_value == max_value:
        log.info("%s is constant or null in all training rows and gets no weight", name)
        return Number(name, min_value or 0.0, 0.0, is_date)
    mean = value_sum / non_null_weight
    # The min and max give a lower bound on the squared deviations, guarding against cancellation.
    min_sum_squares = (max_value - min_value) * (max_value - min_value) / 2
    scale = math.sqrt(
        max(square_sum - value_sum * mean, min_sum_squares) / total_weight
    )
    if not math.isfinite(scale):
        log.warning(
            "%s is too large to square and is scaled by its extremes instead", name
        )
        mean = mean if math.isfinite(mean) else 0.0
        scale = max(-min_value, max_value)
    return Number(name, mean, scale, is_date)


def _build_categorical_feature(
    name: str, weights: Mapping[str | None, float], total_weight: float
) -> Category:
    ranked = sorted(
        weights.items(), key=lambda item: (-item[1], item[0] is None, item[0])
    )
    return Category(
        name,
        [level for level, _ in ranked],
        [weight / total_weight for _, weight in ranked],
    )


def fit_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    extra_aggs: Sequence[Column],
    max_levels: int = MAX_LEVELS,
) -> tuple[list[Feature], Row | None]:
    """Fit an encoding for each feature column from training data that includes `WEIGHT_COL`.

    `extra_aggs` are computed in the same pass. For empty input, their result is None and every
    feature is constant.
    """
    types = {name: df.schema[name].dataType for name in feature_cols}
    is_date = {
        n: t == DateType()
        for n, t in types.items()
        if isinstance(t, (NumericType, DateType))
    }
    categorical_cols = {
        name: col(name).cast("string") for name in feature_cols if name not in is_date
    }
    # Count each row once per categorical column, and once in the grand total group (empty name).
    groups = (
        df.select(
            "*", unpivot_metrics({"": lit(""), **categorical_cols}, "_name", "_level")
        )
        .groupBy("_name", "_level")
        .agg(
            F.sum(WEIGHT_COL),
            struct(*extra_aggs),
            *(_numeric_aggregates(*item) for item in is_date.items()),
        )
        .limit(max_levels + 2)
        .collect()
    )
    if len(groups) > max_levels + 1:
        raise TrainingError(
            f"{list(categorical_cols)} have more than max_levels={max_levels} levels"
        )
    if not groups:
        return [
            (
                Number(n, 0.0, 0.0, is_date[n])
                if n in is_date
                else Category(n, [None], [1.0])
            )
            for n in feature_cols
        ], None

    total_weight, extra_stats, *stats = next(
        group[2:] for group in groups if not group[0]
    )
    numeric_stats = dict(zip(is_date, stats, strict=True))

    def build_feature(name: str) -> Feature:
        if name in is_date:
            return _number(name, is_date[name], numeric_stats[name], total_weight)
        return _build_categorical_feature(
            name,
            {group[1]: group[2] for group in groups if group[0] == name},
            total_weight,
        )

    return [build_feature(name) for name in feature_cols], extra_stats


def with_feature_vector(
    df: DataFrame, features: Sequence[Feature], *, one_hot: bool
) -> DataFrame:
    """Assemble the non-constant features into the `FEATURES_COL` vector for MLlib training.

    With `one_hot`, a categorical feature takes one slot per level except the first, in reverse
    order. Otherwise, it takes a single slot marked as nominal for tree models.
    """
    slots, nominal_slots = {}, []
    for index, feature in enumerate(f for f in features if f.width):
        slot = f"_slot{index}"
        if isinstance(feature, Number):
            slots[slot] = feature.encoded().alias(slot)
        else:
            # Declaring the cardinality in metadata saves MLlib a pass over the data. Indices are
            # reversed because the encoder drops the last level, which must be the baseline.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(feature.levels)}}
            reversed_index = (feature.width - feature.encoded()).cast("double")
            slots[slot] = reversed_index.alias(slot, metadata=metadata)
            nominal_slots.append(slot)
    encoded = df.select("*", *slots.values())
    input_cols = list(slots)
    if one_hot and nominal_slots:
        encoder = OneHotEncoder(
            inputCols=nominal_slots,
            outputCols=[f"{slot}_hot" for slot in nominal_slots],
        )
        encoded = encoder.fit(encoded).transform(encoded)
        input_cols = [
            f"{slot}_hot" if slot in nominal_slots else slot for slot in slots
        ]
    assembled = VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL).transform(
        encoded
    )
    return assembled.select(*df.columns, FEATURES_COL)
