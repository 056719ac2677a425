"""Features and labels for forecasting high-volatility periods.

Because volatility clusters, near-term volatility is well predicted by realized volatility over a
few lookback windows (Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility", 2009).
Features are normalized per asset so that a single model can be used for all assets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    lead,
    log,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from millrace.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE
from millrace.operators.bars import aggregate_full_window
from millrace.operators.joins import LookupTable
from millrace.operators.ordering import apply_row_window

# Lookback windows and the forecast horizon, in bars.
LOOKBACKS = (5, 15, 60)
HORIZON = 15
# A horizon is labelled high-volatility if it exceeds this quantile of the asset's training horizons.
HIGH_VOLATILITY_QUANTILE = 0.75
# Fraction of each asset's bars, earliest first, that is eligible for training.
TRAINING_FRACTION = 0.8
# A quote older than this at the end of the bar is stale and is ignored.
MAX_QUOTE_AGE_SECONDS = 5 * SECONDS_PER_MINUTE

HIGH_VOLATILITY_FEATURES = (
    *(f"relative_volatility_{lookback}" for lookback in LOOKBACKS),
    "volume_surge",
    "quote_gap",
    "daily_move",
)

_SKETCH_ACCURACY = 1_000


def _add_realized_volatility(bars: DataFrame, series: WindowSpec) -> DataFrame:
    log_return = log("close_price") - log(lag("close_price").over(series))
    lookback_windows = {n: series.rowsBetween(1 - n, 0) for n in LOOKBACKS}
    forward_window = series.rowsBetween(1, HORIZON)
    mean_square = avg("_squared_return")
    short_avg_volume, long_avg_volume = (
        avg("volume").over(lookback_windows[n])
        for n in (min(LOOKBACKS), max(LOOKBACKS))
    )
    forward_mean_square = aggregate_full_window(
        mean_square, "_squared_return", forward_window, HORIZON
    )
    derived_columns = {
        **{
            f"volatility_{n}": sqrt(mean_square.over(lookback_windows[n]))
            for n in LOOKBACKS
        },
        "volume_surge": log1p(try_divide(short_avg_volume, long_avg_volume)),
        "coming_volatility": sqrt(forward_mean_square),
        "horizon_end": lead("epoch_s", HORIZON).over(series),
    }
    squared_returns_df = bars.withColumn("_squared_return", log_return * log_return)
    return squared_returns_df.withColumns(derived_columns).drop("_squared_return")


def compute_realized_volatility(
    bars: DataFrame, block_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Add the root mean squared log return over each lookback window and the forecast horizon.

    An asset's first bar has no return and is dropped.
    """
    return apply_row_window(
        bars,
        "asset",
        "epoch_s",
        _add_realized_volatility,
        before=max(LOOKBACKS),
        after=HORIZON,
        block_size=block_seconds,
        wide_seams=True,
    ).dropna(subset=[f"volatility_{min(LOOKBACKS)}"])


def label_high_volatility(bars: DataFrame) -> DataFrame:
    """Split bars chronologically and add `HIGH_VOLATILITY_FEATURES` and the `is_spell` label.

    Expects the output of `compute_realized_volatility`. `data_split` is "holdout" for the end of
    each asset's history, "train" for bars whose forecast horizon ends before the holdout, and "gap"
    in between. Each asset's `spell_threshold` is computed from training bars only; an asset with no
    training bars has a null threshold and null labels.
    """
    train_cutoff = percentile_approx("epoch_s", TRAINING_FRACTION, _SKETCH_ACCURACY)
    cutoff_lookup = LookupTable(
        bars.groupBy("asset").agg(train_cutoff.alias("_last_trained")), "asset"
    )
    data_split = (
        when(col("epoch_s") > col("_last_trained"), "holdout")
        .when(col("horizon_end") <= col("_last_trained"), "train")
        .otherwise("gap")
    )
    split_df = (
        cutoff_lookup.join(bars)
        .withColumn("data_split", data_split)
        .drop("_last_trained")
    )

    threshold = percentile_approx(
        "coming_volatility", HIGH_VOLATILITY_QUANTILE, _SKETCH_ACCURACY
    )
    train_df = split_df.filter(col("data_split") == "train")
    threshold_lookup = LookupTable(
        train_df.groupBy("asset").agg(threshold.alias("spell_threshold")), "asset"
    )

    def normalize(value: Column) -> Column:
        return log1p(try_divide(value, "spell_threshold"))

    quote_age = (
        col("epoch_s").cast("double") + SECONDS_PER_MINUTE - unix_seconds("quote_time")
    )
    is_fresh = quote_age <= MAX_QUOTE_AGE_SECONDS
    log_price_diff = F.abs(log("streaming_current_price") - log("close_price"))
    return threshold_lookup.join(split_df, "left").withColumns(
        {
            **{
                f"relative_volatility_{n}": normalize(col(f"volatility_{n}"))
                for n in LOOKBACKS
            },
            "quote_gap": when(is_fresh, normalize(log_price_diff)),
            "daily_move": when(is_fresh, log1p(F.abs("streaming_24h_change"))),
            "is_spell": col("coming_volatility") > col("spell_threshold"),
        }
    )
