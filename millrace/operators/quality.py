"""Data-quality profiling and cleaning. Percentages include null rows in their denominator."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from millrace.frames import union_by_name
from millrace.functions.columns import unpivot_metrics, row_hash
from millrace.functions.numeric import (
    QUANTILE_ACCURACY,
    indicator,
    null_to_zero,
    percent,
)
from millrace.operators.ordering import get_latest_per_key


def count_table_rows(
    tables: Mapping[str, DataFrame],
    name_col: str = "table_name",
    count_col: str = "row_count",
) -> DataFrame:
    """Return the row count of each table, one row per table."""
    return union_by_name(
        df.agg(lit(name).alias(name_col), count("*").alias(count_col))
        for name, df in tables.items()
    )


def count_rows_before_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the row counts before and after a cleaning step."""
    return count_table_rows(
        {"before": before_df, "after": after_df}, "stage", "total_rows"
    )


def missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `total_rows` and each column's null rate as `pct_<column>_missing`."""
    null_percentages = (
        percent(count_if(col(name).isNull()), count("*")).alias(f"pct_{name}_missing")
        for name in columns
    )
    return df.agg(count("*").alias("total_rows"), *null_percentages)


def compute_null_rate_by(
    df: DataFrame, column: str, group_col: str, count_col: str = "missing_count"
) -> DataFrame:
    """Compute the null count and percentage of `column` per group, highest percentage first."""
    pct_col = f"pct_{column}_missing"
    return (
        df.groupBy(group_col)
        .agg(
            count("*").alias("total_rows"),
            count_if(col(column).isNull()).alias(count_col),
        )
        .withColumn(pct_col, percent(count_col, "total_rows"))
        .orderBy(desc(pct_col), group_col)
    )


def compute_completeness(
    df: DataFrame, columns: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `total_rows` and a `<label>_not_null` count for each entry in `columns`, per group."""
    non_null_counts = (
        count(column).alias(f"{label}_not_null") for label, column in columns.items()
    )
    return df.groupBy(*group_cols).agg(count("*").alias("total_rows"), *non_null_counts)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """Return the `n` most duplicated keys with their `duplicate_count`."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("duplicate_count"))
        .filter(col("duplicate_count") > 1)
        .orderBy(desc("duplicate_count"), *map(asc_nulls_last, keys))
        .limit(n)
    )


def deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], priority_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `priority_cols` descending with nulls last."""
    return get_latest_per_key(df, keys, priority_cols)


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[Column]:
    """Compute approximate quantiles in one pass, as literals (null if the column has no values)."""
    quantiles_expr = percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)
    values = df.agg(quantiles_expr).first()[0] or [None] * len(probabilities)
    return [lit(value).cast("double") for value in values]


def count_iqr_outliers(
    df: DataFrame,
    column: str,
    k: float = 1.5,
    quartiles: Sequence[Column] | None = None,
) -> DataFrame:
    """Return one row with the quartiles, bounds `k` IQRs beyond them, and the outlier count.

    Outliers lie strictly outside the bounds. Pass precomputed `quartiles` to avoid an extra scan.
    """
    q1, q3 = quartiles or quantiles(df, column, [0.25, 0.75])
    lower = q1 - k * (q3 - q1)
    upper = q3 + k * (q3 - q1)
    outlier_count = count_if(~col(column).between(lower, upper))
    return df.agg(
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        count("*").alias("total_rows"),
        outlier_count.alias("outlier_count"),
        percent(outlier_count, count("*")).alias("pct_outliers"),
    )


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def winsorize(
    df: DataFrame,
    column: str,
    output_col: str,
    lower_quantile: float = 0.01,
    upper_quantile: float = 0.99,
) -> DataFrame:
    """Add a copy of `column` clamped to the given quantiles. No rows are removed."""
    return df.withColumn(
        output_col,
        clamp(col(column), *quantiles(df, column, [lower_quantile, upper_quantile])),
    )


def _summary_struct(
    stage: str, min_value: Column, median: Column, max_value: Column
) -> Column:
    return struct(
        lit(stage).alias("stage"),
        min_value.alias("min_value"),
        median.alias("median_value"),
        max_value.alias("max_value"),
    )


def summarize_distributions(
    df: DataFrame, stage_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the minimum, approximate median and maximum of each stage's column in one pass."""
    summaries = (
        _summary_struct(
            stage,
            F.min(name),
            percentile_approx(name, 0.5, QUANTILE_ACCURACY),
            F.max(name),
        )
        for stage, name in stage_columns.items()
    )
    return df.agg(array(*summaries).alias("stages")).select(inline("stages"))


def preview_winsorization(
    df: DataFrame,
    column: str,
    before_label: str,
    after_label: str,
    lower_quantile: float = 0.01,
    upper_quantile: float = 0.99,
) -> DataFrame:
    """Return `summarize_distributions` output before and after `winsorize`, without applying it.

    Clamping preserves the order of values, so one quantile sketch covers both stages.
    """
    stats_df = df.agg(
        F.min(column).alias("least"),
        F.max(column).alias("greatest"),
        percentile_approx(
            column, [lower_quantile, 0.5, upper_quantile], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    lower, median, upper = (get("quantiles", index) for index in range(3))
    summaries = array(
        _summary_struct(before_label, col("least"), median, col("greatest")),
        _summary_struct(after_label, lower, clamp(median, lower, upper), upper),
    )
    return stats_df.select(inline(summaries))


def _add_flagged_percentage(counts_df: DataFrame, name_col: str) -> DataFrame:
    flagged_pct = percent("flagged_rows", "total_rows").alias("pct_of_rows")
    return counts_df.select(name_col, "total_rows", "flagged_rows", flagged_pct)


def compute_flag_rates(
    df: DataFrame, rules: Mapping[str, Column], name_col: str = "flag_name"
) -> DataFrame:
    """Compute total rows, flagged rows and the flagged percentage per rule in one pass.

    A rule that evaluates to null does not flag the row.
    """
    flagged_counts = (count_if(rule).alias(name) for name, rule in rules.items())
    counts_df = df.agg(count("*").alias("total_rows"), *flagged_counts)
    unpivoted_counts = unpivot_metrics(
        {name: col(name) for name in rules}, name_col, "flagged_rows"
    )
    return _add_flagged_percentage(
        counts_df.select("total_rows", unpivoted_counts), name_col
    )


def compute_removal_rate(
    before_df: DataFrame,
    after_df: DataFrame,
    step_name: str,
    name_col: str = "flag_name",
) -> DataFrame:
    """Count the rows removed by a cleaning step, as one row in the `compute_flag_rates` schema."""
    stage = col("stage")
    row_count = col("total_rows")
    counts_df = count_rows_before_after(before_df, after_df).agg(
        lit(step_name).alias(name_col),
        F.sum(when(stage == "before", row_count)).alias("total_rows"),
        F.sum(when(stage == "before", row_count).otherwise(-row_count)).alias(
            "flagged_rows"
        ),
    )
    return _add_flagged_percentage(counts_df, name_col)


def summarize_flags(
    checks: Iterable[tuple[DataFrame, Mapping[str, Column]]],
    name_col: str = "flag_name",
) -> DataFrame:
    """Union the `compute_flag_rates` results of several tables into one report."""
    return union_by_name(
        compute_flag_rates(df, rules, name_col) for df, rules in checks
    )


def count_label_classes(df: DataFrame, label_col: str) -> DataFrame:
    """Return four rows of counts for a binary label: total, null labels, class 0 and class 1."""
    label = col(label_col).cast("long")
    count_exprs = {
        "rows_total": count("*"),
        "null_labels": count_if(label.isNull()),
        "class_0": count_if(label == 0),
        "class_1": count_if(label == 1),
    }
    counts_df = df.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    metrics = {name: col(name) for name in count_exprs}
    return counts_df.select(unpivot_metrics(metrics, "check_name", "check_value"))


def compute_table_fingerprint(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the row count, class counts and an order-independent checksum.

    Row hashes are summed rather than XORed so that duplicate rows do not cancel out.
    """
    label = col(label_col).cast("long")
    return df.agg(
        count("*").alias("row_count"),
        count_if(label == 0).alias("class_0"),
        count_if(label == 1).alias("class_1"),
        null_to_zero(F.sum(row_hash(sorted(df.columns)).cast("decimal(28,0)"))).alias(
            "checksum"
        ),
    )


def compare_tables(
    df: DataFrame, other_tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Compare a labelled table with other tables by fingerprint, without shuffling their rows.

    Returns four rows per comparison: the differences in row and class counts (`df` minus the other
    table), and a checksum flag that is 0 if both contain the same rows, including duplicates.
    """
    fingerprints_df = union_by_name(
        compute_table_fingerprint(table, label_col).select(
            lit(name).cast("string").alias("name"), struct("*").alias("figures")
        )
        for name, table in [(None, df), *other_tables.items()]
    )
    is_other = col("name").isNotNull()
    comparison_df = fingerprints_df.agg(
        F.max(when(~is_other, col("figures"))).alias("ours"),
        collect_list(when(is_other, struct("name", "figures"))).alias("others"),
    ).select("ours", inline("others"))
    baseline, other = col("ours"), col("figures")
    checks = {
        name: baseline[name] - other[name]
        for name in ("row_count", "class_0", "class_1")
    }
    checks["checksum"] = indicator(baseline != other)
    return comparison_df.select(
        col("name").alias("compared_with"),
        unpivot_metrics(checks, "check_name", "check_value"),
    )
