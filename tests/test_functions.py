"""Test the column expression helpers. The malformed text is synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, rand

from millrace.frames import create_local_df
from millrace.functions import json_text, numeric, text, times
from tests.support.tables import collect_tuples

UTC = dt.timezone.utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function and maps each input to its result."""

    def evaluate_cases(function, dtypes, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_local_df(
            spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
        )
        results = collect_tuples(df.select(function(*map(col, df.columns))))
        return {case: value for case, (value,) in zip(cases, results, strict=True)}

    return evaluate_cases


def test_percent_rounds_half_up(evaluate):
    cases = {
        (201, 20000): 1.01,
        (1, 800): 0.13,
        (2, 3): 66.67,
        (0, 0): None,
        (2**62, 2**62): 100.0,
    }
    assert evaluate(numeric.percent, ["long", "long"], cases) == cases


def test_round_half_even_uses_scaled_double(evaluate):
    cases = {0.0625: 0.062, 0.1875: 0.188, 0.5015: 0.501, None: None}
    assert evaluate(lambda x: numeric.round_half_even(x, 3), ["double"], cases) == cases


def test_stable_sum_is_exact_and_order_independent(spark):
    df = spark.range(200_000).select((rand(1) * 900).alias("x"))
    expected_sum = math.fsum(x for (x,) in collect_tuples(df))
    for input_df in df, df.orderBy("x").limit(10**6), df.repartition(7):
        assert input_df.agg(numeric.stable_sum("x")).first()[0] == expected_sum


def test_floor_div_is_exact_at_int64_bounds(evaluate):
    cases = {value: value // 60 for value in (-(2**63), -61, -60, -1, 0, 59, 2**63 - 1)}
    assert evaluate(lambda x: numeric.floor_div(x, 60), ["long"], cases) == cases


def test_non_finite_values_become_null(evaluate):
    results = evaluate(
        numeric.finite, ["double"], [math.nan, math.inf, -math.inf, -1.5]
    )
    assert list(results.values()) == [None, None, None, -1.5]


def test_minutes_are_truncated_toward_zero(evaluate):
    timestamp = dt.datetime(1970, 1, 1, 0, 10, 0, 1, UTC)
    minutes_by_epoch = {
        540: 1,
        541: 0,
        659: 0,
        660: 0,
        661: -1,
        -(2**63): (2**63 + 600) // 60,
    }
    cases = {
        (timestamp, epoch): expected for epoch, expected in minutes_by_epoch.items()
    }
    assert evaluate(times.minutes_since_epoch, ["timestamp", "long"], cases) == cases


def test_out_of_range_epochs_become_null(evaluate):
    cases = {
        times.MIN_EPOCH_SECONDS - 1: None,
        times.MIN_EPOCH_SECONDS: dt.datetime(1, 1, 1, tzinfo=UTC),
        times.MAX_EPOCH_SECONDS: dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        2**63 - 1: None,
    }
    assert evaluate(times.epoch_timestamp, ["long"], cases) == cases


def test_months_since_epoch_round_trips_to_month_start(evaluate):
    cases = {
        d: d.replace(day=1)
        for d in (dt.date(1, 1, 9), dt.date(1969, 12, 31), dt.date.max)
    }
    assert (
        evaluate(
            lambda d: times.month_start(times.months_since_epoch(d)), ["date"], cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.parse_double,
            {" -.5e1 ": -5.0, "5.": 5.0, "1d": None, "NaN": None, "1e999": None},
        ),
        (
            text.parse_long,
            {"+07": 7, "1.0": None, "9223372036854775808": None, "": None},
        ),
        (
            text.parse_truncated_long,
            {"-12.7": -12, "9007199254740993": 2**53 + 1, "1e19": None},
        ),
        (text.parse_boolean, {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            text.parse_date,
            {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2024-1": None},
        ),
        (text.strip, {" \t a b　\r": "a b", "  ": "", None: None}),
        (text.clean_csv_line, {' "a","b, c",\r': '"a","b, c"', "a,,": "a,"}),
        (
            lambda line: text.clean_csv_line(line, delete_quotes=True),
            {'"a","b, c",': "a,b, c"},
        ),
        (
            text.split_csv_line,
            {
                ',"b, ""c""",': ["", 'b, "c"', ""],
                '16" wide,"a"b': ['16" wide', "ab"],
                '"open, end': ["open, end"],
                '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
            },
        ),
    ],
)
def test_text_parsing_is_strict(evaluate, function, cases):
    assert evaluate(function, ["string"], cases) == cases


def test_json_serialization_preserves_nulls_and_microseconds(evaluate):
    row = dt.datetime(2025, 3, 3, 1, 2, 3, 4, UTC), None
    expected = {row: '{"c0":"2025-03-03T01:02:03.000004Z","c1":null}'}
    assert (
        evaluate(json_text.to_json_object, ["timestamp", "double"], expected)
        == expected
    )


def test_json_parsing_requires_single_complete_object_matching_schema(spark):
    cases = {'{"a": 1, "b": [2]}': {"a": 1}, "{}": {"a": None}}
    cases |= dict.fromkeys(
        ['{"a": "1"}', '{"a": 1} {}', '[{"a": 1}]', '{"a": 1', "null", "", None]
    )
    df = create_local_df(spark, [(body,) for body in cases], "body string")
    assert (
        dict(collect_tuples(json_text.with_parsed_json(df, "parsed", "body", "a long")))
        == cases
    )
