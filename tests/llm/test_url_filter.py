"""Test the URL filter rules and classifier. All URLs are synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from millrace.frames import create_local_df
from millrace.llm.queries import SITE_RULES, url_verdicts
from millrace.llm.url_filter import UrlModel, UrlRule, classify_urls, train_url_model
from tests.support.tables import collect_tuples

URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://badexample.net/en/x", "badexample.net", "/en/x", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("https://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    (
        "x://É.org/fr/\nhttp://b.net/",
        "É.org",
        "/fr/\nhttp://b.net/",
        "org/fr/",
        "allow",
    ),
    ("http://planet/", "planet", "/", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_urls_df(spark, rows):
    return create_local_df(spark, rows, "url string, blocked boolean").coalesce(1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = create_local_df(
        spark,
        [(i, row[0]) for i, row in enumerate(URL_RULE_CASES)],
        "page_id int, url string",
    )
    result_df = url_verdicts(pages_df, make_urls_df(spark, [])).select(
        "host", "path", "rule", "verdict"
    )
    assert collect_tuples(result_df) == [row[1:] for row in URL_RULE_CASES]


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "b.test", "/"), UrlRule("block", "test", "/ad")]
    result_df = classify_urls(
        make_urls_df(spark, [("http://b.test/ad", None)]), UrlModel(None), rules
    )
    assert result_df.first().verdict == "block"


def test_classifies_unseen_urls_by_character_features(spark, cluttered, invented_words):
    templates = [
        "http://{}casino.test/{}",
        "http://{}.test/warez-{}",
        *["http://{}.test/{}"] * 2,
    ]
    rows = [
        (templates[i % 4].format(*invented_words(2)), i % 4 < 2) for i in range(500)
    ]
    model = train_url_model(
        cluttered(
            make_urls_df(spark, [*rows[:400], rows[0], (None, False), ("x", None)])
        )
    )

    held_out = [
        *rows[400:],
        rows[400],
        (None, False),
        ("http://a.test/" + "é" * 100_000, False),
    ]
    result_df = classify_urls(
        cluttered(make_urls_df(spark, held_out)), model, SITE_RULES
    )
    assert collect_tuples(result_df.selectExpr("verdict = 'block'", "_features")) == [
        (blocked, "mine") for _, blocked in held_out
    ]
    assert classify_urls(make_urls_df(spark, []), model).collect() == []


def test_scoring_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    labelled_df = make_urls_df(
        session, [("http://casino.test/", True), ("http://museum.test/", False)]
    )
    result_df = classify_urls(labelled_df, train_url_model(labelled_df))
    assert collect_tuples(result_df.select("verdict")) == [("block",), ("allow",)]


@pytest.mark.parametrize("blocked", [False, True])
def test_single_class_training_returns_constant_model(spark, blocked):
    assert train_url_model(
        make_urls_df(spark, [("http://a.test/", blocked)])
    ) == UrlModel(None, blocked)
