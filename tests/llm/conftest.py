"""Fixtures for the corpus operators."""

import random

import pyarrow.parquet as pq
import pytest

from millrace.frames import create_local_df
from millrace.operators import joins
from tests.support.plans import settings

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    _key _choice _bucket _number _grams _features _chances count term position bucket label block
    signature component_id ids score kept spans window section turns shard host rule""".split()


@pytest.fixture(scope="session")
def given(small_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def documents(spark):
    """Return a function that builds a documents DataFrame from `(doc_id, text)` pairs."""

    def build(pairs):
        rows = [(doc_id, text, None, None, None) for doc_id, text in pairs]
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        return create_local_df(spark, rows, schema).coalesce(2)

    return build


@pytest.fixture
def cluttered():
    """Return a function that adds columns with colliding names, plus one with a dotted name."""
    return lambda df: df.selectExpr(
        "*", *(f"'mine' AS `{n}`" for n in [*CLASHING_NAMES, "a.b"])
    )


@pytest.fixture
def invented_words():
    """Return a function that generates `n` random words, with duplicates very unlikely."""
    rng = random.Random(0)
    return lambda n: [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)
    ]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "HOT_ROWS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
