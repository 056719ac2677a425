"""URL filtering with explicit allow/block rules and a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Scoring runs
in the JVM and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from millrace.frames import cached, unique_column_name
from millrace.llm.columns import ascii_lower, null_to_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return with_struct_fields(
        df, struct(ascii_lower(host).alias("host"), path.alias("path"))
    )


def _grams(col_name: str) -> Column:
    """Extract character n-grams with boundary markers, each prefixed with the column name.

    Digits are normalized to 0 to avoid overitting to page numbers in small training sets.
    """
    padded = concat(lit("^"), regexp_replace(lower(col_name), "[0-9]", "0"), lit("$"))
    ngrams_by_length = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in NGRAM_LENGTHS
    )
    return transform(
        concat(*ngrams_by_length), lambda ngram: concat(lit(f"{col_name}:"), ngram)
    )


def _with_features(df: DataFrame, features_col: str, num_features: int) -> DataFrame:
    ngrams_col = unique_column_name("_grams", df)
    hashing_tf = HashingTF(
        inputCol=ngrams_col,
        outputCol=features_col,
        numFeatures=num_features,
        binary=True,
    )
    ngrams_df = df.withColumn(ngrams_col, concat(_grams("host"), _grams("path")))
    return hashing_tf.transform(ngrams_df).drop(ngrams_col)


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant probability if training saw fewer than two classes."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return df.withColumn("block_probability", lit(self.constant))
        features_col = unique_column_name("_features", df)
        probability_col = unique_column_name("_chances", df)
        scorer = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        scorer.setRawPredictionCol("").setPredictionCol("")
        scored = scorer.transform(_with_features(df, features_col, scorer.numFeatures))
        probability = vector_to_array(probability_col)[1]
        return scored.withColumn("block_probability", probability).drop(
            features_col, probability_col
        )


def train_url_model(
    labelled_df: DataFrame, num_features: int = 1 << 16, l2_penalty: float = 1e-3
) -> UrlModel:
    """Train an L2-regularized model on a DataFrame with `url` and boolean `blocked` columns.

    Unlabelled rows are ignored, and duplicates are retained. With a single class the model always
    predicts that class; with no labels it allows every URL.
    """
    label = col("blocked").cast("double").alias("label")
    valid_df = labelled_df.select("url", label).dropna(subset="label")
    examples = _with_features(
        _with_host_and_path(valid_df, "url"), "features", num_features
    )
    with cached(examples.select("features", "label")) as train_df:
        block_rate = train_df.agg(avg("label")).first()[0] or 0.0
        if block_rate in (0.0, 1.0):
            return UrlModel(None, block_rate)
        estimator = LogisticRegression(
            regParam=l2_penalty, standardization=False, tol=1e-3
        )
        regression = estimator.fit(train_df)
    # Drop the training summary: it references the SparkSession, which can break task serialization.
    regression._java_obj.setSummary(labelled_df.sparkSession._jvm.scala.Option.empty())
    return UrlModel(regression)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, `rule` and `verdict`.

    The host follows the first `://` and ends at `/`, `?` or `#`; the path ends at `?` or `#`. For a
    null URL or one without `://`, both are empty strings and are scored as such. The longest
    matching rule takes precedence, with ties resolved in favour of blocking. If no rule matches,
    `rule` is null and the URL is blocked when `block_probability >= threshold`.

    All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    host, path = col("host"), col("path")
    rule_results = [
        when(
            rule.fits(host, path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    model_result = struct(
        lit(None).cast("string").alias("rule"), verdict.alias("verdict")
    )
    scored = model.score(_with_host_and_path(df, url_col))
    return with_struct_fields(scored, coalesce(*rule_results, model_result))
