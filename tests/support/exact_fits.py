"""In-memory NumPy regressions used as reference implementations for the distributed models."""

import numpy as np
import pandas as pd


def _fit_design_encoder(train_df, numeric_cols, categorical_cols):
    """Fit a feature encoding on `train_df` and return a function that builds a design matrix."""
    values = train_df[list(numeric_cols)].astype(float)
    means = values.mean().fillna(0)
    scales = values.std().where(values.nunique() > 1, np.inf)
    levels = {
        name: train_df[name].map(repr).value_counts().index[1:]
        for name in categorical_cols
    }

    def encode(df):
        scaled = (
            ((df[list(numeric_cols)].astype(float) - means) / scales)
            .fillna(0)
            .to_numpy()
        )
        categories = {name: df[name].map(repr) for name in categorical_cols}
        dummies = [
            categories[name] == level
            for name in categorical_cols
            for level in levels[name]
        ]
        return np.column_stack([np.ones(len(df)), scaled, *dummies]).astype(float)

    return encode


def fit_least_squares(
    train_df, label_col, numeric_cols, categorical_cols=(), ridge=0.0
):
    """Fit a linear regression and return its prediction function."""
    train_df = train_df.dropna(subset=[label_col])
    encode = _fit_design_encoder(train_df, numeric_cols, categorical_cols)
    features = encode(train_df)
    penalty = np.sqrt(ridge * (len(features) - 1)) * np.eye(features.shape[1])[1:]
    target = np.append(train_df[label_col].to_numpy(float), np.zeros(len(penalty)))
    weights = np.linalg.lstsq(np.vstack([features, penalty]), target, rcond=1e-9)[0]
    return lambda df: encode(df) @ weights


def _sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def logistic(train_df, label_col, numeric_cols, categorical_cols=()):
    """Fit a logistic regression and return a function that predicts probabilities."""
    train_df = train_df.dropna(subset=[label_col])
    encode = _fit_design_encoder(train_df, numeric_cols, categorical_cols)
    features = encode(train_df)
    target = train_df[label_col].to_numpy(float)

    def compute_loss(candidate_weights):
        logits = features @ candidate_weights
        return np.mean(np.logaddexp(0, logits) - target * logits)

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (target - probs))
        while compute_loss(weights + step) > compute_loss(weights) + 1e-14:
            step /= 2
        weights += step
    return lambda df: _sigmoid(encode(df) @ weights)


def log_loss(labels, probs):
    likelihood = np.where(np.asarray(labels, float) == 1, probs, 1 - np.asarray(probs))
    return -np.log(np.maximum(likelihood, 1e-15)).mean()


def roc_auc(labels, scores):
    """Return the probability that a positive scores above a negative, counting ties as 0.5."""
    is_positive = np.asarray(labels, float) == 1
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank().to_numpy()[is_positive].sum()
    return (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def mean_squared_error(actual, predicted):
    return float(np.mean(np.square(np.asarray(actual, float) - np.asarray(predicted))))
