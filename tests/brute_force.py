"""Brute-force, in-memory reference implementations of the models."""

import numpy as np
import pandas as pd

from tests.compare import sql_result
from tillcast.plans.features.training_sets import model_feature_sets
from tillcast.schema import FEATURE_SETS, HOUR, STORE


def load_labelled_history(source: str) -> pd.DataFrame:
    """Load the labelled hourly rows with all features and their chain-wide `fold`, sorted by store and hour."""
    feature_sets_df = (
        sql_result(model_feature_sets, source)
        .to_pandas()
        .sort_values([STORE, HOUR], ignore_index=True)
    )
    features_df = pd.DataFrame(
        np.stack(feature_sets_df["all_lags"]), columns=FEATURE_SETS["all_lags"]
    )
    history_df = pd.concat(
        [feature_sets_df[[STORE, HOUR, "target"]], features_df], axis=1
    )
    return history_df.assign(fold=assign_test_folds(history_df[HOUR]))


def assign_test_folds(hours: pd.Series) -> np.ndarray:
    """Return the test fold for each hour, or 0 for training-only hours."""
    distinct_hours = np.unique(hours)
    fold_size = len(distinct_hours) // 6
    return np.searchsorted(
        distinct_hours[len(distinct_hours) - 5 * fold_size :: fold_size], hours, "right"
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def training_mean_rmse(df: pd.DataFrame, folds=range(1, 6)) -> float:
    errors = [
        df.target[df.fold == fold] - df.target[df.fold < fold].mean() for fold in folds
    ]
    return rmse(np.concatenate(errors))


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float = 0.1, l1_ratio: float = 0.5
) -> tuple[float, np.ndarray]:
    """Fit an elastic net by running ADMM to convergence, and return the intercept and weights."""
    centred = x - x.mean(axis=0)
    n_features = x.shape[1]
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    hessian = centred.T @ centred / len(y) + l2 * np.eye(n_features)
    rho = np.sqrt(np.diag(hessian))
    inverse = np.linalg.inv(hessian + np.diag(rho))
    xy_cov = centred.T @ (y - y.mean()) / len(y)
    weights = np.zeros(n_features)
    dual = np.zeros(n_features)
    for _ in range(200_000):
        ridge_weights = inverse @ (xy_cov + rho * (weights - dual))
        sparse_weights = np.sign(ridge_weights + dual) * np.maximum(
            np.abs(ridge_weights + dual) - l1 / rho, 0
        )
        max_residual = max(
            np.abs(sparse_weights - weights).max(),
            np.abs(ridge_weights - sparse_weights).max(),
        )
        weights = sparse_weights
        dual = dual + ridge_weights - sparse_weights
        if max_residual < 1e-12:
            break
    return y.mean() - x.mean(axis=0) @ weights, weights


def elastic_net_predictions(df: pd.DataFrame, features, **penalties) -> pd.DataFrame:
    """Fit an elastic net per fold and return the test rows with out-of-fold `predicted` and `error` columns."""
    fold_results = []
    for fold in range(1, 6):
        train = df[df.fold < fold]
        test = df[df.fold == fold]
        intercept, weights = fit_elastic_net(
            train[list(features)].to_numpy(), train.target.to_numpy(float), **penalties
        )
        predicted = intercept + test[list(features)].to_numpy() @ weights
        fold_results.append(
            test.assign(predicted=predicted, error=test.target - predicted)
        )
    return pd.concat(fold_results)


def boosted_training_predictions(x: np.ndarray, y: np.ndarray, params) -> np.ndarray:
    """Return training predictions from gradient boosting with exact greedy splits and no row subsampling."""

    def soft_threshold_sum(residuals: np.ndarray) -> float:
        return np.sign(residuals.sum()) * max(abs(residuals.sum()) - params.leaf_l1, 0)

    def score_leaf(residuals: np.ndarray) -> float:
        return soft_threshold_sum(residuals) ** 2 / (len(residuals) + params.leaf_l2)

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, columns: np.ndarray, depth: int
    ) -> None:
        best_gain, best_children = 0, None
        for column in columns if depth else ():
            for threshold in np.unique(x[rows, column]):
                children = (
                    rows[x[rows, column] < threshold],
                    rows[x[rows, column] >= threshold],
                )
                gain = sum(
                    score_leaf(residuals[child]) for child in children
                ) - score_leaf(residuals[rows])
                if min(map(len, children)) >= params.min_leaf_rows and gain > best_gain:
                    best_gain, best_children = gain, children
        if best_children is None:
            predictions[rows] += (
                params.rate
                * soft_threshold_sum(residuals[rows])
                / (len(rows) + params.leaf_l2)
            )
        for child in best_children or ():
            grow_tree(child, residuals, columns, depth - 1)

    predictions = np.full(len(y), y.mean())
    for tree_columns in params.columns_by_tree(x.shape[1]):
        grow_tree(np.arange(len(y)), y - predictions, tree_columns, params.depth)
    return predictions
