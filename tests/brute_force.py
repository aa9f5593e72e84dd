"""Single-machine reference implementations of the models, slow but easy to verify."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loantide.queries.modelling_sql import HOLDOUT_SIDES
from loantide.scope import PREDICTORS
from tests.support import run_duckdb_query


@dataclass(frozen=True)
class Loans:
    """In-memory loan dataset with ids, labels, a feature matrix and feature names."""

    ids: np.ndarray
    paid: np.ndarray
    x: np.ndarray
    names: tuple[str, ...] = ()

    def __getitem__(self, rows) -> "Loans":
        return Loans(self.ids[rows], self.paid[rows], self.x[rows], self.names)

    def columns_of(self, *predictors: str) -> list[int]:
        """Return the feature column indices for the given predictors."""
        return [
            i for i, name in enumerate(self.names) if name.split("=")[0] in predictors
        ]

    def frame(self, spark: SparkSession, num_partitions: int = 3) -> DataFrame:
        """Convert the loans to a DataFrame with the classifier input schema."""
        table = pa.table(
            {"loan_id": self.ids, "paid": self.paid, "features": self.x.tolist()}
        )
        schema = "loan_id bigint, paid int, features array<double>"
        return spark.createDataFrame(table, schema).repartition(
            num_partitions, "loan_id"
        )


def encode(cases: pa.Table, train: pa.Table | None = None) -> Loans:
    """Dummy-encode string predictors, using the levels in `train` if given, else in `cases`."""
    columns = {}
    for name in (name for name in PREDICTORS if name in cases.column_names):
        values = cases[name].to_pylist()
        if pa.types.is_string(cases[name].type):
            for level in sorted(
                set((cases if train is None else train)[name].to_pylist())
            )[1:]:
                columns[f"{name}={level}"] = [value == level for value in values]
        else:
            columns[name] = values
    x = np.array(list(columns.values()), float).T
    return Loans(
        cases["loan_id"].to_numpy(), cases["paid"].to_numpy(), x, tuple(columns)
    )


def holdout(data_dir: str, repetition: int = 1) -> tuple[Loans, Loans]:
    """Return the train/test split of the loans in `data_dir`, computed with DuckDB."""
    cases = run_duckdb_query(
        f"FROM ({HOLDOUT_SIDES}) WHERE repetition = {repetition}", data_dir
    )
    loans = encode(cases)
    is_train = np.array(cases["side"].to_pylist()) == "train"
    return loans[is_train], loans[~is_train]


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones to the feature matrix."""
    return np.column_stack([np.ones(len(x)), x])


def chance(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the logistic model's predicted probabilities."""
    return np.exp(-np.logaddexp(0, -with_intercept(x) @ coefficients))


def fit_logit(x: np.ndarray, labels: np.ndarray, penalty: float = 0.0) -> tuple:
    """Fit a logit by undamped IRLS and return coefficients, standard errors and log-likelihood."""
    design = with_intercept(x)
    ridge = np.diag([0.0] + [penalty] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        p = chance(x, coefficients)
        information = design.T * (p * (1 - p)) @ design + ridge
        coefficients += np.linalg.solve(
            information, design.T @ (labels - p) - ridge @ coefficients
        )
    log_likelihood = float(np.log(np.where(labels == 1, p, 1 - p)).sum())
    return coefficients, np.sqrt(np.diag(np.linalg.inv(information))), log_likelihood


def fit_squared_hinge(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM coefficients by repeated ridge regression on loans that violate the margin."""
    design, sign = with_intercept(x), 2 * labels - 1
    ridge = np.diag([0.0] + [0.5] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        active = design[is_active := sign * (design @ coefficients) < 1]
        coefficients = np.linalg.solve(
            active.T @ active + ridge, active.T @ sign[is_active]
        )
    return coefficients


def find_nearest_neighbours(
    train: Loans, point: np.ndarray, k: int
) -> list[tuple[float, int, int]]:
    """Return the distance, id and label of the `k` nearest training loans by exhaustive search."""
    distances = np.sqrt(((train.x - point) ** 2).sum(axis=1))
    order = np.lexsort((train.paid, train.ids, distances))[:k]
    return [(float(distances[i]), int(train.ids[i]), int(train.paid[i])) for i in order]


def weighted_gini(labels: np.ndarray) -> float:
    """Return the Gini impurity multiplied by the number of loans."""
    return 2 * labels.sum() * (len(labels) - labels.sum()) / max(len(labels), 1)


def split_gain(labels: np.ndarray, is_left: np.ndarray) -> float:
    """Return the decrease in `weighted_gini` from a split."""
    return (
        weighted_gini(labels)
        - weighted_gini(labels[is_left])
        - weighted_gini(labels[~is_left])
    )


def best_split_gain(loans: Loans, thresholds: list[np.ndarray] | None = None) -> float:
    """Return the highest gain over each feature's `thresholds`, defaulting to all its values."""
    return max(
        split_gain(loans.paid, values <= threshold)
        for feature, values in enumerate(loans.x.T)
        for threshold in (
            np.unique(values) if thresholds is None else thresholds[feature]
        )
    )


def ranking_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of repaid/charged-off pairs ranked correctly, counting ties as half."""
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )
