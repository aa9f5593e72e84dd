"""Adapters that expose MLlib estimators through this library's classifier interface."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from loantide.functions.sql import with_expr_columns


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model whose `prediction` is a label or a repayment probability."""

    model: Transformer

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction as `probability`, and a `predicted` label that is 1 above 0.5."""
        scored = self.model.transform(
            _with_vector(with_expr_columns(df, feature_array="features"))
        )
        return with_expr_columns(
            scored,
            features="feature_array",
            probability="prediction",
            predicted="int(prediction > 0.5)",
        ).drop("feature_array", "prediction")


@dataclass(frozen=True)
class MllibClassifier:
    """Wraps an MLlib estimator or pipeline that uses the default `features` and `label` columns."""

    estimator: Estimator

    def fit(self, train_df: DataFrame) -> MllibModel:
        """Fit the estimator with `paid` as its label."""
        return MllibModel(
            self.estimator.fit(
                _with_vector(with_expr_columns(train_df, label="double(paid)"))
            )
        )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
