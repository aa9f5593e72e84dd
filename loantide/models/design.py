"""Design matrix for complete cases: unscaled numeric and dummy-encoded categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from loantide.functions.sql import array, with_expr_columns, identifier, literal
from loantide.operators.modelling import get_available_predictors, select_complete_cases
from loantide.runtime import materialize_with_count

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Feature:
    """A design matrix column: a numeric predictor, or one level of a categorical predictor."""

    predictor: str
    level: str | None = None

    @property
    def name(self) -> str:
        """The feature name, such as `dti` or `sub_grade=B2`."""
        return (
            self.predictor if self.level is None else f"{self.predictor}={self.level}"
        )

    @property
    def value(self) -> str:
        """SQL expression for the feature's value."""
        column = identifier(self.predictor)
        return f"double({column if self.level is None else f'{column} = {literal(self.level)}'})"


@dataclass(frozen=True)
class Encoding:
    """Maps predictors to features, dropping each categorical's first level as the reference."""

    predictors: tuple[str, ...]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, cases: DataFrame, predictors: Sequence[str]) -> "Encoding":
        """Fit an encoding. String predictors are categorical, with levels in code point order."""
        levels = {
            name: []
            for name in predictors
            if isinstance(cases.schema[name].dataType, StringType)
        }
        if levels:
            distinct_levels = cases.unpivot(
                [], list(levels), "predictor", "level"
            ).distinct()
            for predictor, level in sorted(distinct_levels.collect()):
                levels[predictor].append(level)
        return cls(tuple(predictors), levels)

    @cached_property
    def features(self) -> list[Feature]:
        """The ordered features, excluding the intercept, which linear models add themselves."""
        return [
            Feature(name, level)
            for name in self.predictors
            for level in (self.levels[name][1:] if name in self.levels else [None])
        ]

    def positions(self, predictors: Sequence[str]) -> list[int]:
        """Return the indices in the `features` array that belong to the given predictors."""
        return [
            i
            for i, feature in enumerate(self.features)
            if feature.predictor in predictors
        ]

    def knows_levels(self) -> str:
        """Return a SQL predicate for rows whose categorical levels were all seen in `learn`."""
        conditions = (
            f"array_contains({array(map(literal, levels))}, {identifier(name)})"
            for name, levels in self.levels.items()
        )
        return f"({' AND '.join(conditions) or 'true'})"

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `features` array."""
        return with_expr_columns(
            df, features=array(feature.value for feature in self.features)
        )

    def long_form(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per loan and feature, omitting zero dummies. The intercept is feature 0."""
        stack_exprs = [f"'{INTERCEPT}', 0, 1D"]
        feature_no = 1
        for name in self.predictors:
            column = identifier(name)
            if name in self.levels:
                dummy_levels = self.levels[name][1:]
                level_index = f"nullif(int(array_position({array(map(literal, dummy_levels))}, {column})), 0)"
                stack_exprs.append(
                    f"concat({literal(name + '=')}, {column}), {feature_no - 1} + {level_index}, 1D"
                )
                feature_no += len(dummy_levels)
            else:
                stack_exprs.append(f"{literal(name)}, {feature_no}, double({column})")
                feature_no += 1
        stack_sql = f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (feature, feature_no, x)"
        return df.selectExpr("loan_id", stack_sql, "paid").filter(
            "feature_no IS NOT NULL"
        )


@dataclass(frozen=True)
class Design:
    """The materialized complete cases of a modelling table, and their encoding."""

    table: DataFrame
    cases: DataFrame
    row_count: int
    encoding: Encoding

    @classmethod
    def of(
        cls,
        table: DataFrame,
        predictors: Sequence[str] | None = None,
        passthrough_columns: Sequence[str] = (),
    ) -> "Design":
        """Prepare a modelling table for fitting on `predictors` (default: all available).

        `passthrough_columns` are retained in `cases` but are not encoded as features.
        """
        predictors = predictors or get_available_predictors(table)
        # Some input files may have no complete cases, so rebalance by id to avoid partition skew in
        # later passes. Sorting makes seeded fits independent of input order.
        rebalanced = select_complete_cases(table, predictors, passthrough_columns).hint(
            "rebalance", "loan_id"
        )
        cases, row_count = materialize_with_count(
            rebalanced.sortWithinPartitions("loan_id")
        )
        return cls(table, cases, row_count, Encoding.learn(cases, predictors))

    @cached_property
    def encoded(self) -> DataFrame:
        """The complete cases with their `features`."""
        return self.encoding.encode(self.cases)

    @cached_property
    def dropped_rows(self) -> int:
        """The number of modelling table rows dropped because of a missing predictor."""
        return self.table.count() - self.row_count
