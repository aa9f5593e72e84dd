"""Individual classifiers, trained on the first holdout split and applied to its test loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.sql import array
from loantide.models import neighbours
from loantide.models.design import Design
from loantide.models.evaluation import Classifier
from loantide.models.forest import RandomForest
from loantide.models.holdout import HashSplit, generate_splits
from loantide.models.linear import LogisticClassifier, SupportVectorClassifier
from loantide.models.metrics import calibration
from loantide.models.scoring import score_loans
from loantide.models.search import NEIGHBOUR_COUNTS
from loantide.models.tree import DecisionTree, feature_importance
from loantide.operators.loans import filter_current_loans
from loantide.operators.modelling import modelling_table
from loantide.plans.ingest import build_loan_stage
from loantide.queries.modelling import build_design, state_month_context
from loantide.runtime import create_small_dataframe
from loantide.scope import SEED
from loantide.sources.tables import read_table


def logistic_classifier(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Predict each test loan's repayment probability with regularised logistic regression."""
    return _predict_holdout(
        spark, data_dir, LogisticClassifier(c), "probability double"
    )


def logistic_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Compare the logistic classifier's test predictions with observed repayment rates per bin."""
    return calibration(logistic_classifier(spark, data_dir), num_bins)


def linear_svc_classifier(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Return the linear support-vector classifier's margin for each test loan."""
    return _predict_holdout(
        spark, data_dir, SupportVectorClassifier(c), "margin double"
    )


def random_forest_classifier(
    spark: SparkSession,
    data_dir: str,
    num_trees: int = 100,
    max_depth: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Predict each test loan's repayment probability with a random forest of shallow trees."""
    return _predict_holdout(
        spark, data_dir, RandomForest(num_trees, max_depth, seed), "probability double"
    )


def decision_tree_classifier(
    spark: SparkSession,
    data_dir: str,
    min_split: int = 50,
    max_depth: int | None = None,
) -> DataFrame:
    """Return each test loan's decision tree leaf and that leaf's repayment rate."""
    leaf_schema = "leaf_id bigint, leaf_rows bigint, probability double"
    return _predict_holdout(
        spark, data_dir, DecisionTree(min_split, max_depth), leaf_schema
    )


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, min_split: int = 50, max_depth: int | None = 10
) -> DataFrame:
    """Fit a decision tree and return its node table, for inspecting split rules and size limits."""
    design, split = _build_design_and_split(spark, data_dir)
    model = DecisionTree(min_split, max_depth).fit(split.train(design.encoded))
    return model.node_table([feature.name for feature in design.encoding.features])


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the tree fitted by `decision_tree_nodes`."""
    return feature_importance(decision_tree_nodes(spark, data_dir))


def knn_classifier(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Classify each test loan by exact k-NN majority vote, using one search for all `k_values`."""
    knn_results = _find_neighbours(
        spark, data_dir, neighbours.NearestNeighbours(max(k_values))
    )
    return knn_results.selectExpr(
        "*", f"explode({array(map(str, k_values))}) AS k"
    ).selectExpr(
        "loan_id",
        "k",
        "paid",
        f"{neighbours.votes('k')} AS votes",
        f"{neighbours.majority('k')} AS predicted",
        "element_at(neighbours, least(k, size(neighbours))).distance AS radius",
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 50, min_recall: float = 0.9
) -> DataFrame:
    """Find each test loan's approximate `k` nearest training loans, with recall >= `min_recall`."""
    knn_results = _find_neighbours(
        spark, data_dir, neighbours.NearestNeighbours(k, min_recall)
    )
    return knn_results.selectExpr(
        "loan_id", "posexplode(neighbours) AS (position, near)"
    ).selectExpr(
        "loan_id",
        "position + 1 AS neighbour_rank",
        "near.neighbour_id",
        "near.distance",
        "near.neighbour_paid",
    )


def score_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open loan's logistic repayment probability, or the reason it can't be scored."""
    loans = read_table(spark, data_dir, "loans")
    context = state_month_context(spark, data_dir)
    design = Design.of(modelling_table(build_loan_stage(loans), context))
    (split,) = generate_splits(design.cases)
    model = (
        LogisticClassifier().fit(split.train(design.encoded)) if split.can_fit else None
    )
    return score_loans(filter_current_loans(loans), context, design.encoding, model)


def _build_design_and_split(
    spark: SparkSession, data_dir: str
) -> tuple[Design, HashSplit]:
    design = build_design(spark, data_dir)
    return design, generate_splits(design.cases)[0]


def _predict_holdout(
    spark: SparkSession, data_dir: str, classifier: Classifier, score_schema: str
) -> DataFrame:
    """Return each test loan's label, `score_schema` columns and prediction.

    The result is empty if either class is missing from the training set.
    """
    design, split = _build_design_and_split(spark, data_dir)
    empty_result = create_small_dataframe(
        spark, [], f"loan_id bigint, paid int, {score_schema}, predicted int"
    )
    if not split.can_fit:
        return empty_result
    model = classifier.fit(split.train(design.encoded))
    return model.transform(split.test(design.encoded)).select(empty_result.columns)


def _find_neighbours(
    spark: SparkSession, data_dir: str, estimator: neighbours.NearestNeighbours
) -> DataFrame:
    design, split = _build_design_and_split(spark, data_dir)
    samples = design.encoded.select("loan_id", "paid", "features")
    return (
        estimator.fit(split.train(samples))
        .transform(split.test(samples))
        .filter("size(neighbours) > 0")
    )
