"""Newton's method for linear models, with one Spark pass per iteration for any number of models.

The study's features are unscaled and differ by six orders of magnitude. Gradient methods need
hundreds of passes on such data. Newton's method is scale-invariant and needs about six, and its
final Hessian gives the standard errors.
"""

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from loantide.models.blocks import Block, reduce_blocks

MAX_PASSES = 100

# Convergence tolerance on the relative change in any feature's contribution to any loan's margin.
# Standard errors are computed before the final step, so this also bounds their error.
_TOLERANCE = 1e-9
# A Hessian scaled to a unit diagonal is numerically singular if an eigenvalue is below this.
_SINGULAR_TOLERANCE = 1e-12
# Relative increases in the objective below this are floating-point noise from summation order.
_SUMMATION_TOLERANCE = 1e-11


class ConvergenceError(RuntimeError):
    """The solver reached `MAX_PASSES` without converging or showing that no optimum exists."""


@dataclass(frozen=True)
class Loss:
    """A convex loss function of the margin. The margin is positive for correctly classified loans.

    A total loss below `on_the_boundary`, one loan's loss at zero margin, implies perfect separation.
    """

    value_slope_curvature: Callable[
        [np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]
    best_intercept: Callable[[float], float]
    on_the_boundary: float


def _logistic_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(-np.abs(margin))
    min_class_prob = odds / (1 + odds)
    error_prob = np.where(margin > 0, min_class_prob, 1 - min_class_prob)
    return (
        np.log1p(odds) - np.minimum(margin, 0),
        -error_prob,
        min_class_prob * (1 - min_class_prob),
    )


def _squared_hinge_loss(
    margin: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margin, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


LOGISTIC = Loss(
    _logistic_loss, lambda paid_rate: np.log(paid_rate / (1 - paid_rate)), np.log(2)
)
SQUARED_HINGE = Loss(_squared_hinge_loss, lambda paid_rate: 2 * paid_rate - 1, 1.0)


@dataclass(frozen=True)
class Problem:
    """An L2-regularised objective on a feature subset: total loss + `penalty` * ||slopes||^2 / 2."""

    columns: Sequence[int]
    loss: Loss = LOGISTIC
    penalty: float = 0.0


@dataclass(frozen=True)
class Solution:
    """The intercept and slopes in original feature units, and the inverse Hessian at that point."""

    coefficients: np.ndarray
    covariance: np.ndarray
    objective: float
    converged: bool


@dataclass(frozen=True)
class FeatureSummary:
    """Row counts and each feature's sum, minimum and maximum. The first axis is the label."""

    rows: np.ndarray
    totals: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def summarise_features(examples: DataFrame) -> FeatureSummary | None:
    """Summarise rows or blocks of `paid` and `features` in one pass; return None if empty."""

    def summarise_block(block: Block) -> tuple[np.ndarray, ...]:
        indices_by_label = [
            np.flatnonzero(block.others["paid"] == label) for label in (0, 1)
        ]
        features_by_label = [
            [column[indices].astype(float) for column in block.features]
            for indices in indices_by_label
        ]
        return (
            np.array([len(indices) for indices in indices_by_label]),
            np.array(
                [
                    [column.sum() for column in features]
                    for features in features_by_label
                ]
            ),
            np.array(
                [
                    [column.min(initial=np.inf) for column in features]
                    for features in features_by_label
                ]
            ),
            np.array(
                [
                    [column.max(initial=-np.inf) for column in features]
                    for features in features_by_label
                ]
            ),
        )

    def merge(a: tuple, b: tuple) -> tuple[np.ndarray, ...]:
        return a[0] + b[0], a[1] + b[1], np.minimum(a[2], b[2]), np.maximum(a[3], b[3])

    merged = reduce_blocks(examples, summarise_block, merge)
    return None if merged is None else FeatureSummary(*merged)


def minimise(
    examples: DataFrame, summary: FeatureSummary, problems: Sequence[Problem]
) -> list[Solution]:
    """Solve all problems in shared passes. `examples` must have both classes and should be cached.

    If a solution's `converged` is False, no unique finite optimum exists in floating point.
    Reaching `MAX_PASSES` is inconclusive and raises `ConvergenceError` instead.
    """
    solvers = dict(enumerate(_newton_search(problem, summary) for problem in problems))
    points = {problem_id: next(solver) for problem_id, solver in solvers.items()}
    solutions = {}
    while points:
        requests = {
            problem_id: (problems[problem_id], *point)
            for problem_id, point in points.items()
        }
        results = reduce_blocks(
            examples, partial(_compute_derivatives, requests), _add_derivatives
        )
        points = {}
        for problem_id, derivatives in results.items():
            try:
                points[problem_id] = solvers[problem_id].send(derivatives)
            except StopIteration as stop:
                solutions[problem_id] = stop.value
    return [solutions[problem_id] for problem_id in solvers]


def _compute_derivatives(requests: dict, block: Block) -> dict:
    """Compute the block's loss, gradient and Hessian on centred features for each request."""
    sign = 2.0 * block.others["paid"] - 1
    results = {}
    for problem_id, (problem, coefficients, centre) in requests.items():
        centred = np.empty((len(coefficients), len(sign)))
        centred[0] = 1
        for row, column, offset in zip(
            centred[1:], problem.columns, centre, strict=True
        ):
            np.subtract(block.features[column], offset, out=row)
        margin = sign * (coefficients @ centred)
        value, slope, curvature = problem.loss.value_slope_curvature(margin)
        gradient = centred @ (sign * slope)
        centred *= np.sqrt(curvature)
        results[problem_id] = (value.sum(), gradient, centred @ centred.T)
    return results


def _add_derivatives(a: dict, b: dict) -> dict:
    return {
        problem_id: tuple(map(np.add, a[problem_id], b[problem_id])) for problem_id in a
    }


def _newton_search(
    problem: Problem, summary: FeatureSummary
) -> Generator[tuple, tuple, Solution]:
    """Run damped Newton steps, yielding (centred coefficients, centre) and receiving derivatives."""
    columns = problem.columns
    row_count = summary.rows.sum()
    centre = summary.totals.sum(axis=0)[columns] / row_count
    feature_ranges = np.append(
        1.0, (summary.highs.max(axis=0) - summary.lows.min(axis=0))[columns]
    )
    ridge = np.append(0.0, np.full(len(columns), problem.penalty))
    best_point = np.append(
        problem.loss.best_intercept(summary.rows[1] / row_count), np.zeros(len(columns))
    )
    step = np.zeros_like(best_point)
    inverse_hessian = np.full((len(best_point), len(best_point)), np.nan)
    best_objective = np.inf

    for _ in range(MAX_PASSES):
        point = best_point + step
        loss, gradient, hessian = yield point, centre
        objective = loss + ridge @ point**2 / 2
        gradient = gradient + ridge * point
        hessian = hessian + np.diag(ridge)
        if not np.isfinite(hessian).all():
            break
        if objective > best_objective * (1 + _SUMMATION_TOLERANCE):
            step = _backtrack_step(step, gradient, hessian)
            continue
        best_point, best_objective = point, objective
        inverse_hessian, is_singular = _invert_hessian(hessian)
        if not problem.penalty and (is_singular or loss < problem.loss.on_the_boundary):
            break
        step = -inverse_hessian @ gradient
        if np.all(
            np.abs(step) * feature_ranges
            <= _TOLERANCE * np.maximum(1, np.abs(best_point) * feature_ranges)
        ):
            return _uncentre_solution(
                best_point + step,
                inverse_hessian,
                centre,
                best_objective,
                converged=True,
            )
        if hessian[0, 0]:
            # Recentre on the curvature-weighted mean so outliers don't make the Hessian ill-conditioned.
            previous_centre = centre
            centre = centre + hessian[0, 1:] / hessian[0, 0]
            best_point[0] += best_point[1:] @ (centre - previous_centre)
            step[0] += step[1:] @ (centre - previous_centre)
    else:
        raise ConvergenceError(f"the optimum wasn't reached in {MAX_PASSES} passes")
    return _uncentre_solution(
        best_point, inverse_hessian, centre, best_objective, converged=False
    )


def _backtrack_step(
    step: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Halve a step that overshot, or shrink it further based on the derivatives at its endpoint."""
    slope = gradient @ step
    curvature = step @ hessian @ step
    return step * (1 - slope / curvature if curvature / 2 < slope < curvature else 0.5)


def _uncentre_solution(
    point: np.ndarray,
    inverse_hessian: np.ndarray,
    centre: np.ndarray,
    objective: float,
    converged: bool,
) -> Solution:
    transform = np.eye(len(point))
    transform[0, 1:] = -centre
    return Solution(
        transform @ point,
        transform @ inverse_hessian @ transform.T,
        float(objective),
        converged,
    )


def _invert_hessian(hessian: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the inverse Hessian, clamping near-zero eigenvalues, and whether it was singular."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    scale_matrix = np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / scale_matrix)
    return (
        eigenvectors / np.maximum(eigenvalues, _SINGULAR_TOLERANCE)
    ) @ eigenvectors.T / scale_matrix, eigenvalues[0] < _SINGULAR_TOLERANCE
