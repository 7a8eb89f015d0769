"""Logistic regression and SVMs fitted with Newton's method, batched across hyperparameters and data subsets.

All models minimise ``|w|^2 / 2 + C * sum(weight * loss)`` with balanced class weights and an unpenalised intercept.
Each pass computes the loss, gradient and Hessian for every fit. Newton's method is insensitive to feature scaling and
collinearity, so logistic regression converges in about ten passes. Hessian cost is quadratic in the number of inputs.

The SVM hinge loss is not differentiable, so it is smoothed. The smoothing is then reduced until it is negligible.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from millwright.models.blocks import (
    BLOCK_VALUES,
    Block,
    Blocks,
    Aggregation,
    Search,
    group_row_indices,
)
from millwright.models.examples import Examples
from millwright.models.scorers import (
    IDENTITY_CALIBRATION,
    Calibration,
    FourierMap,
    KernelModel,
    LinearModel,
    Model,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

log = logging.getLogger(__name__)

MAX_ITERATIONS = 3000

# Armijo condition: a step must achieve this fraction of its predicted decrease, allowing for rounding error.
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING = 1e-13
# Each stage reduces the hinge loss smoothing by this factor.
_SHARPENING_FACTOR = 3
# Keeps the calibration finite when the margins separate the classes perfectly.
_CALIBRATION_PENALTY = 1e-6
# Rows with curvature below this are excluded from the Hessian, which only affects the search direction.
_FLATNESS_THRESHOLD = 1e-20
# Minimum row count and tolerance at which float32 rounding error cannot mask a step's improvement.
_SINGLE_ROWS, _SINGLE_TOLERANCE = 2**14, 1e-4


class _Objective(NamedTuple):
    """The per-row loss is ``softness * log(1 + exp((corner - sign * margin) / softness))``, by default the log loss.

    ``inputs`` maps the feature columns to the ``width`` input columns of the linear model.
    """

    groups: Sequence[int] | None
    class_weights: np.ndarray
    inputs: Callable[[np.ndarray], np.ndarray]
    width: int
    corner: float = 0.0
    softness: float = 1.0

    @classmethod
    def balanced(
        cls, examples: Examples, cost: float, inputs: Callable, width: int
    ) -> _Objective:
        weights = examples.balanced_weights()
        return cls(
            examples.groups, cost * np.array([weights[0], weights[1]]), inputs, width
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on unscaled features. Stops once the predicted relative decrease is within ``tolerance``."""

    C: float = 1.0
    tolerance: float = 1e-13
    iterations: int = MAX_ITERATIONS

    def search(
        self, examples: Examples, centre: np.ndarray, seed: int
    ) -> Search[Model]:
        objective = _Objective.balanced(
            examples, self.C, partial(_centre_columns, centre), len(centre)
        )
        point, _ = yield from _minimize(
            objective, self.tolerance, _iteration_budget(self)
        )
        return _build_linear_model(
            examples.features, point, centre, IDENTITY_CALIBRATION
        )


@dataclass(frozen=True)
class LinearSvm:
    """Linear SVM with hinge loss on unscaled features, fitted to within about ``tolerance`` of the optimal objective.

    Margins are calibrated to probabilities by Platt scaling on the training rows (Platt, 1999).
    """

    C: float = 1.0
    tolerance: float = 1e-5
    iterations: int = MAX_ITERATIONS

    def search(
        self, examples: Examples, centre: np.ndarray, seed: int
    ) -> Search[Model]:
        point, calibration = yield from self._calibrated(
            examples, partial(_centre_columns, centre), len(centre)
        )
        return _build_linear_model(examples.features, point, centre, calibration)

    def _calibrated(
        self, examples: Examples, inputs: Callable, width: int
    ) -> Search[tuple[np.ndarray, Calibration]]:
        objective = _Objective.balanced(examples, self.C, inputs, width)._replace(
            corner=1.0
        )
        solve = partial(
            _minimize, tolerance=self.tolerance / 100, budget=_iteration_budget(self)
        )
        point, duality_gap = yield from solve(objective)
        previous = point
        while duality_gap > self.tolerance:
            objective = objective._replace(
                softness=objective.softness / _SHARPENING_FACTOR
            )
            # The optimum is nearly linear in the smoothing parameter, so extrapolate to get a warm start.
            start = point + (point - previous) / _SHARPENING_FACTOR
            previous = point
            point, duality_gap = yield from solve(objective, start=start)
        weights = np.full(2, 1 / (_CALIBRATION_PENALTY * examples.size))
        platt_objective = _Objective(
            examples.groups, weights, partial(_margins, point, inputs), 1
        )
        platt_params, _ = yield from _minimize(
            platt_objective,
            self.tolerance**2,
            _iteration_budget(replace(self, iterations=MAX_ITERATIONS)),
        )
        return point, Calibration(*platt_params.tolist())


@dataclass(frozen=True)
class KernelSvm(LinearSvm):
    """RBF kernel SVM on standardised features, with gamma = 1 / feature count. Fit time is linear in the row count.

    The kernel is approximated with random Fourier features, which are recomputed on each pass instead of being stored.
    ``kernel_error`` bounds the standard error of every kernel value. Halving it takes four times as many components.
    On large datasets, the Fourier features alone are computed in single precision, unless ``tolerance`` is tightened.
    """

    tolerance: float = 1e-4
    kernel_error: float = 0.03

    def search(
        self, examples: Examples, centre: np.ndarray, seed: int
    ) -> Search[Model]:
        sums, _ = yield Aggregation(
            partial(_moment_sums, examples.groups, centre), 2 * len(centre)
        )
        means = centre + sums / examples.size
        sums, sum_squares = yield Aggregation(
            partial(_moment_sums, examples.groups, means), 2 * len(centre)
        )
        variances = (sum_squares - sums**2 / examples.size) / (examples.size - 1)
        gammas = np.divide(
            1 / len(centre), variances, out=np.zeros(len(centre)), where=variances > 0
        )
        mapping = FourierMap.of_radial_kernel(gammas, self.kernel_error, seed)
        transform = partial(_waves, mapping.frequencies, mapping.phases)
        if examples.size >= _SINGLE_ROWS and self.tolerance >= _SINGLE_TOLERANCE:
            stddevs = np.sqrt(np.where(variances > 0, variances, 1))
            phases = (mapping.frequencies @ means + mapping.phases) % math.tau
            projection = np.column_stack(
                [mapping.frequencies * stddevs, phases]
            ).astype(np.float32)
            transform = partial(_fourier_features_float32, projection, means, stddevs)
        point, calibration = yield from self._calibrated(
            examples, transform, len(mapping.phases)
        )
        names = [f"wave_{index}" for index in range(len(mapping.phases))]
        return KernelModel(
            examples.features,
            mapping,
            _build_linear_model(names, point, np.zeros(len(names)), calibration),
        )


def fit_linear(
    blocks: Blocks, fits: Sequence[tuple[Examples, Logistic | LinearSvm]], seed: int
) -> list[Model]:
    """Fit one model per ``(subset, estimator)`` pair, sharing passes over the blocks."""
    # Centre the features on a typical row for numerical stability. The choice of centre does not affect the optimum.
    [centre] = blocks.ask(
        Aggregation(_median_row, len(fits[0][0].features), np.minimum)
    )
    return blocks.run(
        estimator.search(examples, centre, seed) for examples, estimator in fits
    )


def _iteration_budget(estimator: Logistic | LinearSvm) -> Iterator[int]:
    yield from range(estimator.iterations)
    log.warning(
        "%s did not converge in %d iterations",
        type(estimator).__name__,
        estimator.iterations,
    )


def _minimize(
    objective: _Objective,
    tolerance: float,
    budget: Iterator[int],
    start: np.ndarray | None = None,
) -> Search[tuple[np.ndarray, float]]:
    """Return the optimum (coefficients followed by the intercept) and the hinge loss duality gap at that point.

    The gap is relative to the objective. If the iteration budget runs out, return the best point so far and a zero gap.
    """
    penalty = np.append(np.ones(objective.width), 0)
    point = np.zeros(len(penalty)) if start is None else start
    step = np.zeros(len(penalty))
    best_loss, predicted_decrease = math.inf, 0.0
    for _ in budget:
        candidate = point + step
        max_loss = (
            best_loss * (1 + _ROUNDING) - _SUFFICIENT_DECREASE * predicted_decrease
        )
        compute_derivatives = partial(_derivatives, objective, candidate)
        evaluate_step = partial(_newton_step, penalty, candidate, max_loss)
        result = yield Aggregation(
            compute_derivatives, (len(point) + 1) ** 2, finish=evaluate_step
        )
        if not len(result):
            step = step / 2
            predicted_decrease = predicted_decrease / 2
            continue
        point, (best_loss, duality_gap, predicted_decrease), step = (
            candidate,
            result[:3],
            result[3:],
        )
        if not len(step):
            raise OverflowError("A feature is too large to be squared")
        if predicted_decrease <= tolerance * best_loss:
            return point, duality_gap / best_loss
    return point, 0.0


def _newton_step(
    penalty: np.ndarray, point: np.ndarray, enough: float, sums: np.ndarray
) -> np.ndarray:
    """Return the objective, duality gap, predicted decrease and Newton step, to avoid collecting the Hessian.

    The result is empty if the objective exceeds the threshold ``enough``, and omits the step if the Hessian overflowed.
    """
    loss = sums[-1, -1] + penalty @ point**2 / 2
    gradient = sums[-1, :-1] + penalty * point
    if not loss <= enough:
        return np.zeros(0)
    if not np.isfinite(sums[:-1, :-1]).all():
        return np.array([loss, sums[0, -1], math.inf])
    step = -_solve_preconditioned(
        sums[:-1, :-1] + np.diag(penalty + _FLATNESS_THRESHOLD), gradient
    )
    return np.append([loss, sums[0, -1], -step @ gradient], step)


def _solve_preconditioned(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the system with Jacobi preconditioning, since feature scales may differ by many orders of magnitude."""
    scale = 1 / np.sqrt(hessian.diagonal())
    scaled_hessian = (
        hessian * scale * scale[:, None]
        + np.eye(len(scale)) * len(scale) * np.finfo(float).eps
    )
    return scale * np.linalg.solve(scaled_hessian, scale * gradient)


def _build_linear_model(
    names: Sequence[str],
    point: np.ndarray,
    centre: np.ndarray,
    calibration: Calibration,
) -> LinearModel:
    return LinearModel(
        names, point[:-1].tolist(), float(point[-1] - point[:-1] @ centre), calibration
    )


def _median_row(block: Block) -> np.ndarray:
    return np.median(block.columns, axis=1)


def _centre_columns(centre: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return columns - centre[:, None]


def _margins(
    point: np.ndarray, inputs: Callable[[np.ndarray], np.ndarray], columns: np.ndarray
) -> np.ndarray:
    return point[None, :-1] @ inputs(columns) + point[-1]


def _waves(
    frequencies: np.ndarray, phases: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return math.sqrt(2 / len(phases)) * np.cos(frequencies @ columns + phases[:, None])


def _fourier_features_float32(
    terms: np.ndarray, means: np.ndarray, spreads: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute Fourier features in float32. Standardising first keeps the angles small, which preserves precision."""
    angles = terms @ np.vstack(
        [_centre_columns(means, columns) / spreads[:, None], np.ones(columns.shape[1])],
        dtype="f4",
    )
    return np.multiply(
        np.cos(angles, out=angles), math.sqrt(2 / len(terms)), out=angles
    )


def _moment_sums(
    groups: Sequence[int] | None, centre: np.ndarray, block: Block
) -> np.ndarray:
    deviations = _centre_columns(
        centre, block.columns.take(group_row_indices(block, groups), axis=1)
    )
    return np.stack([deviations.sum(axis=1), np.square(deviations).sum(axis=1)])


def _derivatives(objective: _Objective, point: np.ndarray, block: Block) -> np.ndarray:
    """Return the weighted loss Hessian, with an extra row for the gradient and loss, and the duality gap at [0, -1]."""
    sums = np.zeros((len(point) + 1, len(point) + 1))
    subset_indices = group_row_indices(block, objective.groups)
    for indices in np.array_split(
        subset_indices, 1 + len(subset_indices) * len(point) // (2 * BLOCK_VALUES)
    ):
        inputs = np.vstack(
            [
                objective.inputs(block.columns.take(indices, axis=1)),
                np.ones(len(indices)),
            ]
        )
        signs = 2.0 * block.labels[indices] - 1
        weights = objective.class_weights[block.labels[indices]]
        margin_violations = objective.corner - signs * (point @ inputs)
        losses = np.logaddexp(0, margin_violations / objective.softness)
        slopes = -np.expm1(-losses)
        sums[-1] += np.append(
            inputs @ (-signs * weights * slopes), objective.softness * weights @ losses
        )
        sums[0, -1] += weights @ (
            ((margin_violations > 0) - slopes) * margin_violations
        )
        curvatures = weights * slopes * np.exp(-losses) / objective.softness
        active_inputs = inputs.compress(curvatures > _FLATNESS_THRESHOLD, axis=1)
        active_inputs *= np.sqrt(curvatures[curvatures > _FLATNESS_THRESHOLD])
        sums[:-1, :-1] += active_inputs @ active_inputs.T
    return sums
