"""Regularised logistic regressions trained together in shared passes over the data.

MLlib runs one job per fit and iteration. Here each fit yields the next point at which it needs the
loss and gradient, and a single job evaluates those points for all fits on all folds.
"""

from collections import deque
from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from swipesift.modelling.fitted import LinearModel
from swipesift.modelling.sparse_rows import MixedRows, sigmoid
from swipesift.modelling.training_set import (
    Block,
    Passes,
    TrainingSet,
    repartition_across_cores,
)

_ROWS_PER_TASK = 10_000
_LBFGS_HISTORY_SIZE = 20
_MAX_BACKTRACKING_STEPS = 30
_SUFFICIENT_DECREASE = 1e-4


class ElasticNetParams(NamedTuple):
    """Parameters for minimising total loss + l1 * |coefficients| + l2 * coefficients**2 / 2.

    A fit converges when its relative improvement over the last 20 iterations is below `tolerance`.
    """

    l1: float
    l2: float
    max_iterations: int
    tolerance: float


class _WeightedBlock(NamedTuple):
    """The labels, sample weights and features of a block of rows."""

    labels: np.ndarray
    weights: np.ndarray
    inputs: MixedRows


def fit_logistic(
    training_sets: Sequence[TrainingSet], param_grid: Sequence[ElasticNetParams]
) -> dict[tuple[int, int], LinearModel]:
    """Fit a class-balanced model per training set and parameter set, keyed by their indices."""
    class_weights = [
        training_set.counts.balanced_weights() for training_set in training_sets
    ]

    def add_sample_weights(
        set_idx: int, blocks: Iterable[Block]
    ) -> Iterator[_WeightedBlock]:
        for block in blocks:
            sample_weights = np.where(
                block.labels, class_weights[set_idx].fraud, class_weights[set_idx].legit
            )
            yield _WeightedBlock(
                block.labels, sample_weights, MixedRows.of(block.inputs)
            )

    n_inputs = training_sets[0].n_inputs
    gradient_bytes = 8 * (n_inputs + 2)
    with Passes(
        repartition_across_cores(training_sets, _ROWS_PER_TASK),
        add_sample_weights,
        len(param_grid),
    ) as passes:
        moments = passes.totals(partial(_compute_moments, n_inputs), 2 * gradient_bytes)
        fits = {
            (set_idx, param_idx): _fit(
                params, training_set.counts.total, *moments[set_idx, 0]
            )
            for set_idx, training_set in enumerate(training_sets)
            for param_idx, params in enumerate(param_grid)
        }
        pending = {key: next(fit) for key, fit in fits.items()}
        models = {}
        while pending:
            results = passes.totals(
                partial(_compute_gradients_and_losses, pending),
                len(param_grid) * gradient_bytes,
            )
            for key, sums in results.items():
                try:
                    pending[key] = fits[key].send(sums)
                except StopIteration as stop:
                    models[key] = stop.value
                    del pending[key]
    return models


def _compute_moments(
    n_inputs: int, _number: int, state: _WeightedBlock
) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, np.array(
        [state.inputs.input_sums(state.weights, n_inputs, power) for power in (1, 2)]
    )


def _compute_gradients_and_losses(
    asked: dict[tuple[int, int], LinearModel], number: int, state: _WeightedBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the coefficient gradient, intercept gradient and loss per model of set `number`."""
    labels, weights, inputs = state
    for (set_idx, param_idx), model in asked.items():
        if set_idx == number:
            log_odds = (
                inputs.row_sums(model.coefficients, len(labels)) + model.intercept
            )
            residuals = weights * (sigmoid(log_odds) - labels)
            gradient = inputs.input_sums(residuals, len(model.coefficients))
            loss = weights @ np.logaddexp(0, np.where(labels, -log_odds, log_odds))
            yield param_idx, np.append(gradient, [residuals.sum(), loss])


def _fit(
    params: ElasticNetParams,
    total_weight: float,
    sums: np.ndarray,
    sum_squares: np.ndarray,
) -> Generator[LinearModel, np.ndarray, LinearModel]:
    """Optimise with features centred and scaled by curvature, leaving the objective unchanged."""
    means = sums / total_weight
    scatter = np.append(
        np.maximum(sum_squares - sums * means, 1e-9 * sum_squares), total_weight
    )
    is_penalised = np.append(np.ones(len(means)), 0)
    scales = np.sqrt(np.where(scatter > 0, scatter / 4, 1) + params.l2 * is_penalised)
    l2 = params.l2 * is_penalised / scales**2

    def to_model(point: np.ndarray) -> LinearModel:
        unscaled = point / scales
        return LinearModel(unscaled[:-1], float(unscaled[-1] - unscaled[:-1] @ means))

    optimiser = _minimise(params.l1 * is_penalised / scales, params)
    point = next(optimiser)
    while True:
        result = yield to_model(point)
        gradient = np.append(result[:-2] - means * result[-2], result[-2]) / scales
        try:
            point = optimiser.send(
                (result[-1] + l2 @ point**2 / 2, gradient + l2 * point)
            )
        except StopIteration as stop:
            return to_model(stop.value)


def _minimise(
    l1: np.ndarray, params: ElasticNetParams
) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Minimise with OWL-QN (Andrew and Gao, 2007), which reduces to L-BFGS where `l1` is 0.

    Yields points to evaluate. The caller sends back the objective's smooth part and its gradient.
    """
    point = np.zeros(len(l1))
    objective, gradient = yield point
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    objectives = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(params.max_iterations):
        pseudo_gradient = gradient + np.where(
            point, l1 * np.sign(point), -np.clip(gradient, -l1, l1)
        )
        min_improvement = params.tolerance * objective
        is_stationary = (
            pseudo_gradient @ pseudo_gradient <= params.tolerance * min_improvement
        )
        if is_stationary or objectives[0] - objective <= min_improvement:
            break
        objectives.append(objective)
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(l1 > 0) & (point == 0) & (direction * pseudo_gradient >= 0)] = 0
        for n_backtracks in range(_MAX_BACKTRACKING_STEPS):
            trial = point + direction / 2**n_backtracks
            trial[(l1 > 0) & (trial * point < 0)] = 0
            smooth_loss, new_gradient = yield trial
            new_objective = smooth_loss + l1 @ np.abs(trial)
            if new_objective < objective + _SUFFICIENT_DECREASE * min(
                0, pseudo_gradient @ (trial - point)
            ):
                break
        else:
            break
        step = trial - point
        gradient_diff = np.where(step, new_gradient - gradient, 0)
        if step @ gradient_diff > 0:
            history.append((step, gradient_diff, step @ gradient_diff))
        point = trial
        objective = new_objective
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    alphas = []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(step @ vector / curvature)
        vector = vector - alphas[-1] * gradient_diff
    if history:
        _, gradient_diff, curvature = history[-1]
        vector = vector * curvature / (gradient_diff @ gradient_diff)
    for step, gradient_diff, curvature in history:
        vector = vector + (alphas.pop() - gradient_diff @ vector / curvature) * step
    return vector
