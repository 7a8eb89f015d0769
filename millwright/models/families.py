"""Model families with their hyperparameters and default search grids."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from millwright.models.blocks import Blocks, CachedBlocks
from millwright.models.examples import Examples
from millwright.models.linear import KernelSvm, LinearSvm, Logistic, fit_linear
from millwright.models.scorers import Model
from millwright.models.trees.boosting import (
    DepthwiseBoosting,
    ExactBoosting,
    LeafwiseBoosting,
    fit_boosting,
)
from millwright.models.trees.forest import Forest, fit_forests
from millwright.operators.splitting import SEED

Settings = Mapping[str, Any]
Grid = Mapping[str, Sequence[Any]]
Fitter = Callable[[Sequence[tuple[Examples, Settings]]], list[Model]]


@dataclass(frozen=True)
class ModelFamily:
    """A model family's hyperparameter dataclass, batch fit function and default search grid."""

    method: type
    fit_together: Callable[[Blocks, Sequence[tuple[Examples, Any]], int], list[Model]]
    grid: Grid

    @property
    def defaults(self) -> Settings:
        return asdict(self.method())

    def fit(
        self, examples: Examples, settings: Settings | None = None, seed: int = SEED
    ) -> Model:
        examples.require_per_class(1)
        with self.fitter(examples, seed) as fit_batch:
            return fit_batch([(examples, settings or {})])[0]

    @contextmanager
    def fitter(self, dataset: Examples, seed: int = SEED) -> Iterator[Fitter]:
        """Yield a function that fits one model per ``(subset, settings)`` pair. Each subset must contain both classes.

        All fits share one cached copy of ``dataset``, and fits in the same call also share their passes over it.
        """

        def fit_batch(fits: Sequence[tuple[Examples, Settings]]) -> list[Model]:
            return self.fit_together(
                blocks,
                [(examples, self.method(**settings)) for examples, settings in fits],
                seed,
            )

        with CachedBlocks.of(dataset) as blocks:
            yield fit_batch

    def candidates(self, grid: Grid | None = None) -> list[Settings]:
        grid = self.grid if grid is None else grid
        return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


_RATES = {"learning_rate": (0.05, 0.1)}
_DEPTHS = {"max_depth": (3, 5)}
_SAMPLING_GRID = {"row_sampling": (0.8, 1.0), "feature_sampling": (0.8, 1.0)}

MODEL_FAMILIES = {
    "logistic_regression": ModelFamily(Logistic, fit_linear, {"C": (0.1, 1.0, 10.0)}),
    "random_forest": ModelFamily(
        Forest, fit_forests, {"max_depth": (10, 20, None), "min_samples_split": (2, 5)}
    ),
    "gradient_boosting": ModelFamily(ExactBoosting, fit_boosting, _RATES | _DEPTHS),
    "linear_svm": ModelFamily(LinearSvm, fit_linear, {"C": (1.0, 2.0)}),
    "kernel_svm": ModelFamily(KernelSvm, fit_linear, {"C": (1.0, 2.0)}),
    "weighted_boosting": ModelFamily(
        DepthwiseBoosting, fit_boosting, _RATES | _DEPTHS | _SAMPLING_GRID
    ),
    "leaf_limited_boosting": ModelFamily(
        LeafwiseBoosting, fit_boosting, _RATES | {"max_leaves": (31, 63)}
    ),
}
