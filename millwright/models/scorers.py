"""Fitted models that score any DataFrame by matching its columns to the model's features by name."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql_text import number
from millwright.functions.statistics import logistic
from millwright.operators.frames import union_by_name
from millwright.operators.matrices import from_matrix, map_vectors, to_matrix
from millwright.operators.risk import ALARM_THRESHOLD, rescaled_margin, with_alarm
from millwright.operators.training_data import aligned_features, candidate_features
from millwright.schemas import LABEL, PROBABILITY
from millwright.session import run_concurrently
from millwright.workspace import checkpoint

MARGIN = "margin"

# With more terms than this, the generated code is too large for the JVM to compile.
_MAX_SQL_TERMS = 256


class Calibration(NamedTuple):
    """Coefficients that convert a margin to log odds as ``slope * margin + offset``."""

    slope: float
    offset: float


IDENTITY_CALIBRATION = Calibration(1.0, 0.0)


class Model(ABC):
    features: Sequence[str | None]

    @property
    def has_probabilities(self) -> bool:
        """Whether each row's probability is independent of the other rows being scored."""
        return True

    @property
    def shuffles_rows(self) -> bool:
        """Whether the model is too large to broadcast, so scoring needs a shuffle and disk space."""
        return False

    def predict(
        self, frame: DataFrame, threshold: float = ALARM_THRESHOLD
    ) -> DataFrame:
        """Add the failure probability and alarm columns, plus the margin if the model has one."""
        vector = F.array(*aligned_features(frame, self.features)).cast("array<double>")
        return with_alarm(
            self.score(frame.withColumn("_vector", vector), "_vector").drop("_vector"),
            threshold,
        )

    def mismatch(self, frame: DataFrame) -> tuple[list[str], list[str]]:
        """Return the features missing from ``frame`` and the feature columns that the model does not use."""
        columns = candidate_features(frame)
        return [f for f in self.features if f not in columns], [
            name for name in columns if name not in self.features
        ]

    @abstractmethod
    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        """Add the failure probability, given an array column of values in the model's feature order."""

    def importances(self) -> Mapping[str, float]:
        """Return the feature importances, or an empty mapping if the model does not provide them."""
        return {}


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model. If uncalibrated, it outputs margins rescaled over the batch, not true probabilities."""

    features: Sequence[str | None]
    weights: Sequence[float]
    intercept: float
    calibration: Calibration | None

    @property
    def has_probabilities(self) -> bool:
        return self.calibration is not None

    def log_odds_terms(self) -> list[float]:
        """Return the calibrated intercept followed by the calibrated weights."""
        slope, offset = self.calibration
        return [
            slope * self.intercept + offset,
            *(slope * weight for weight in self.weights),
        ]

    def margin(self, vector_col: str) -> Column:
        if len(self.weights) > _MAX_SQL_TERMS:
            weights = np.array(self.weights)
            return (
                map_vectors(
                    F.col(vector_col), lambda x: (x * weights).sum(axis=1)[:, None]
                )[0]
                + self.intercept
            )
        terms = [
            f"{vector_col}[{i}] * {number(weight)}"
            for i, weight in enumerate(self.weights)
        ]
        return F.expr(_balanced_sum([number(self.intercept), *terms]))

    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        frame = frame.withColumn(MARGIN, self.margin(vector_col))
        if self.calibration is None:
            return frame.withColumn(PROBABILITY, rescaled_margin(frame, MARGIN))
        return frame.withColumn(
            PROBABILITY,
            logistic(F.col(MARGIN) * self.calibration.slope + self.calibration.offset),
        )

    def importances(self) -> Mapping[str, float]:
        return dict(zip(self.features, self.weights))


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features, whose inner products approximate an RBF kernel (Rahimi and Recht, NIPS 2007)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def of_radial_kernel(
        cls, gamma: np.ndarray, max_std_error: float, seed: int
    ) -> FourierMap:
        """Sample enough components to estimate k = ``exp(-sum(gamma * (x - y) ** 2))`` within ``max_std_error``.

        Each frequency is used for both a sine and a cosine. With n components, the variance is (1 - k^2)^2 / n.
        """
        num_pairs = math.ceil(0.5 / max_std_error**2)
        frequencies = np.random.default_rng(seed).normal(
            size=(num_pairs, len(gamma))
        ) * np.sqrt(2 * gamma)
        return cls(
            np.repeat(frequencies, 2, axis=0), np.tile([0, math.pi / 2], num_pairs)
        )

    def apply(self, vector_col: str) -> Column:
        frequencies = self.frequencies
        phases = self.phases
        scale = math.sqrt(2 / len(self.phases))
        return map_vectors(
            F.col(vector_col), lambda x: scale * np.cos(x @ frequencies.T + phases)
        )


@dataclass(frozen=True)
class KernelModel(Model):
    """A linear model over the Fourier features of the input."""

    features: Sequence[str]
    mapping: FourierMap
    linear: LinearModel

    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        return self.linear.score(
            frame.withColumn("_waves", self.mapping.apply(vector_col)), "_waves"
        ).drop("_waves")


class TreeNode(NamedTuple):
    feature: str | None
    split_value: float | None
    leaf_value: float | None


@dataclass(frozen=True)
class NodeTableModel(Model):
    """Boosted trees with heap-indexed nodes: the root is 1, and node n has children 2n and 2n + 1."""

    features: Sequence[str]
    trees: Sequence[Mapping[int, TreeNode]]
    intercept: float

    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        """Score by vectorized tree traversal, since a SQL expression with hundreds of branches runs interpreted."""
        trees = [self._arrays(tree) for tree in self.trees]

        def sum_leaf_values(vectors: np.ndarray) -> np.ndarray:
            total = np.zeros(len(vectors))
            row_indices = np.arange(len(vectors))
            for depth, feature, split_value, left, right, leaf_value in trees:
                idx = np.zeros(len(vectors), dtype=np.int64)
                for _ in range(depth):
                    idx = np.where(
                        vectors[row_indices, feature[idx]] < split_value[idx],
                        left[idx],
                        right[idx],
                    )
                total += leaf_value[idx]
            return total[:, None]

        return frame.withColumn(
            PROBABILITY,
            logistic(
                map_vectors(F.col(vector_col), sum_leaf_values)[0] + self.intercept
            ),
        )

    def _arrays(self, tree: Mapping[int, TreeNode]) -> tuple:
        """Return the tree's depth and its reachable nodes as parallel arrays. Each leaf points to itself."""
        queue, nodes = [1], []
        for idx, node_no in enumerate(queue):
            node = tree.get(node_no, TreeNode(None, None, 0.0))
            if node.feature is None:
                nodes.append((0, 0.0, idx, idx, node.leaf_value))
                continue
            split_value = -math.inf if node.split_value is None else node.split_value
            nodes.append(
                (
                    self.features.index(node.feature),
                    split_value,
                    len(queue),
                    len(queue) + 1,
                    0.0,
                )
            )
            queue += [2 * node_no, 2 * node_no + 1]
        return queue[-1].bit_length() - 1, *map(np.array, zip(*nodes))


def score_by_group(
    frame: DataFrame, group_col: str, models: Mapping[int, Sequence[Model]]
) -> DataFrame:
    """Score each row's ``vector`` with its group's models. All groups must have the same number of models.

    The checkpointed result contains ``id``, ``label``, the group column, ``model_no`` (the model's index in its list)
    and the probability. Rows whose group is not in ``models`` are dropped. If all models are calibrated linear models,
    they are scored in a single pass. Models that require a shuffle run one at a time.
    """
    base_cols = ["id", LABEL, group_col]
    groups = sorted(models)
    if all(
        isinstance(m, LinearModel) and m.calibration
        for group_models in models.values()
        for m in group_models
    ):
        terms = np.array(
            [[model.log_odds_terms() for model in models[group]] for group in groups]
        ).swapaxes(0, 1)

        def get_log_odds(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
            group_idx = np.searchsorted(groups, group_ids.to_numpy())
            x = to_matrix(vectors)
            return from_matrix(
                np.column_stack(
                    [
                        (x * w[group_idx, 1:]).sum(axis=1) + w[group_idx, 0]
                        for w in terms
                    ]
                )
            )

        scores = F.posexplode(
            F.arrow_udf(get_log_odds, "array<double>")(group_col, "vector")
        ).alias("model_no", "log_odds")
        scored_df = frame.filter(F.col(group_col).isin(groups)).select(
            *base_cols, scores
        )
        return checkpoint(
            scored_df.select(
                *base_cols, "model_no", logistic(F.col("log_odds")).alias(PROBABILITY)
            )
        )

    shuffle_lock = threading.Lock()

    def score(group: int, model_no: int) -> DataFrame:
        model = models[group][model_no]
        with shuffle_lock if model.shuffles_rows else nullcontext():
            scored_df = model.score(frame.filter(F.col(group_col) == group), "vector")
        return checkpoint(
            scored_df.select(*base_cols, F.lit(model_no).alias("model_no"), PROBABILITY)
        )

    jobs = [
        partial(score, group, model_no)
        for group in groups
        for model_no in range(len(models[group]))
    ]
    return union_by_name(run_concurrently(frame.sparkSession, jobs))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree to keep the nesting shallow."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
