"""File-based model registry: a metadata table, plus artifact files for models too large to store in a row.

Linear models are stored inline in the registry table. Boosted trees published for serving, by this library or by
other tools, are stored in a shared node table alongside it.
"""

from __future__ import annotations

import json
import logging
import math
import time
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.functions.values import finite, coalesce_zero
from millwright.models.families import Settings
from millwright.models.scorers import (
    IDENTITY_CALIBRATION,
    Calibration,
    FourierMap,
    KernelModel,
    LinearModel,
    Model,
    NodeTableModel,
    TreeNode,
)
from millwright.models.trees.ensembles import BoostedModel, ForestModel
from millwright.operators.frames import create_small_df
from millwright.schemas import TABLE_SCHEMAS
from millwright.sources.files import read_table, table_path

log = logging.getLogger(__name__)

LATEST = "latest"
# Family name of the models stored in the node table.
SERVED_TREES = "boosted_trees"
METRICS = ("auc", "pr_auc", "f1", "recall", "accuracy")

_ENTRY_SCHEMA = f"""{TABLE_SCHEMAS["model_registry"]},
    feature_names array<string>, calibration struct<slope: double, offset: double>, stored_as string"""


class NoSuchModel(LookupError):
    """Raised when no saved model matches the request."""


class UnreadableModel(OSError):
    """Raised when a registered model cannot be loaded."""


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    family: str
    model: Model


@dataclass(frozen=True)
class Registry:
    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self._table)
        except PySparkException as error:
            raise NoSuchModel(f"No models have been saved in {self.folder}") from error

    def save(
        self,
        family: str,
        model: Model,
        settings: Settings | None = None,
        cv_score: float | None = None,
        evaluation: (
            Mapping[str, float] | Callable[[Model], Mapping[str, float] | None] | None
        ) = None,
    ) -> int:
        """Save a model and return its new, increasing id. It is registered only after its artifacts are fully written.

        If ``evaluation`` is callable, it receives the model as reloaded from those artifacts.
        """
        model_id = time.time_ns()
        saved_at = datetime.now()
        entry = {
            "model_id": model_id,
            "model_name": family,
            "model_version": f"{saved_at:%Y%m%d_%H%M%S}",
            "saved_at": saved_at,
            "settings": json.dumps(dict(settings or {})),
            "cv_score": cv_score,
            "feature_names": list(model.features),
        } | self._store(model, model_id)
        schema = StructType.fromDDL(_ENTRY_SCHEMA)
        entry = {name: entry.get(name) for name in schema.names}
        entry["evaluation"] = (
            evaluation(self._model(Row(**entry)))
            if callable(evaluation)
            else evaluation
        )
        entry_df = create_small_df(self.spark, [list(entry.values())], schema)
        entry_df.write.parquet(self._table, mode="append")
        return model_id

    def find(self, selector: int | str, family: str | None = None) -> SavedModel:
        """Load a model by id if ``selector`` is numeric, otherwise use it as the criterion for :meth:`choose`."""
        return (
            self.load(int(selector))
            if str(selector).isdigit()
            else self.choose(selector, family)
        )

    def load(self, model_id: int) -> SavedModel:
        return self._restore(
            self.entries().filter(F.col("model_id") == model_id).first(),
            f"id {model_id}",
        )

    def choose(self, criterion: str = LATEST, family: str | None = None) -> SavedModel:
        """Load the latest model or the best by a metric, optionally within a family. Unknown metrics use ``auc``."""
        if criterion not in (LATEST, *METRICS):
            log.warning("Unknown metric %r; choosing by auc", criterion)
            criterion = "auc"
        entries_df = (
            self.entries()
            if family is None
            else self.entries().filter(F.col("model_name") == family)
        )
        ranked_df = entries_df.filter(_selection_score(criterion).isNotNull()).orderBy(
            _selection_score(criterion).desc()
        )
        return self._restore(
            ranked_df.first(), f"{criterion} of {family or 'any family'}"
        )

    def choices(self) -> DataFrame:
        """List the model :meth:`choose` selects for each criterion, per family and overall (null ``model_name``)."""
        score_map = F.create_map(
            *(
                expr
                for name in (LATEST, *METRICS)
                for expr in (F.lit(name), _selection_score(name))
            )
        )
        candidates_df = self.entries().select(
            "*", F.explode(score_map).alias("criterion", "standing")
        )
        best_model = F.max_by(
            F.struct("model_id", "model_version", "saved_at", "standing.score"),
            "standing",
        )
        return (
            candidates_df.dropna(subset="standing")
            .groupingSets(
                [["model_name", "criterion"], ["criterion"]], "model_name", "criterion"
            )
            .agg(best_model.alias("winner"))
            .select("model_name", "criterion", "winner.*")
        )

    @property
    def _table(self) -> str:
        return table_path(self.folder, "model_registry")

    def _files(self, model_id: int) -> str:
        return f"{self.folder}/model_files/{model_id}"

    def _store(self, model: Model, model_id: int) -> dict:
        """Write the model's artifacts, if any, and return the model-specific fields of its registry entry."""
        artifact_path = self._files(model_id)
        if isinstance(model, (ForestModel, BoostedModel)):
            model.node_table(self.spark).write.parquet(artifact_path)
            return {
                "stored_as": type(model).__name__,
                "intercept": getattr(model, "intercept", None),
            }
        if isinstance(model, NodeTableModel):
            trees = enumerate(model.trees, start=1)
            rows = [
                (model_id, tree_no, node_no, *node)
                for tree_no, tree in trees
                for node_no, node in tree.items()
            ]
            nodes_df = create_small_df(
                self.spark, rows, TABLE_SCHEMAS["model_tree_nodes"]
            )
            nodes_df.write.parquet(
                table_path(self.folder, "model_tree_nodes"), mode="append"
            )
            return {"stored_as": NodeTableModel.__name__, "intercept": model.intercept}
        if isinstance(model, KernelModel):
            fourier_rows = [
                (model.mapping.frequencies.tolist(), model.mapping.phases.tolist())
            ]
            create_small_df(
                self.spark,
                fourier_rows,
                "frequencies array<array<double>>, phases array<double>",
            ).write.parquet(artifact_path)
            return self._store(model.linear, model_id) | {
                "stored_as": FourierMap.__name__
            }
        if isinstance(model, LinearModel):
            weights = list(zip(model.features, model.weights))
            return {
                "intercept": model.intercept,
                "weights": weights,
                "calibration": model.calibration,
            }
        raise TypeError(f"Cannot save a {type(model).__name__}")

    def _restore(self, entry: Row | None, query_description: str) -> SavedModel:
        if entry is None:
            raise NoSuchModel(f"No model in {self.folder} matches: {query_description}")
        try:
            return SavedModel(entry.model_id, entry.model_name, self._model(entry))
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableModel(
                f"The files of model {entry.model_id} in {self.folder} cannot be read"
            ) from error

    def _model(self, entry: Row) -> Model:
        artifact_path = self._files(entry.model_id)
        if entry.stored_as == ForestModel.__name__:
            return ForestModel(
                entry.feature_names, self.spark.read.parquet(artifact_path)
            )
        if entry.stored_as == BoostedModel.__name__:
            return BoostedModel(
                entry.feature_names,
                self.spark.read.parquet(artifact_path).toArrow(),
                entry.intercept,
            )
        if entry.stored_as == FourierMap.__name__:
            mapping = FourierMap(
                *map(np.array, self.spark.read.parquet(artifact_path).first())
            )
            return KernelModel(entry.feature_names, mapping, _build_linear_model(entry))
        if (
            entry.stored_as == NodeTableModel.__name__
            or entry.model_name == SERVED_TREES
        ):
            return self._node_table_model(entry)
        if entry.weights is not None or entry.model_name in (
            "logistic_regression",
            "svm",
        ):
            return _build_linear_model(entry)
        raise UnreadableModel(
            f"Model {entry.model_id} ({entry.model_name}) is listed, but was never stored"
        )

    def _node_table_model(self, entry: Row) -> Model:
        nodes_df = read_table(self.spark, self.folder, "model_tree_nodes").filter(
            F.col("model_id") == entry.model_id
        )
        nodes_df = nodes_df.select(
            "tree_no",
            "node_no",
            "feature",
            finite("split_value"),
            coalesce_zero(finite("leaf_value")),
        )
        trees = defaultdict(dict)
        for tree_no, node_no, *node in nodes_df.collect():
            trees[tree_no][node_no] = TreeNode(*node)
        features = sorted(
            {node.feature for tree in trees.values() for node in tree.values()} - {None}
        )
        return NodeTableModel(
            features,
            [trees[tree_no] for tree_no in sorted(trees)],
            _finite_or_zero(entry.intercept),
        )


def _selection_score(criterion: str) -> Column:
    """Build the sort key for ranking models by ``criterion``. Higher is better; null means the model is ineligible."""
    if criterion == LATEST:
        return F.struct(
            F.lit(None).cast("double").alias("score"),
            F.col("saved_at").alias("time"),
            "model_id",
        )
    score = finite(F.col("evaluation")[criterion])
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return F.when(
        score.isNotNull(),
        F.struct(score.alias("score"), null_timestamp.alias("time"), "model_id"),
    )


def _build_linear_model(entry: Row) -> LinearModel:
    terms = [term or (None, None) for term in entry.weights or []]
    if entry.calibration is not None:
        calibration = Calibration(*entry.calibration)
    else:
        calibration = (
            IDENTITY_CALIBRATION if entry.model_name == "logistic_regression" else None
        )
    weights = [_finite_or_zero(weight) for _, weight in terms]
    return LinearModel(
        [name for name, _ in terms],
        weights,
        _finite_or_zero(entry.intercept),
        calibration,
    )


def _finite_or_zero(value: float | None) -> float:
    return value if value is not None and math.isfinite(value) else 0.0
