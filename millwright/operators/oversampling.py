"""Synthetic minority oversampling (SMOTE; Chawla et al., JAIR 2002)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import seeded_uniform
from millwright.operators.frames import create_small_df
from millwright.operators.neighbours import EXACT, nearest_neighbours
from millwright.operators.quantiles import as_fraction
from millwright.operators.series import ChunkedSeries, running_sum
from millwright.operators.splitting import SEED
from millwright.schemas import LABEL
from millwright.workspace import materialize, store_and_observe

# With more features than this, an exact search compares nearly all pairs.
MAX_EXACT_FEATURES = 16
SEARCH_TREES = 4

_SYNTHETIC_SCHEMA = """
    synthetic_no bigint, label int, base_id bigint, neighbour_id bigint, distance double, gap double,
    vector array<double>"""


def class_counts(examples: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return {0: 0, 1: 0} | dict(examples.groupBy(LABEL).count().collect())


def minority_label(counts: Mapping[int, int]) -> int:
    return 1 if counts[1] <= counts[0] else 0


@dataclass(frozen=True)
class Oversampling:
    """Oversample the minority class to ``ratio`` times the size of the majority class.

    By default, the neighbour search is exact for up to ``MAX_EXACT_FEATURES`` features. Above that, it uses an
    approximate forest search with refinement, which runs in linear time but misses a few percent of the true
    neighbours. ``search_trees`` overrides the default; set it to 0 to force an exact search.
    """

    ratio: float = 0.2
    neighbours: int = 5
    search_reach: float = EXACT
    seed: int = SEED
    search_trees: int | None = None

    def rows_to_add(self, counts: Mapping[int, int]) -> int:
        """Return the number of rows to generate, or 0 if the ratio is already met or there are too few neighbours."""
        minority_count, majority_count = sorted(counts.values())
        return (
            max(
                math.floor(majority_count * as_fraction(self.ratio)) - minority_count, 0
            )
            if minority_count > self.neighbours
            else 0
        )

    def synthesize(self, examples: DataFrame, counts: Mapping[int, int]) -> DataFrame:
        """Generate synthetic rows from ``examples`` (``id``, ``label``, ``vector``) and their :func:`class_counts`.

        Each row interpolates between a random minority row and one of its nearest neighbours by a random
        fraction, ``gap``. The random draws depend only on the seed and the synthetic row number.
        """
        spark = examples.sparkSession
        synthetic_count = self.rows_to_add(counts)
        label = minority_label(counts)
        if not synthetic_count:
            return create_small_df(spark, [], _SYNTHETIC_SCHEMA)
        minority = examples.filter(F.col(LABEL) == label).select("id", "vector")
        minority, observed = store_and_observe(
            materialize, minority, width=F.max(F.size("vector"))
        )
        default_trees = SEARCH_TREES if observed["width"] > MAX_EXACT_FEATURES else 0
        trees = default_trees if self.search_trees is None else self.search_trees
        neighbours = nearest_neighbours(
            minority,
            self.neighbours,
            reach=self.search_reach,
            trees=trees,
            seed=self.seed,
        )
        base_rows = ChunkedSeries.of(
            minority, [], ["id"], row_count=counts[label]
        ).accumulate(base_no=running_sum(F.lit(1)))

        synthetic_no = F.col("id").alias("synthetic_no")
        base_draw, neighbour_draw, gap = (
            seeded_uniform(self.seed, F.lit(salt), "id")
            for salt in ("base", "neighbour", "gap")
        )
        draws = spark.range(1, synthetic_count + 1).select(
            synthetic_no,
            (F.floor(base_draw * counts[label]) + 1).alias("base_no"),
            (F.floor(neighbour_draw * self.neighbours) + 1).alias("neighbour_no"),
            gap.alias("gap"),
        )
        interpolated = F.zip_with(
            "vector",
            "neighbour",
            lambda start, end: start + F.col("gap") * (end - start),
        )
        return (
            draws.join(base_rows.to_frame(), "base_no")
            .join(neighbours, ["id", "neighbour_no"])
            .join(minority.toDF("neighbour_id", "neighbour"), "neighbour_id")
            .select(
                "synthetic_no",
                F.lit(label).alias(LABEL),
                F.col("id").alias("base_id"),
                "neighbour_id",
                "distance",
                "gap",
                interpolated.alias("vector"),
            )
        )
