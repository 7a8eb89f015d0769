"""Lookup joins that handle skewed join keys.

A small lookup table is broadcast. A large one requires a shuffle, so hot keys are salted: the input rows for each
hot key are spread across salt buckets, and the matching lookup rows are replicated to every bucket. Hot keys are
detected by sampling, which affects only task balance, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.operators.frames import join_null_safe, prepare_lookup_with_stats
from millwright.operators.series import get_min_chunk_rows
from millwright.session import get_parallelism
from millwright.workspace import checkpoint, store_and_observe, scratch

SALT_BUCKETS_PER_TASK = 2

# Expected number of rows sampled from a minimum-size salt bucket.
_SAMPLED_ROWS = 64

_SALT = "_salt"


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table. If ``is_small`` is set, it has a broadcast hint and joins need no extra pass."""

    table: DataFrame
    is_small: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Checkpoint the DataFrame and determine whether it is small enough to broadcast."""
        lookup_df, is_small, _ = prepare_lookup_with_stats(df)
        return cls(lookup_df, is_small)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Return a filtered or renamed view of the materialized table. ``transform`` must not increase its size."""
        return LookupTable(transform(self.table), self.is_small)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the table (inner, left, semi or anti). If the table is large, ``rows`` is scanned twice."""
        key_exprs = {key: column(key) for key in keys}
        hashable_cols = [
            column(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        lookup_df, salted_keys = self.salted(rows, key_exprs, hashable_cols)
        join_func = join_null_safe if null_safe else DataFrame.join
        return join_func(
            rows.withColumns(salted_keys), lookup_df, list(salted_keys), how
        ).drop(_SALT)

    def salted(
        self,
        rows: DataFrame,
        key_exprs: Mapping[str, Column],
        salt_cols: Sequence[Column],
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the lookup table and a mapping from its join keys to the matching expressions over ``rows``.

        If there are hot keys, both gain a salt column. The salt is a hash of ``salt_cols``, so it is deterministic
        across task retries. Rows with equal ``salt_cols`` share a bucket, and that remaining skew is left to AQE.
        """
        key_hash = F.xxhash64(
            *(
                expr.try_cast(self.table.schema[key].dataType)
                for key, expr in key_exprs.items()
            )
        )
        hot_keys = (
            {} if self.is_small or not salt_cols else _find_hot_keys(rows, key_hash)
        )
        if not hot_keys:
            return self.table, dict(key_exprs)
        lookup_salts = F.explode(
            F.sequence(
                F.lit(0),
                _salt_bucket_count(hot_keys, F.xxhash64(*map(column, key_exprs))) - 1,
            )
        )
        row_salt = F.pmod(
            F.xxhash64(*salt_cols), _salt_bucket_count(hot_keys, key_hash)
        )
        return self.table.withColumn(_SALT, lookup_salts), {
            **key_exprs,
            _SALT: row_salt,
        }


@scratch()
def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each key that needs multiple salt buckets to its bucket count, most frequent key first.

    The bucket size is at least ``1 / target_buckets`` of the rows, so there are always fewer hot keys than that target.
    """
    min_bucket_rows = get_min_chunk_rows(rows.sparkSession)
    target_buckets = SALT_BUCKETS_PER_TASK * get_parallelism(rows.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_ROWS / min_bucket_rows)
    sample_counts_df = (
        rows.sample(sample_fraction, seed=0).groupBy(key_hash.alias("hash")).count()
    )
    counts_df, stats = store_and_observe(
        checkpoint, sample_counts_df, total=F.sum("count"), most=F.max("count")
    )
    bucket_size = max(
        min_bucket_rows * sample_fraction, (stats["total"] or 0) / target_buckets
    )
    if (stats["most"] or 0) <= bucket_size:
        return {}
    hot_key_counts = (
        counts_df.filter(F.col("count") > bucket_size)
        .orderBy(F.desc("count"))
        .take(target_buckets)
    )
    return {
        hash_value: math.ceil(count / bucket_size)
        for hash_value, count in hot_key_counts
    }


def _salt_bucket_count(hot_keys: Mapping[int, int], key_hash: Column) -> Column:
    hashes, bucket_counts = (
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
        for values in (hot_keys, hot_keys.values())
    )
    return F.when(
        key_hash.isin(list(hot_keys)),
        F.map_from_arrays(hashes, bucket_counts)[key_hash],
    ).otherwise(1)
