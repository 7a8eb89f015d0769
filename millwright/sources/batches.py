"""Tables written in numbered batches, for jobs that must be safe to interrupt and rerun.

Each batch writes one Parquet folder per day partition. A batch is committed once its manifest exists. The manifest
lists the folders that make up every partition as of that batch, so a read opens only the requested days, regardless
of the length of the history. When a partition has too many folders, the most recent ones are compacted into one.

Stored data is immutable: an update is a newer row with the same key, and a delete is a tombstone row.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.operators.frames import join_null_safe, create_small_df, union_by_name
from millwright.sources.files import parquet_writer
from millwright.sources.storage import list_folder, write_text_atomically, read_text

BATCH = "batch"
MAX_FOLDERS_PER_DAY = 6

_DAY = "stored_day"
_REMOVED = "_removed"
_UNDATED = "undated"


def day_partition_value(time_col: str) -> Column:
    """Return the day partition value for a time column. Null times go to a separate partition."""
    return F.coalesce(F.to_date(time_col).cast("string"), F.lit(_UNDATED))


def collect_day_partitions(df: DataFrame, time_col: str) -> list[str]:
    return [
        day for (day,) in df.select(day_partition_value(time_col)).distinct().collect()
    ]


class _Part(NamedTuple):
    """A folder of one day's rows, and the number of consecutive batches it covers."""

    folder: str
    batches: int


@dataclass(frozen=True)
class _Manifest:
    """Table snapshot after a batch: the schema, each day's parts (oldest first), and the days the batch wrote."""

    layout: StructType
    parts: Mapping[str, Sequence[_Part]] = field(default_factory=dict)
    written: Sequence[str] = ()

    def to_json(self) -> str:
        return json.dumps(
            {
                "layout": self.layout.jsonValue(),
                "parts": self.parts,
                "written": self.written,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        payload = json.loads(text)
        parts = {
            day: [_Part(*part) for part in day_parts]
            for day, day_parts in payload["parts"].items()
        }
        return cls(StructType.fromJson(payload["layout"]), parts, payload["written"])

    def parts_of(self, days: Collection[str] | None) -> Mapping[str, Sequence[_Part]]:
        return (
            self.parts
            if days is None
            else {day: self.parts[day] for day in days if day in self.parts}
        )


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table at ``path``, partitioned by day if a ``time`` column is given.

    With a ``key``, writes are upserts, and all versions of a key must be in the same day partition. Without a
    ``schema``, the table cannot be read until its first batch is committed.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    time: str | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = list_folder(self.spark, f"{self.path}/manifests")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write a batch, with tombstones for the keys and times in ``removed``.

        The write is idempotent: a committed batch is skipped, and a partially written one is overwritten.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes too late: {self.path} already holds batch {committed_ids[-1]}"
            )
        schema = StructType.fromDDL(self.schema) if self.schema else df.schema
        if removed is not None:
            df = union_by_name([df, removed.withColumn(_REMOVED, F.lit(True))])
        written_days = self._store(
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"batch-{batch_id}"
        )

        parts = dict(self._manifest(committed_ids[-1]).parts) if committed_ids else {}
        parts |= {
            day: [*parts.get(day, ()), _Part(f"batch-{batch_id}", 1)]
            for day in written_days
        }
        to_compact = {
            day: _select_parts_to_compact(parts[day])
            for day in written_days
            if len(parts[day]) > MAX_FOLDERS_PER_DAY
        }
        if to_compact:
            self._store(
                self._newest(self._scan(schema, to_compact)), f"merged-{batch_id}"
            )
        for day, compacted in to_compact.items():
            parts[day] = [
                *parts[day][: -len(compacted)],
                _Part(f"merged-{batch_id}", sum(part.batches for part in compacted)),
            ]
        write_text_atomically(
            self.spark,
            f"{self.path}/manifests/{batch_id}.json",
            _Manifest(schema, parts, written_days).to_json(),
        )

    def write_unseen(
        self, batch_id: int, df: DataFrame, dedup_keys: Sequence[str]
    ) -> None:
        """Write the distinct rows whose ``dedup_keys`` are not already in the table.

        Duplicates share a timestamp, so only the day partitions present in ``df`` are scanned.
        """
        existing_keys_df = self.read(
            batch_id, collect_day_partitions(df, self.time)
        ).select(*dedup_keys)
        self.write(
            batch_id,
            join_null_safe(df.distinct(), existing_keys_df, dedup_keys, "left_anti"),
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        manifest = self._manifest(batch_id)
        batch_parts = dict.fromkeys(manifest.written, [_Part(f"batch-{batch_id}", 1)])
        return _drop_tombstones(self._scan(manifest.layout, batch_parts)).drop(BATCH)

    def days_written(self, batch_id: int) -> Sequence[str]:
        return self._manifest(batch_id).written

    def log(
        self, before: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` column and superseded rows not yet removed by compaction."""
        manifest = self._last_manifest(before)
        return _drop_tombstones(self._scan(manifest.layout, manifest.parts_of(days)))

    def read(
        self, before: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``.

        ``days`` limits the read to the given partitions (see :func:`collect_day_partitions`).
        """
        manifest = self._last_manifest(before)
        parts = manifest.parts_of(days)
        # Keys are unique within a folder, so only days with multiple folders need a shuffle to deduplicate.
        to_dedup = {
            day: day_parts
            for day, day_parts in parts.items()
            if self.key and len(day_parts) > 1
        }
        df = self._scan(
            manifest.layout,
            {day: day_parts for day, day_parts in parts.items() if day not in to_dedup},
        )
        if to_dedup:
            df = df.union(self._newest(self._scan(manifest.layout, to_dedup)))
        return _drop_tombstones(df).drop(BATCH)

    def _store(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` partitioned by day and return the days written.

        Rebalancing produces one file for a small partition and multiple files for a large one.
        """
        if self.time is None:
            parquet_writer(df.hint("rebalance")).parquet(
                f"{self.path}/{folder}/{_DAY}={_UNDATED}"
            )
            return [_UNDATED]
        partitioned_df = df.withColumn(_DAY, day_partition_value(self.time)).hint(
            "rebalance", _DAY
        )
        parquet_writer(partitioned_df).partitionBy(_DAY).parquet(
            f"{self.path}/{folder}"
        )
        names = list_folder(self.spark, f"{self.path}/{folder}")
        return sorted(
            name.removeprefix(f"{_DAY}=") for name in names if name.startswith(_DAY)
        )

    def _scan(
        self, schema: StructType, parts: Mapping[str, Sequence[_Part]]
    ) -> DataFrame:
        file_schema = (
            StructType(list(schema)).add(BATCH, "long").add(_REMOVED, "boolean")
        )
        paths = [
            f"{self.path}/{part.folder}/{_DAY}={day}"
            for day, day_parts in parts.items()
            for part in day_parts
        ]
        return (
            self.spark.read.schema(file_schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], file_schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(BATCH))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _last_manifest(self, before: int | None) -> _Manifest:
        if prior_ids := [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]:
            return self._manifest(prior_ids[-1])
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        return _Manifest(StructType.fromDDL(self.schema))

    def _manifest(self, batch_id: int) -> _Manifest:
        return _Manifest.from_json(
            read_text(self.spark, f"{self.path}/manifests/{batch_id}.json")
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_REMOVED).isNull()).drop(_REMOVED)


def _select_parts_to_compact(parts: Sequence[_Part]) -> Sequence[_Part]:
    """Select at least the two most recent parts for compaction.

    To limit write amplification, an older part is included only if the newer parts cover at least as many batches.
    """
    start = len(parts) - 2
    while start > 0 and parts[start - 1].batches <= sum(
        part.batches for part in parts[start:]
    ):
        start -= 1
    return parts[start:]
