import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.llm import sharding
from millwright.llm.sharding import assign_shards, plan_shards, write_shards
from millwright.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)


def brute_force_min_capacity(sizes, num_shards):
    """Return the minimum shard capacity over all contiguous partitions of `sizes`."""

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_capacity(0, num_shards)


def collect_shard_sizes(spark, sizes, num_shards, **options):
    df = create_small_df(spark, list(enumerate(sizes)), "place int, size bigint")
    plan = plan_shards(df, num_shards, F.col("place"), F.col("size"), **options)
    totals = (
        df.groupBy(plan.shard_of(F.col("place")).alias("shard")).sum("size").collect()
    )
    return plan.capacity, [total for _, total in sorted(totals)]


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_capacity_is_minimal_over_contiguous_partitions(spark, shards):
    rng = random.Random(shards)
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in range(150)]
    capacity, totals = collect_shard_sizes(spark, sizes, shards, probes=2)
    assert capacity == max(totals) == brute_force_min_capacity(sizes, shards)
    assert len(totals) == shards


def test_oversized_last_group_leaves_other_shards_balanced(spark):
    assert collect_shard_sizes(spark, [10] * 40 + [1000], 5) == (
        1000,
        [100, 100, 100, 100, 1000],
    )


def test_search_fetches_only_boundaries_near_split_points(spark, monkeypatch):
    fetched, original_fetch = [], sharding._fetch
    monkeypatch.setattr(
        sharding,
        "_fetch",
        lambda *args: fetched.append(original_fetch(*args)) or fetched[-1],
    )
    plan = plan_shards(
        spark.range(300_000), 4, F.col("id"), F.col("id") % 3 + 1, probes=16
    )
    assert plan.capacity == 150_000
    assert sum(map(len, fetched)) < 1000


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [make_random_text(5 + seed % 40, seed) for seed in range(200)]
        + ["hot"] * 100
    )
    rows = collect_sorted_by_id(assign_shards(make_documents(spark, texts), 6))
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 8, zlib.crc32(data)) for data in encoded_texts
    ]
    assert len({(data, row["shard"]) for data, row in zip(encoded_texts, rows)}) == len(
        set(encoded_texts)
    )
    slots, totals = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        totals[row["shard"]] += row["size"]
    assert all(
        sorted(slots[shard]) == list(range(len(slots[shard]))) for shard in range(6)
    )
    assert len(totals) == 6 and max(totals.values()) - min(totals.values()) <= 1100


def test_duplicate_rows_get_distinct_slots_and_extra_shards_stay_empty(spark):
    rows = assign_shards(
        make_documents(spark, ["a", "a", "a", "bb"], [1, 1, None, 2]), 5
    ).collect()
    assert {row["shard"] for row in rows} == {0, 1}
    assert sorted((row["slot"], row["doc_id"]) for row in rows if row["size"] == 9) == [
        (0, None),
        (1, 1),
        (2, 1),
    ]


def test_written_shards_match_manifest(spark, tmp_path):
    docs = make_documents(
        spark, [make_random_text(10, seed % 50) for seed in range(80)]
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written = [
        (file.parent.name, doc_id)
        for file in files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    manifest = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    assert written == [(f"shard={row['shard']}", row["doc_id"]) for row in manifest]
