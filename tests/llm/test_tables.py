"""Test the input DataFrame contract shared by all operators, and the helpers that implement it."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm.bpe import round_trip
from millwright.llm.decontamination import find_contamination
from millwright.llm.expressions import SPANS_SCHEMA, running, merge_overlapping_spans
from millwright.llm.language_model import TrainingConfig, fit_language_model
from millwright.llm.line_dedup import remove_repeated_runs
from millwright.llm.near_dedup import find_near_duplicates
from millwright.llm.periodic_runs import collapse_runs, find_periodic_runs
from millwright.llm.quality import judge_quality
from millwright.llm.queries import multilingual_ranks, load_default_tokenizer
from millwright.llm.secret_scan import find_secrets
from millwright.llm.sharding import assign_shards
from millwright.llm.tables import with_offsets
from millwright.llm.texts import ROW_BYTES, iter_slices
from millwright.llm.toxicity import fit_toxicity
from millwright.llm.word_shuffle import encode_corpus
from millwright.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    positions,
    make_random_text,
)

OPERATORS = {
    "secrets": find_secrets,
    "shards": lambda docs: assign_shards(docs, 3),
    "contamination": lambda docs: find_contamination(docs, docs, item_key="doc_id"),
    "tokens": lambda docs: round_trip(docs, load_default_tokenizer()),
    "toxicity": lambda docs: fit_toxicity(
        docs, docs.withColumn("toxic", F.col("doc_id") % 2)
    ).score(docs),
    "lines": remove_repeated_runs,
    "near_duplicates": find_near_duplicates,
    "language_model": lambda docs: fit_language_model(
        docs, training=TrainingConfig(iterations=1)
    ).score(docs),
    "quality": judge_quality,
    "shuffled_tokens": lambda docs: encode_corpus(docs, multilingual_ranks()),
    "periodic_runs": lambda docs: collapse_runs(find_periodic_runs(docs)),
}

INTERNAL_COLUMN_NAMES = "_held_0 _HELD_1 key digest group serial row node count lines first word label vector a.b".split()
OUTPUT_COLUMN_NAMES = """
    secrets shard n_words item_ids token_ids score evidence removed_runs class_id n_tokens kept runs""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_name_collisions_and_edge_case_rows(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(60),
        make_random_text(60),
        make_random_text(60),
        make_random_text(70),
    ]
    docs = make_documents(spark, texts, [None, None, 0, 0, 1, 2, 3, 4, 4, 5, 6])
    invalid_utf8_df = spark.range(7, 8).select(
        "id", F.unhex(F.lit("61FF20C3")).cast("string")
    )
    docs = docs.union(invalid_utf8_df).withColumns(
        {
            column: F.lit("mine")
            for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        }
    )
    rows = OPERATORS[name](docs).collect()
    assert len(rows) == len(texts) + 1
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert name == "shards" or all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    assert any(
        rows[0][column] != "mine" for column in OUTPUT_COLUMN_NAMES if column in rows[0]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_documents(spark, [])).collect() == []


def test_running_totals_and_merged_spans_for_any_array_length(spark):
    rng = random.Random(13)
    span_lists = [
        [(pos := rng.randrange(9 * n), pos + rng.randint(1, 9)) for _ in range(n)]
        for n in (0, 1, 32, 33, 3000)
    ]
    df = create_small_df(
        spark, list(enumerate(span_lists)), f"doc_id int, spans {SPANS_SCHEMA}"
    )
    result_df = df.select(
        "doc_id",
        running(F.col("spans.end")).alias("totals"),
        merge_overlapping_spans(F.col("spans")).alias("united"),
    )
    for spans, row in zip(span_lists, collect_sorted_by_id(result_df)):
        assert row["totals"] == list(accumulate((end for _, end in spans), initial=0))
        assert positions(row["united"]) == sorted(
            {pos for start, end in spans for pos in range(start, end)}
        )


def test_offsets_continue_across_range_partitions(spark):
    rows = sorted(
        with_offsets(
            spark.range(1000), ["id"], rank=F.lit(1), total=F.col("id")
        ).collect()
    )
    assert rows == [(i, i, i * (i - 1) // 2) for i in range(1000)]


def test_slices_preserve_rows_and_respect_size_limit():
    texts = ["x" * size for size in (10, 5000, 0, 0, 0, 0, 0, 0, 900, 1)]
    parts = [part.to_pylist() for (part,) in iter_slices(pa.array(texts), limit=2000)]
    assert [text for part in parts for text in part] == texts
    assert all(
        sum(len(text) + ROW_BYTES for text in part[:-1]) <= 2000 for part in parts
    )
