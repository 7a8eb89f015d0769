import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millwright.operators.frames import create_small_df
from millwright.sources.files import write_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)
from tests.llm.test_bpe import reference_token_ids

ITEM = make_random_text(30, 100)
FOOTER = make_random_text(60, 101)

TEXTS = [
    f"{make_random_text(200, 1)}\n{FOOTER}",
    None,
    "too short",
    f"{make_random_text(40, 2)} {make_random_text(100, 3)} {make_random_text(40, 2)}",
    f"{make_random_text(200, 4)}\n{FOOTER}",
    f"{make_random_text(200, 1)}\n{FOOTER}",
    f"{make_random_text(200, 4)} edited",
    f"{make_random_text(100, 5)} {ITEM}",
    f"{make_random_text(30_000, 6)} {ITEM}",
]


@pytest.fixture
def folder(spark, tmp_path):
    write_parquet(
        create_small_df(spark, [(1, ITEM)], "item_id bigint, text string"),
        str(tmp_path / "benchmark.parquet"),
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs = make_documents(
        spark,
        [*TEXTS, TEXTS[0], make_random_text(60, 7)],
        [*range(len(TEXTS)), 0, None],
    )
    extra_cols = [
        "kept",
        "n_words",
        "n_removed_lines",
        "contaminated",
        "class_id",
        "_column_0",
        "a.b",
    ]
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumns(
        dict.fromkeys(extra_cols, F.lit("mine"))
    )
    expected_dtypes, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_parquet(stage(spark, docs, folder), f"{folder}/{name}")
        remaining_ids[name] = [row["doc_id"] for row in collect_sorted_by_id(docs)]
        assert docs.dtypes == expected_dtypes
    assert remaining_ids == {
        "quality_rules": [0, 0, 4, 5, 6, 7, 8, None],
        "line_dedup": [0, 0, 4, 6, 7, 8, None],
        "near_dedup": [0, 4, 7, 8, None],
        "decontamination": [0, 4, 8, None],
    }
    assert collect_sorted_by_id(docs)[1] == (
        4,
        make_random_text(200, 4),
        len(make_random_text(200, 4)),
        *["mine"] * len(extra_cols),
    )


@pytest.mark.parametrize(
    ("texts", "kept"),
    [(TEXTS, [TEXTS[0], make_random_text(200, 4), TEXTS[8]]), ([], [])],
)
def test_pipeline_outputs_token_ids_of_retained_documents(spark, folder, texts, kept):
    write_parquet(make_documents(spark, texts), f"{folder}/documents.parquet")
    assert [
        row["token_ids"]
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    ] == reference_token_ids(kept)


def test_near_duplicate_with_one_edited_line_is_dropped_entirely(spark, folder):
    lines = [make_random_text(30, seed) for seed in range(12)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines[:5], lines[5] + " edited", *lines[6:]]),
        make_random_text(80, 50),
    ]
    write_parquet(make_documents(spark, texts), f"{folder}/documents.parquet")
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    ] == [0, 2]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [7, 7, None]),
        ("line_dedup", [*range(8), 7, None]),
        ("near_dedup", [0, *range(2, 8), None]),
        ("decontamination", [*range(8), 7, None]),
        ("bpe_encoding", [*range(8), 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, folder, name, kept
):
    extra_cols = [
        "decoded",
        "kept",
        "length_before",
        "n_hit",
        "class_id",
        "digest",
        "_held_0",
        "_column_0",
        "a.b",
    ]
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            make_random_text(60),
            make_random_text(60),
            make_random_text(20_000, 1),
        ],
        [*range(8), 7, None],
    )
    rows = collect_sorted_by_id(
        dict(corpus_pipeline.STAGES)[name](
            spark, docs.withColumns(dict.fromkeys(extra_cols, F.lit("x"))), folder
        )
    )
    assert [row["doc_id"] for row in rows] == kept
    assert all(row[column] == "x" for row in rows for column in extra_cols)
