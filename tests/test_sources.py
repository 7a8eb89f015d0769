"""Tests for file formats, gateway uploads and batch tables. All edge-case and malformed input is synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from millwright import workspace
from millwright.operators.frames import create_small_df
from millwright.session import run_concurrently
from millwright.sources.batches import MAX_FOLDERS_PER_DAY, BatchTable
from millwright.sources.files import write_csv, write_json
from millwright.sources.formats import MULTILINE_SETTING, read_by_extension
from tests.plant import INF, NAN
from tests.support import (
    assert_same_table,
    timestamp_at,
    scratch_files,
    settings,
    values,
)

EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi", twice',
    "back\\",
    '\\"',
    "#1",
    "点検",
    " ",
    None,
]
EDGE_CASE_STRINGS += ["two\nlines", "dos\r\nlines", "mac\rline"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    numbers = [0.1 + 0.2, NAN, INF, -INF, 5e-324, None]
    rows = [
        (text, 2**62 + i, datetime(2025, 3, 9, 2, 30, 0, i), numbers[i % 6])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_small_df(
        spark, rows, "text string, id bigint, time timestamp_ntz, x double"
    )
    write_csv(df, str(tmp_path / "rows.CSV"))
    assert_same_table(
        read_by_extension(spark, str(tmp_path / "rows.CSV"), df.schema), df, tolerance=0
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("b,extra,a\r\nx,9,1\r\n")
    [row] = read_by_extension(
        spark, str(tmp_path / "rows.csv"), "a int, b string, absent double"
    ).collect()
    assert row == (1, "x", None)


@pytest.mark.parametrize("schema", ["a bigint, b string", None])
@pytest.mark.parametrize(
    "document",
    ['\n[{"a": 1, "b": "x"},\n {"a": 2}]', '{"a": [1, 2],\n "b": ["x", null]}'],
)
def test_reads_record_and_column_oriented_json(spark, tmp_path, document, schema):
    (tmp_path / "rows.json").write_text(document)
    assert read_by_extension(spark, str(tmp_path / "rows.json"), schema).collect() == [
        (1, "x"),
        (2, None),
    ]


@pytest.mark.parametrize("schema", ["a bigint, b string", None])
@pytest.mark.parametrize(
    "lines",
    [
        '[{"a": 1, "b": "x"}, {"a": 2}]\n[{"a": 3}]',
        '{"a": 1, "b": "x"}\r\n\r\n{"a": 2}\r\n{"a": 3}\r\n',
    ]
    + ['{"a": [1, 2], "b": ["x", null]}\n{"a": [3]}\n{"a": []}'],
)
def test_reads_all_json_lines(spark, tmp_path, lines, schema):
    (tmp_path / "rows.json").write_text(lines)
    assert read_by_extension(spark, str(tmp_path / "rows.json"), schema).collect() == [
        (1, "x"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize(
    "text",
    ['[{"a": 1},\n{"a": 2}]\n[{"a": 3}]', '{"a": 1} {"a": 2}', '[{"a": 1}] [{"a": 2}]'],
)
def test_concatenated_json_documents_raise_malformed_record(spark, tmp_path, text):
    (tmp_path / "rows.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_by_extension(spark, str(tmp_path / "rows.json"), "a int").collect()


def test_json_output_is_splittable(spark, tmp_path):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "array(id, 7) AS list", "id", "nullif(id % 3, 0) AS gap"
    )
    write_json(df, str(tmp_path / "rows.json"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual_df = read_by_extension(spark, str(tmp_path / "rows.json"), df.schema)
        assert (
            sorted(actual_df.collect()) == df.collect()
            and actual_df.rdd.getNumPartitions() > 3
        )


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a\n" + "".join(f"{i}\n" for i in range(1000)))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": 1000, MULTILINE_SETTING: "false"}
    ):
        actual_df = read_by_extension(spark, str(tmp_path / "rows.csv"))
        assert (
            values(actual_df, "a", "a") == list(range(1000))
            and actual_df.rdd.getNumPartitions() > 3
        )


def test_rejects_unsupported_extension(spark):
    with pytest.raises(ValueError, match="extension"):
        read_by_extension(spark, "rows.xlsx")


@pytest.fixture
def table(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path / "table"), "id int, text string", key=["id"]
    )
    assert table.read().count() == 0
    table.write(0, create_small_df(spark, [(1, "a"), (2, "b"), (3, "c")], table.schema))
    table.write(
        1,
        create_small_df(spark, [(2, "B")], table.schema),
        removed=create_small_df(spark, [(3,)], "id int"),
    )
    return table


def test_later_batches_upsert_and_delete_rows(table):
    assert dict(table.read().collect()) == {1: "a", 2: "B"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "b", 3: "c"}


def test_committed_batch_is_not_overwritten(spark, table):
    table.write(1, create_small_df(spark, [(2, "again")], table.schema))
    assert dict(table.read().collect()) == {1: "a", 2: "B"}


def test_uncommitted_batch_is_ignored_and_overwritten(spark, table, tmp_path):
    table.write(2, create_small_df(spark, [(1, "lost")], table.schema))
    (tmp_path / "table/manifests/2.json").unlink()
    assert dict(table.read().collect()) == {1: "a", 2: "B"}
    table.write(table.next_batch(), create_small_df(spark, [(4, "d")], table.schema))
    assert dict(table.read().collect()) == {1: "a", 2: "B", 4: "d"}


def test_compaction_preserves_upserts_and_deletes_and_limits_file_count(spark, table):
    for batch_id in range(10, 30):
        upserts_df = create_small_df(
            spark, [(batch_id, "new"), (2, str(batch_id))], table.schema
        )
        deleted_keys = [(batch_id - 1,), (1,)]
        table.write(
            batch_id,
            upserts_df,
            create_small_df(spark, deleted_keys[: 1 + (batch_id == 20)], "id int"),
        )
        assert len(table.read().inputFiles()) <= MAX_FOLDERS_PER_DAY
    assert dict(table.read().collect()) == {2: "29", 29: "new"}
    assert dict(table.read(before=20).collect()) == {1: "a", 2: "19", 19: "new"}
    with pytest.raises(ValueError, match="too late"):
        table.write(5, table.read())


def test_day_filter_prunes_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id int, time timestamp_ntz", time="time")
    table.write(
        0,
        create_small_df(
            spark,
            [(0, None), *((day, timestamp_at(days=day)) for day in range(1, 9))],
            table.schema,
        ),
    )
    filtered_df = table.read(days=["2025-01-07", "undated", "2031-01-01"])
    assert (
        values(filtered_df, "id", "id"),
        len(filtered_df.inputFiles()),
        table.read().count(),
    ) == ([0, 1], 2, 9)


def test_scratch_context_cleans_up_only_its_own_files(spark):
    outer_dfs = [
        persist(spark.range(3))
        for persist in (workspace.materialize, workspace.checkpoint)
    ]
    with scratch_files() as list_remaining, workspace.scratch():
        run_concurrently(
            spark,
            [
                lambda: workspace.materialize(outer_dfs[1]),
                lambda: workspace.checkpoint(outer_dfs[0]),
            ],
        )
        assert len(list_remaining()) == 2
    assert list_remaining() == [] and [df.count() for df in outer_dfs] == [3, 3]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file_path] = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
