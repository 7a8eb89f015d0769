"""Reading large text files in parallel splits must preserve their rows. All edge-case text here is synthetic."""

import csv
import io
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwright.sources.formats import read_by_extension
from millwright.sources.records import CSV, JSON, ScannedFiles
from tests.support import assert_same_table, settings

SCHEMA = "id bigint, note string, x double"
EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    "\\",
    '\\"',
    "[",
    "]",
    "{",
    "},",
    ":",
    " ",
    "点検",
    '",\n"',
]


@pytest.fixture(autouse=True)
def small_splits(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, conf):
        yield


def make_edge_case_rows(count=150):
    """Generate rows with hard-to-parse notes, including one longer than two input splits."""
    rng = random.Random(0)
    notes = [
        "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=3000 if i == 70 else rng.randint(1, 12))
        )
        for i in range(count)
    ]
    return [
        {"id": 2**62 + i, "note": note if i % 9 else None, "x": i / 7}
        for i, note in enumerate(notes)
    ]


def as_csv(rows, line_end="\n"):
    writer = csv.DictWriter(
        buffer := io.StringIO(), list(rows[0]), lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def read_in_splits(spark, path, schema=SCHEMA):
    return read_by_extension(spark, str(path), schema, whole_file_bytes=0)


SERIALIZERS = {
    "rows.csv": as_csv,
    "windows.csv": lambda rows: "﻿" + as_csv(rows, "\r\n").removesuffix("\r\n"),
    "indented.json": lambda rows: json.dumps(rows, indent=1, ensure_ascii=False) + "\n",
    "one_line.json": lambda rows: json.dumps(
        [row | {"unread": {"a": [1, {"b": 2}]}} for row in rows]
    ),
    "columns.json": lambda rows: json.dumps(
        pa.Table.from_pylist(rows).to_pydict() | {"unread": {"a": 1, "x": [2]}}
    ),
}


@pytest.mark.parametrize("name", SERIALIZERS)
def test_single_file_is_read_by_multiple_tasks(spark, tmp_path, name):
    rows = make_edge_case_rows()
    path = tmp_path / name
    path.write_bytes(SERIALIZERS[name](rows).encode())
    assert (
        len(
            ScannedFiles.of(
                spark, str(path), CSV if name.endswith("csv") else JSON
            ).entries
        )
        > 3
    )
    assert_same_table(
        read_in_splits(spark, path), pa.Table.from_pylist(rows), tolerance=0
    )


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        (
            "stray.csv",
            [
                '\nsize,a.b\n5" pipe,1\n\n"two\nlines",2\n3" pipe\n,4,more\n"",5\n',
                "size,a.b\n",
                "",
            ],
        ),
        ("lists.json", [' [{"a": 1},\n{"b": "]"}]', "[\n]"]),
        ("uneven.json", ['{"a": [1, null,\n3], "b": ["]"], "c": [[1, 2], []]}']),
        ("lines.json", ['[{"a": 1}, {"a": 2}]\n[{"a": 3}]\n']),
    ],
)
def test_split_read_of_directory_without_schema_matches_whole_file_read(
    spark, tmp_path, name, texts
):
    (folder := tmp_path / name).mkdir()
    for i, text in enumerate(texts):
        (folder / f"part{i}").write_text(text)
    actual = read_in_splits(spark, folder, None)
    expected = read_by_extension(spark, str(folder))
    assert actual.dtypes == expected.dtypes and sorted(
        actual.collect(), key=str
    ) == sorted(expected.collect(), key=str)


def test_rejects_mismatched_csv_headers_and_truncated_json(spark, tmp_path):
    (folder := tmp_path / "rows.csv").mkdir()
    for i, text in enumerate(["id,x\n1,2\n", "x,id\n1,2\n"]):
        (folder / f"part{i}").write_text(text)
    with pytest.raises(ValueError, match="same header"):
        read_in_splits(spark, folder)
    (tmp_path / "cut.json").write_text('[{"id": 1},\n{"id": 2}')
    with pytest.raises(Exception, match="MALFORMED"):
        read_in_splits(spark, tmp_path / "cut.json").collect()


@given(st.lists(st.text('a,"', max_size=6), min_size=1, max_size=8))
def test_record_boundaries_match_csv_module(lines):
    reader = csv.reader([f"{line}\n" for line in [*lines, "a"]])
    record_ends = {reader.line_num for _ in reader}
    quoted = CSV.scan(pa.array([line.encode() for line in lines]), False).quoted
    assert (~quoted).tolist() == [
        line_no in record_ends for line_no in range(1, len(lines) + 1)
    ]
