"""Tests for CSV exports of wide tables."""

import pytest

from millwright.sources.files import write_csv
from millwright.sources.formats import WHOLE_FILE_BYTES, read_by_extension
from tests.support import assert_same_table


@pytest.mark.parametrize("whole_file_bytes", [1, WHOLE_FILE_BYTES])
def test_wide_csv_is_gzipped_and_preserves_precision(spark, tmp_path, whole_file_bytes):
    df = spark.range(100, numPartitions=2).selectExpr(
        *(f"sqrt(id + {i}) AS x{i}" for i in range(40))
    )
    write_csv(df, f"{tmp_path}/wide.csv")
    assert [file.suffix for file in tmp_path.glob("wide.csv/part-*")] == [".gz", ".gz"]
    assert_same_table(
        read_by_extension(
            spark, f"{tmp_path}/wide.csv", whole_file_bytes=whole_file_bytes
        ),
        df,
        0,
    )
