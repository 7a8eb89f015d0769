"""Read and write Parquet, CSV and JSON files on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructField, StructType

from millwright.functions.sql_text import quoted
from millwright.schemas import TABLE_SCHEMAS

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's text formats default to millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# A table with this many double columns is many times larger than its source readings.
_WIDE_TABLE_DOUBLE_THRESHOLD = 32

# On numeric text, the default compression level takes four times as long and saves only 10% more.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the standard plant tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    parquet_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    # Measurements have high cardinality, so dictionary encoding only adds overhead.
    plain_encoding = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in _get_double_columns(frame)
    }
    codec = (
        {"compression": "zstd"}
        if len(plain_encoding) >= _WIDE_TABLE_DOUBLE_THRESHOLD
        else {}
    )
    return frame.write.options(
        **plain_encoding, **codec, partitionOverwriteMode="static"
    ).mode("overwrite")


def _get_double_columns(frame: DataFrame) -> list[str]:
    return [
        field.name for field in frame.schema if isinstance(field.dataType, DoubleType)
    ]


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers. Nested columns become JSON, and wide tables are gzipped."""
    nested_cols = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    flat_df = frame.withColumns(
        {
            name: F.to_json(quoted(name), MICROSECOND_TIMESTAMP_OPTIONS)
            for name in nested_cols
        }
    )
    codec = (
        _FAST_GZIP_OPTIONS
        if len(_get_double_columns(frame)) >= _WIDE_TABLE_DOUBLE_THRESHOLD
        else {}
    )
    flat_df.write.options(**CSV_DIALECT, **MICROSECOND_TIMESTAMP_OPTIONS, **codec).csv(
        path, mode="overwrite", header=True
    )


def write_csv_report(frame: DataFrame, path: str) -> None:
    """Write a report as CSV, adding a ``run_time`` timestamp column."""
    write_csv(frame.withColumn("run_time", F.localtimestamp()), path)


def write_json(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files."""
    frame.write.options(**MICROSECOND_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_csv_text(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files as string columns. All files must have the same header, and empty fields become null.

    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path, header=True, enforceSchema=False, multiLine=multiline
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by header name. Without a schema, types are inferred."""
    if schema is None:
        return spark.read.options(**CSV_DIALECT).csv(
            path, header=True, inferSchema=True, multiLine=multiline
        )
    return conform_to_schema(read_csv_text(spark, path, multiline=multiline), schema)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read JSON documents that each contain a record, an array of records, or an object of equal-length column arrays.

    JSON Lines files are split across tasks. If any document spans multiple lines, each file must contain a single
    document and is parsed by one task. Any other input fails the job. Set ``multiline=False`` to skip the scan
    that detects which layout is used.
    """
    text = F.col("value")
    is_blank = F.col("value").rlike(r"\A\s*\z")
    lines_df = spark.read.text(path).filter(~is_blank)
    # Within a single document, a comma would separate a closing bracket from the next opening bracket.
    multiline = (
        multiline
        and not lines_df.filter(~text.rlike(r"(?s)\A\s*[\[{].*[\]}]\s*\z")).isEmpty()
    )
    documents_df = (
        spark.read.text(path, wholetext=True).filter(~is_blank)
        if multiline
        else lines_df
    )
    schema = schema or _infer_json_row_schema(spark, path, multiline)

    def zip_columns(arrays: Column) -> Column:
        return F.arrays_zip(
            *(F.coalesce(arrays[name], F.array()).alias(name) for name in schema.names)
        )

    columnar_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in schema]
    )
    records = (
        F.when(text.rlike(r"\A\s*\["), F.flatten(parse_json(text, ArrayType(schema))))
        .when(
            _is_column_oriented(text, schema),
            F.flatten(F.transform(parse_json(text, columnar_schema), zip_columns)),
        )
        .otherwise(parse_json(text, schema))
    )
    return documents_df.select(F.inline(records))


def parse_json(text: Column, data_type: ArrayType | StructType) -> Column:
    """Parse a JSON value into a single-element array.

    Spark's parser stops after the first value, so the input is wrapped in brackets to make trailing content an error.
    """
    return F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        ArrayType(data_type),
        {"mode": "FAILFAST"},
    )


def _is_column_oriented(text: Column, schema: StructType) -> Column:
    """Check whether an object's first value is an array and at least one non-array column is given as an array."""
    non_array_fields = [
        field for field in schema if not isinstance(field.dataType, ArrayType)
    ]
    columnar_schema = StructType(
        [
            StructField(field.name, ArrayType(field.dataType))
            for field in non_array_fields
        ]
    )
    all_null_struct = F.from_json(F.lit("{}"), columnar_schema)
    return text.rlike(r'\A\s*\{\s*"(?:[^"\\]|\\.)*+"\s*:\s*\[') & (
        F.from_json(text, columnar_schema) != all_null_struct
    )


def _infer_json_row_schema(
    spark: SparkSession, path: str, multiline: bool
) -> StructType:
    inferred = spark.read.json(path, multiLine=multiline).schema
    if all(isinstance(field.dataType, ArrayType) for field in inferred):
        return StructType(
            [StructField(field.name, field.dataType.elementType) for field in inferred]
        )
    return inferred


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``. Missing columns and values that fail to cast become null."""
    source_cols = {name: F.col(quoted(name)) for name in frame.columns}
    return frame.select(
        [
            source_cols.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )
