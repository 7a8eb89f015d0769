"""Read input data from Parquet, CSV or JSON. Large text files are read in parallel, regardless of layout.

:mod:`millwright.sources.records` finds the record boundaries, and Spark's built-in parsers parse each record.
"""

from __future__ import annotations

import posixpath
import re
from operator import itemgetter

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millwright.operators.frames import prepare_lookup_table
from millwright.sources.files import (
    CSV_DIALECT,
    conform_to_schema,
    parse_json,
    read_csv,
    read_csv_text,
    read_json,
)
from millwright.sources.records import CSV, JSON, ScannedFiles

# Set to "false" if text files have no multiline records, to skip record boundary detection for large files.
MULTILINE_SETTING = "spark.millwright.multilineText"

# Text files up to this size are not worth splitting across tasks.
WHOLE_FILE_BYTES = 16 * 2**20

_JSON_KEY_PATTERN = r'\A\s*\{?\s*("(?:[^"\\]|\\.)*")\s*:\s*'
_OPENS_ROW_LIST = r"\A\s*\["
_OPENS_COLUMN_LISTS = rf"{_JSON_KEY_PATTERN}\["


def read_by_extension(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a file or folder, choosing the format from its extension.

    ``multiline`` controls whether CSV and JSON records may span lines, and defaults to the session setting. If it is
    enabled and a file exceeds ``whole_file_bytes``, the records are first materialized in the shared folder. The
    resulting rows are the same either way.
    """
    extension = posixpath.splitext(path.rstrip("/"))[1].lower()
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if extension == ".parquet":
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if extension not in (".csv", ".json"):
        raise ValueError(
            f"Cannot read {path!r}: the extension must be one of .parquet, .csv, .json"
        )
    if multiline is None:
        multiline = spark.conf.get(MULTILINE_SETTING, "true").lower() != "false"
    files_df = spark.read.format("binaryFile").load(path)
    if (
        multiline
        and not files_df.filter(F.col("length") > whole_file_bytes)
        .select("length")
        .coalesce(1)
        .isEmpty()
    ):
        return (read_large_csv if extension == ".csv" else read_large_json)(
            spark, path, schema
        )
    return (read_csv if extension == ".csv" else read_json)(
        spark, path, schema, multiline=multiline
    )


def read_large_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Like :func:`read_csv`, but split files across tasks even with quoted line breaks. Requires LF or CRLF endings."""
    text = F.regexp_replace("text", r"\r\z", "").alias("text")
    records_df = (
        ScannedFiles.of(spark, path, CSV)
        .records()
        .select("file", "record_no", text)
        .filter("text != ''")
    )
    header_keys_df = prepare_lookup_table(
        records_df.groupBy("file").agg(F.min("record_no").alias("record_no"))
    )
    headers_df = (
        records_df.join(header_keys_df, ["file", "record_no"], "left_semi")
        .select("text")
        .distinct()
    )
    data_df = records_df.join(
        header_keys_df, ["file", "record_no"], "left_anti"
    ).select("text")

    csv_schema = read_csv_text(spark, path).schema
    if (
        headers_df.select(F.from_csv(F.lower("text"), csv_schema.toDDL(), CSV_DIALECT))
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"The CSV files in {path} do not all have the same header")
    if schema is None:
        reader = spark.read.options(**CSV_DIALECT, header=True, inferSchema=True)
        csv_schema = reader.csv(_to_text_rdd(headers_df.limit(1), data_df)).schema
    parsed_df = data_df.select(
        F.inline(F.array(F.from_csv("text", csv_schema.toDDL(), CSV_DIALECT)))
    )
    return conform_to_schema(parsed_df, schema) if schema else parsed_df


def read_large_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Like :func:`read_json`, but split files that are each one array of records or one object of column arrays."""
    patterns = (_OPENS_ROW_LIST, _OPENS_COLUMN_LISTS)
    if schema and any(isinstance(field.dataType, ArrayType) for field in schema):
        # With array columns in the schema, an object that starts with an array could be a single record.
        patterns = patterns[:1]
    first_row = spark.read.text(path, lineSep=JSON.separator).first()
    layout_pattern = next(
        (
            pattern
            for pattern in patterns
            if first_row and re.match(pattern, first_row.value)
        ),
        None,
    )
    files = layout_pattern and ScannedFiles.of(spark, path, JSON)
    if not (
        files
        and files.are_single_values
        and all(re.match(layout_pattern, prefix) for prefix in files.openings)
    ):
        return read_json(spark, path, schema)
    records_df = (
        _extract_array_records(files)
        if layout_pattern == _OPENS_ROW_LIST
        else _zip_columns_to_records(files)
    )
    schema = schema or spark.read.json(_to_text_rdd(records_df)).schema
    return records_df.select(F.inline(parse_json(F.col("text"), schema)))


def _extract_array_records(files: ScannedFiles) -> DataFrame:
    text = F.when(
        F.col("depth_before") == 0, F.regexp_replace("text", _OPENS_ROW_LIST, "")
    ).otherwise(F.col("text"))
    text = F.when(
        F.col("depth_after") == 0, F.regexp_replace(text, r"\]\s*\z", "")
    ).otherwise(text)
    return (
        files.records(max_depth=1)
        .select(text.alias("text"))
        .filter(F.col("text").rlike(r"\S"))
    )


def _zip_columns_to_records(files: ScannedFiles) -> DataFrame:
    """Zip the column arrays into one JSON object per index, ignoring non-array fields."""
    elements_df = files.records(max_depth=2)
    is_column_start = F.col("depth_before") < 2
    header = F.struct(
        "record_no", F.regexp_extract("text", _OPENS_COLUMN_LISTS, 1).alias("name")
    )
    headers_df = prepare_lookup_table(
        elements_df.filter(is_column_start)
        .groupBy("file")
        .agg(F.collect_list(header).alias("headings"))
    )
    current_header = F.array_max(
        F.filter("headings", lambda x: x["record_no"] <= F.col("record_no"))
    )
    value = F.when(
        is_column_start, F.regexp_replace("text", _OPENS_COLUMN_LISTS, "")
    ).otherwise(F.col("text"))
    value = F.when(
        F.col("depth_after") < 2, F.regexp_replace(value, r"\]\s*\}?\s*\z", "")
    ).otherwise(value)
    joined_df = elements_df.join(headers_df, "file").withColumns(
        {"own": current_header, "value": value}
    )
    array_values_df = joined_df.filter(
        (F.col("own.name") != "") & F.col("value").rlike(r"\S")
    )
    members = F.concat_ws(
        ",", F.collect_list(F.concat("own.name", F.lit(":"), "value"))
    )
    grouped_by_index = array_values_df.groupBy(
        "file", F.col("record_no") - F.col("own.record_no")
    )
    return grouped_by_index.agg(
        F.concat(F.lit("{"), members, F.lit("}")).alias("text")
    ).select("text")


def _to_text_rdd(first_df: DataFrame, *other_dfs: DataFrame) -> RDD:
    """Union DataFrames into an RDD of strings, since PySpark readers infer schemas only from files or such RDDs."""
    return first_df.sparkSession.sparkContext.union(
        [df.rdd.map(itemgetter(0)) for df in (first_df, *other_dfs)]
    )
