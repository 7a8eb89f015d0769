"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns, regardless of
their names. See each operator's docstring for null and duplicate handling. Empty input produces empty output.
A small Arrow batch size is set if the session does not configure one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.bpe import round_trip
from millwright.llm.decontamination import find_contamination
from millwright.llm.line_dedup import remove_repeated_runs
from millwright.llm.near_dedup import drop_near_duplicates
from millwright.llm.quality import judge_quality
from millwright.llm.queries import (
    read_text_table,
    load_default_tokenizer,
    token_digests,
)
from millwright.llm.tables import unused_column_name
from millwright.llm.texts import limit_arrow_batch_size
from millwright.sources.files import write_parquet
from millwright.workspace import new_folder_path, scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return _apply_filter_stage(docs, judge_quality, F.col("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if this leaves it blank or removes more than half of its characters. An edited copy would
    otherwise be reduced to its edited lines, which later stages could not match to the original.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return remove_repeated_runs(df.withColumn("length_before", F.length("text")))

    retains_enough_text = (2 * F.length("text") >= F.col("length_before")) & F.col(
        "text"
    ).rlike(r"\S")
    deduped_df = _apply_filter_stage(
        docs, deduplicate_lines, (F.col("n_removed_lines") == 0) | retains_enough_text
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs, lambda df: find_contamination(df, benchmark_df), ~F.col("contaminated")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the digests ``ids_sha256`` and ``decoded_sha256``.

    Existing columns with these four names are overwritten; all others are preserved. Null text is treated as empty.
    """
    limit_arrow_batch_size(spark)
    aliases = {
        name: unused_column_name(docs)
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded_df = round_trip(
        docs.withColumnsRenamed(aliases), load_default_tokenizer()
    ).withColumns(token_digests())
    return encoded_df.drop("text", "decoded").withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch():
            docs = write_parquet(
                stage(spark, docs, sf_dir), new_folder_path(spark, name)
            )
    return docs


def _apply_filter_stage(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Apply ``operator`` and filter by ``predicate``, aliasing passthrough columns so they cannot be overwritten."""
    limit_arrow_batch_size(docs.sparkSession)
    aliases = [
        name if name in ("doc_id", "text") else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(predicate)
        .select(*aliases)
        .toDF(*docs.columns)
    )
