"""Queries that run each text operator on a folder of standard text tables, called as ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.bpe import BytePairTokenizer, load_tokenizer, round_trip
from millwright.llm.chat import rotate_perspectives
from millwright.llm.decontamination import find_contamination
from millwright.llm.language_model import fit_language_model
from millwright.llm.line_dedup import remove_repeated_runs
from millwright.llm.near_dedup import find_near_duplicates
from millwright.llm.periodic_runs import collapse_runs, find_periodic_runs
from millwright.llm.quality import judge_quality
from millwright.llm.ranks import RankedTokens
from millwright.llm.secret_scan import SECRET_FORMATS, find_secrets
from millwright.llm.sharding import assign_shards
from millwright.llm.toxicity import fit_toxicity
from millwright.llm.word_shuffle import WordShuffleConfig, round_trip_corpus
from millwright.sources.files import table_path

SHARDS = 24
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_default_tokenizer(tokenizer_folder: str | None = None) -> BytePairTokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return load_tokenizer(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def multilingual_ranks(tokenizer_folder: str | None = None) -> RankedTokens:
    """Load the multilingual token ranks from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return RankedTokens.load(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_FILE)
    )


def token_digests() -> dict[str, Column]:
    """Return token count and digest columns for comparing :func:`round_trip` outputs without the full token arrays."""
    return {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": _sha256_of_list(F.col("token_ids").cast("array<string>")),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of known-format secrets, and all spans, including high-entropy ones."""
    known_kinds = [secret_format.kind for secret_format in SECRET_FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    return find_secrets(read_text_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        _sha256_of_list(format_spans(filter_by_kind(*known_kinds))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes. Assignments are not guaranteed stable if a shard is added."""
    return assign_shards(read_text_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    hits = find_contamination(
        read_text_table(spark, folder, "documents"),
        read_text_table(spark, folder, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_of_list(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = round_trip(
        read_text_table(spark, folder, "documents"), load_default_tokenizer()
    )
    return encoded.select(
        "doc_id", *(expr.alias(name) for name, expr in token_digests().items())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and evidence. A quarter of the labels are held out of training."""
    docs = read_text_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_text_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their positions."""
    deduplicated = remove_repeated_runs(read_text_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clustered = find_near_duplicates(read_text_table(spark, folder, "documents"))
    return clustered.select("doc_id", "class_id", "is_first")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on the corpus, with 10% of documents held out."""
    docs = read_text_table(spark, folder, "documents").select(
        "doc_id", _in_fold(0, of=10).alias("held_out"), "text"
    )
    return fit_language_model(docs.filter(~F.col("held_out"))).score(docs)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as a transcript from each participant's perspective, with its training spans."""
    return rotate_perspectives(read_text_table(spark, folder, "conversations"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    metrics = judge_quality(read_text_table(spark, folder, "documents"))
    return metrics.select(
        "doc_id", *count_cols, "base_failed", "kept", "repeat_share", "longest_repeat"
    )


def tokenize_multilingual(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`tokenize_documents`, but use the multilingual vocabulary and encode each distinct word once."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    encoded = round_trip_corpus(
        docs, multilingual_ranks(), shuffle=WordShuffleConfig(reread=True)
    )
    return encoded.select(
        "doc_id", *(expr.alias(name) for name, expr in token_digests().items())
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of its runs and collapsed text."""
    by_length = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    with_runs = collapse_runs(find_periodic_runs(docs)).withColumn(
        "longest", F.array_min(by_length)["run"]
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. A null ``doc_id`` belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256_of_list(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
