"""Test the built-in text queries on the smallest dataset against SQL or pure Python references."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest

from millwright.llm import queries, queries_sql
from millwright.llm.line_dedup import MinRunLength
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_language_model import tokens
from tests.llm.test_line_dedup import reference_duplicate_lines
from tests.llm.test_near_dedup import brute_force_clusters
from tests.llm.test_quality import WORD_PATTERN, repeated_ngram_positions
from tests.llm.test_secret_scan import known_spans
from tests.llm.test_word_shuffle import package
from tests.support import assert_same_table, data_folder, list_queries, run_queries

DATA_FOLDER = data_folder("sf0.001")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32_buckets(ids, num_buckets):
    return [zlib.crc32(str(key).encode()) % num_buckets for key in ids]


@pytest.fixture(scope="module")
def texts():
    return (
        pd.read_parquet(f"{DATA_FOLDER}/documents.parquet")
        .sort_values("doc_id")["text"]
        .tolist()
    )


@pytest.fixture(scope="module")
def tables(spark):
    return run_queries(spark, DATA_FOLDER, list_queries(queries))


@pytest.fixture(scope="module")
def result(tables):
    return lambda query: tables[query].result().to_pandas().sort_values("doc_id")


def test_secret_digests(result, texts):
    actual = result(queries.scan_secrets)
    spans = [
        [f"{kind}:{start}:{end}" for kind, start, end in known_spans(text)]
        for text in texts
    ]
    assert any(spans) and actual["base_sha256"].tolist() == [
        sha256(",".join(doc_spans)) for doc_spans in spans
    ]
    assert (actual["n_assign"] + actual["n_access"] + actual["n_hex"]).tolist() == list(
        map(len, spans)
    )
    assert all(
        set(doc_spans) <= set(actual_spans.split(","))
        for doc_spans, actual_spans in zip(spans, actual["spans"])
    )


def test_shard_size_is_at_most_mean_plus_largest_group(result, texts):
    actual = result(queries.shard_documents)
    sizes = actual.groupby("shard")["size"].sum()
    assert (
        sizes.index.tolist() == list(range(24)) and actual["grown_shard"].isna().all()
    )
    assert sizes.max() <= sizes.mean() + actual["size"].groupby(texts).sum().max()


def test_contamination_matches_reference_sql(tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{DATA_FOLDER}/{name}.parquet").create_view(name)
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(tables[queries.benchmark_contamination].result(), expected)


def test_token_digests(result, texts):
    actual = (
        result(queries.tokenize_documents)[["n_tokens", "ids_sha256", "decoded_sha256"]]
        .to_numpy()
        .tolist()
    )
    ids_and_texts = zip(reference_token_ids(texts), texts)
    assert actual == [
        [len(ids), sha256(",".join(map(str, ids))), sha256(text)]
        for ids, text in ids_and_texts
    ]


def test_multilingual_token_digests(result, texts):
    actual = (
        result(queries.tokenize_multilingual).drop(columns="doc_id").to_numpy().tolist()
    )
    ids_and_texts = zip(package().encode_ordinary_batch(texts), texts)
    assert actual == [
        [len(ids), sha256(",".join(map(str, ids))), sha256(text)]
        for ids, text in ids_and_texts
    ]


def test_held_out_labels_do_not_leak_into_evidence(result):
    actual = result(queries.toxicity_scores)
    assert actual["held_out"].tolist() == [
        bucket == 2 for bucket in crc32_buckets(actual["doc_id"], 4)
    ]
    example_ids = {
        neighbour["key"] for evidence in actual["evidence"] for neighbour in evidence
    }
    assert example_ids and 2 not in crc32_buckets(example_ids, 4)
    assert (
        actual["score"].between(0, 1).all()
        and (actual["predicted"] == (actual["score"] >= 0.3)).all()
    )


def test_line_deduplication_matches_reference(result, texts):
    texts_and_duplicates = zip(texts, reference_duplicate_lines(texts, MinRunLength()))
    expected = [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if i not in duplicate_indices
        )
        for text, duplicate_indices in texts_and_duplicates
    ]
    assert (
        expected != texts
        and result(queries.deduplicate_lines)["text"].tolist() == expected
    )


def test_near_duplicate_clusters_match_brute_force(result, texts):
    assert result(queries.near_duplicate_classes)[
        "class_id"
    ].tolist() == brute_force_clusters(texts)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(result, texts):
    actual = result(queries.language_model_scores)
    assert actual["held_out"].tolist() == [
        bucket == 0 for bucket in crc32_buckets(actual["doc_id"], 10)
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, actual["held_out"])
        if not is_held_out
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    baseline_scores = [
        sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
        )
        for text in texts
    ]
    assert actual["base_score"].tolist() == pytest.approx(baseline_scores, rel=1e-12)
    assert (
        actual.query("held_out")["score"].sum()
        > actual.query("held_out")["base_score"].sum()
    )


def test_loss_spans_cover_each_non_system_turn_exactly_once(tables):
    turns = pd.read_parquet(f"{DATA_FOLDER}/conversations.parquet").query(
        "role != 'system'"
    )
    rows = tables[queries.chat_perspectives].result().to_pylist()
    training_turns = [
        (row["conv_id"], row["perspective"], row["text"][span["start"] : span["end"]])
        for row in rows
        for span in row["loss_spans"]
    ]
    assert sorted(training_turns) == sorted(
        zip(turns["conv_id"], turns["role"], turns["text"] + "<|im_end|>")
    )


def test_repeated_word_counts_match_reference(result, texts):
    actual = result(queries.repetition_quality)
    assert actual["n_repeat_words"].tolist() == [
        len(repeated_ngram_positions(WORD_PATTERN.findall(text), 3)) for text in texts
    ]
    assert (
        actual["kept"].mean() > 0.8
        and not (actual["kept"] & actual["base_failed"]).any()
    )
