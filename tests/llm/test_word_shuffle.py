"""Tests for word-shuffle BPE encoding, with tiktoken as the reference. All text is synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import word_shuffle
from millwright.llm.packing import pack_varints, unpack
from millwright.llm.pieces import character_kinds, pretokenize
from millwright.llm.queries import multilingual_ranks
from millwright.llm.ranks import LOCKSTEP_BYTES, RankedTokens
from millwright.llm.word_shuffle import (
    WordShuffleConfig,
    decode_corpus,
    encode_corpus,
    round_trip_corpus,
)
from millwright.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)
from tests.support import physical_plan

# Pre-tokenization regex for this vocabulary.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

vocabulary = cache(multilingual_ranks)


@cache
def package(ranked=None):
    ranks = (ranked or vocabulary()).rank_of
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_locally(text, ranked):
    return (
        ranked.encode(pretokenize(pa.array([text]), character_kinds(), ()).values)
        .flatten()
        .to_pylist()
    )


@settings(deadline=None, max_examples=150)
@given(st.text() | st.text(" \n\t 　\x1c\x85'stdlvrem1.é粉"))
def test_token_ids_match_tiktoken_for_arbitrary_text(text):
    assert encode_locally(text, vocabulary()) == package().encode_ordinary(text)


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_for_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)})
    rng.shuffle(tokens)
    ranked = RankedTokens(
        {
            token: 2 * i
            for i, token in enumerate(tokens + [bytes([code]) for code in range(256)])
        }
    )
    text = ".".join(
        "".join(rng.choices("ab", k=length))
        for length in list(range(1, 3 * LOCKSTEP_BYTES)) * 3
    )
    assert encode_locally(text, ranked) == package(ranked).encode_ordinary(text)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        RankedTokens({b"a": 0})


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1, max_size=4))
def test_varint_packing_round_trips(int_lists):
    assert [
        array.tolist()
        for array in unpack(
            pack_varints(*(np.array(ints, np.int64) for ints in int_lists))
        )
    ] == int_lists


@pytest.mark.parametrize(
    "shuffle",
    [
        WordShuffleConfig(),
        WordShuffleConfig(block_bytes=1500, bucket_words=2000, reread=True),
    ],
)
def test_corpus_round_trips_at_any_block_size(spark, shuffle):
    long_texts = [
        make_random_text(30_000),
        "ab" * 20_000,
        " " * 5000 + "x",
        "粉砕機" * 3000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        *long_texts,
        *[make_random_text(40)] * 30,
        *(make_random_text(40, seed) for seed in range(30)),
    ]
    rows = collect_sorted_by_id(
        round_trip_corpus(make_documents(spark, texts), vocabulary(), shuffle=shuffle)
    )
    assert [row["token_ids"] for row in rows] == [
        package().encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]


def test_texts_can_span_many_small_batches(spark, salted_joins):
    texts = [
        make_random_text(30),
        "",
        None,
        "x",
        "",
        make_random_text(2),
        make_random_text(30),
    ] * 3
    rows = collect_sorted_by_id(
        decode_corpus(
            encode_corpus(make_documents(spark, texts), vocabulary()), vocabulary()
        )
    )
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]


def test_preserves_rows_when_all_texts_are_empty(spark):
    encoded_df = encode_corpus(
        make_documents(spark, [None, "", ""]).select("text"), vocabulary()
    )
    assert encoded_df.collect() == [([],)] * 3
    assert decode_corpus(encoded_df, vocabulary()).collect() == [(b"",)] * 3


def test_reread_rejects_nondeterministic_input(spark):
    nondeterministic_df = spark.range(3, numPartitions=1).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS text"
    )
    assert len(encode_corpus(nondeterministic_df, vocabulary()).collect()) == 3
    with pytest.raises(Exception, match="read again"):
        encode_corpus(
            nondeterministic_df, vocabulary(), shuffle=WordShuffleConfig(reread=True)
        ).collect()


def test_word_shared_across_blocks_is_encoded_once():
    class SpyEncoder:
        words = []

        def encode(self, words):
            self.words += words.to_pylist()
            return vocabulary().encode(words)

    texts = [make_random_text(300, seed, vocabulary=200) for seed in range(6)]
    blocks = (pa.record_batch({"row": [0], "text": [text]}) for text in texts)
    exploded = [
        next(word_shuffle._explode_block(character_kinds(), block)) for block in blocks
    ]
    requests = list(
        word_shuffle._build_requests(
            4, (batch.append_column("block", [i]) for i, batch in enumerate(exploded))
        )
    )
    for bucket in range(4):
        list(
            word_shuffle._encode_bucket(
                SpyEncoder(),
                (
                    batch.filter(batch["bucket"].to_numpy() == bucket)
                    for batch in requests
                ),
            )
        )
    distinct_words = set(
        pretokenize(pa.array(texts), character_kinds(), ()).values.to_pylist()
    )
    assert sorted(SpyEncoder.words) == sorted(distinct_words)


def test_decoding_uses_broadcast_join_and_skips_unknown_ids(spark):
    lead_byte_id, letter_id = (vocabulary().rank_of[token] for token in (b"\xc3", b"a"))
    token_id_lists = [[letter_id, None, -1, 2**40, lead_byte_id], None, [], [None]]
    df = create_small_df(
        spark, list(enumerate(token_id_lists)), "doc_id int, token_ids array<bigint>"
    )
    decoded_df = decode_corpus(
        df.withColumns({name: F.lit(1) for name in ("decoded", "row", "bytes")}),
        vocabulary(),
    )
    assert collect_sorted_by_id(decoded_df) == [
        (0, 1, 1, b"a\xc3"),
        (1, 1, 1, b""),
        (2, 1, 1, b""),
        (3, 1, 1, b""),
    ]
    assert "BroadcastHashJoin" in physical_plan(
        decoded_df
    ) and "hashpartitioning" not in physical_plan(decoded_df)
