import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwright.llm.bpe import decode, encode, load_tokenizer
from millwright.llm.pieces import character_kinds, pretokenize
from millwright.llm.queries import TOKENIZER_FILE, load_default_tokenizer
from millwright.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_random_text,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
PACKAGE = Tokenizer.from_file(TOKENIZER_PATH)
OWN = load_default_tokenizer()

FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "l",
        "d",
        "S",
        "the",
        "aaa",
        "0",
        "00",
        "²",
        "!",
        ".",
        "-",
        "_",
        "é",
        "漢",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        "　",
        "​",
        "😀",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]


def reference_token_ids(texts):
    return [PACKAGE.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    token_ids = OWN.encode(pa.array(texts))
    assert token_ids.to_pylist() == reference_token_ids(texts)
    assert OWN.decode(token_ids).to_pylist() == texts


def test_pretokenize_matches_reference_tokenizer_for_all_unicode():
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode, -1, -1)
        if not 0xD800 <= code_point < 0xE000
    )
    pretokens = (
        pretokenize(pa.array([text]), character_kinds(), ())
        .values.cast(pa.string())
        .to_pylist()
    )
    assert list(map(len, pretokens)) == [
        end - start for _, (start, end) in PACKAGE.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        "=" * 777 + " " * 500 + "0" * 333,
        "ab" * 5000,
        make_random_text(60_000),
    ]
    rows = collect_sorted_by_id(decode(encode(make_documents(spark, texts), OWN), OWN))
    assert [row["token_ids"] for row in rows] == reference_token_ids(texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark):
    rng = random.Random(5)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(8)
        ]
        for _ in range(300)
    ]
    df = create_small_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id int, token_ids array<int>",
    )
    expected = [PACKAGE.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [row["decoded"] for row in collect_sorted_by_id(decode(df, OWN))] == expected


def test_load_tokenizer_rejects_incompatible_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="a normalizer"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    reversed_merges = json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
    reversed_merges["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(reversed_merges))
    with pytest.raises(ValueError, match="must come after"):
        load_tokenizer(str(tmp_path / "reversed.json"))
