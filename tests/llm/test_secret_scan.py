import math
import random
import re
import string
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from millwright.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents
from tests.support import physical_plan

# All keys, tokens and passwords in this file are fake test data.
RANDOM_TOKEN = "q7Zr2LmX9vKp4TnB8wYc3HdF6sGj"
FRAGMENTS = [
    *(
        "token",
        "Password",
        "API_key",
        "apikey",
        "secret",
        "paſswd",
        " = ",
        "=",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
    ),
    *(
        "AKIA",
        "QW3ERT7UIOP2ASD",
        "0f1e2d3c",
        "deadbeef",
        "short",
        "long.value-with_parts",
    ),
]
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def collect_secrets(spark, texts, **options):
    return [
        list(map(tuple, row["secrets"]))
        for row in collect_sorted_by_id(
            find_secrets(make_documents(spark, texts), **options)
        )
    ]


def known_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_known_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)
    ]
    texts += [
        'token=secret = "swallowed-by-a-short-match"',
        "😀 0123456789abcdef " * 5000,
    ]
    expected = list(map(known_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )
    assert [
        [span for span in findings if span[0] in REFERENCE_PATTERNS]
        for findings in collect_secrets(spark, texts)
    ] == expected


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    runs = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 60)))
        for _ in range(100)
    ]
    rows = collect_sorted_by_id(
        make_documents(spark, runs).withColumn(
            "peak", max_window_entropy(F.col("text"), "abcdef", 8)
        )
    )
    expected = [
        max((entropy(run[i : i + 8]) for i in range(len(run) - 7)), default=0)
        for run in runs
    ]
    assert [row["peak"] for row in rows] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_random_strings_of_each_character_class(spark, character_class):
    rng = random.Random(3)
    alphabet = (
        "0123456789ABCDEF"
        if character_class.kind == "entropy_hex"
        else character_class.alphabet
    )
    texts = [f"sée {''.join(rng.choices(alphabet, k=40))}." for _ in range(100)]
    assert (
        collect_secrets(spark, texts, formats=[])
        == [[(character_class.kind, 4, 44)]] * 100
    )


def test_detects_random_strings_shorter_than_window(spark):
    # Fake secrets: a 128-bit base64 key, a base32 seed, and a 28-digit hex key.
    texts = [
        f"sée {RANDOM_TOKEN[:22]}==",
        "K5QW7ZT3MD2XHK6P",
        "9F3A7C1A5B09D4A3F2C97F1B3A59",
    ]
    expected = [
        [("entropy_base64", 4, 26)],
        [("entropy_base32", 0, 16)],
        [("entropy_hex", 0, 28)],
    ]
    assert collect_secrets(spark, texts) == expected
    non_secrets = [
        RANDOM_TOKEN[:15],
        "A1" * 9,
        "row1_row2_row3_row4",
        "internationalization",
        "2025-01-06_12-30-45",
    ]
    assert not any(collect_secrets(spark, non_secrets))


@pytest.mark.parametrize(
    "each", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_short_runs_use_whole_run_entropy_and_scaled_threshold(spark, each):
    rng = random.Random(4)
    lengths = list(range(16, each.window)) * 100
    high_entropy_runs = [
        "".join(rng.choices(each.alphabet, k=length)) for length in lengths
    ]
    runs = high_entropy_runs + [
        "".join(rng.choices(each.alphabet[: rng.randint(1, 20)], k=length))
        for length in lengths
    ]
    detected = list(
        map(
            bool,
            collect_secrets(
                spark, runs, formats=[], classes=[each], allowed=[], sample_words=[]
            ),
        )
    )
    assert sum(detected[: len(high_entropy_runs)]) > 0.98 * len(high_entropy_runs)
    assert detected == [
        entropy(run) >= each.min_entropy * math.log(len(run), each.window) - 1e-9
        for run in runs
    ]


def test_sliding_window_detects_random_substring_in_low_entropy_candidate(spark):
    candidate = "A" * 200 + RANDOM_TOKEN + "A" * 200
    assert entropy(candidate) < 1
    assert collect_secrets(spark, [candidate, "A1" * 200]) == [
        [("entropy_base64", 0, len(candidate))],
        [],
    ]


def test_allowlist_suppresses_false_positives_but_not_known_formats(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"sha256-{RANDOM_TOKEN}",
        string.ascii_letters + string.digits,
    ]
    assert collect_secrets(spark, non_secrets) == [[], [], []]
    assert all(collect_secrets(spark, non_secrets, allowed=[], sample_words=[]))
    assert collect_secrets(spark, [f"token={RANDOM_TOKEN}"], allowed=[".*"]) == [
        [("assign", 0, 34)]
    ]


def test_placeholder_word_suppresses_only_its_own_path_segment(spark):
    texts = [
        f"https://h.io/examples/{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}/Placeholder",
        f"docs/{RANDOM_TOKEN}EXAMPLE/v1",
    ]
    assert collect_secrets(spark, texts) == [
        [("entropy_base64", 10, 50)],
        [("entropy_base64", 0, 40)],
        [],
    ]


def test_entropy_spans_match_brute_force(spark):
    def classify_candidate(candidate):
        for is_short, char_class in product([False, True], CHARACTER_CLASSES):
            for run in re.findall(
                f"[{re.escape(char_class.alphabet)}]{{16,}}", candidate
            ):
                size = min(len(run), char_class.window)
                max_entropy = max(
                    entropy(run[i : i + size]) for i in range(len(run) - size + 1)
                )
                if (
                    size < char_class.window
                ) == is_short and max_entropy >= char_class.min_entropy * math.log(
                    size, char_class.window
                ) - 1e-9:
                    return char_class.kind
        return None

    def make_fragment():
        alphabet = rng.choice(CHARACTER_CLASSES).alphabet[: rng.choice([3, 12, 20, 70])]
        return "".join(rng.choices(alphabet, k=rng.randint(5, 60))) + rng.choice(
            ["", " ", "é", "😀 "]
        )

    rng = random.Random(5)
    texts = ["".join(make_fragment() for _ in range(6)) for _ in range(100)]
    candidate_spans = [
        [
            (classify_candidate(match[0]), *match.span())
            for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text)
        ]
        for text in texts
    ]
    expected = [[span for span in spans if span[0]] for spans in candidate_spans]
    assert (
        expected != candidate_spans
        and collect_secrets(spark, texts, formats=[], allowed=[], sample_words=[])
        == expected
    )


def test_redaction_merges_overlapping_findings(spark):
    texts = [f"é token={RANDOM_TOKEN} 😀 00ff00ff00ff00ff", "nothing here", None]
    redacted = collect_sorted_by_id(
        redact_secrets(find_secrets(make_documents(spark, texts)))
    )
    assert [row["text"] for row in redacted] == [
        "é [SECRET] 😀 [SECRET]",
        "nothing here",
        None,
    ]


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = physical_plan(
        find_secrets(spark.range(3).select(F.col("id").cast("string").alias("text")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
