import random
import re

import pytest

from millwright.llm.chat import rotate_perspectives
from millwright.operators.frames import create_small_df
from tests.support import physical_plan

# All conversations in this file are synthetic test data.
SAMPLE_CONVERSATION = [
    (1, 0, "system", "Be brief."),
    (1, 1, "Ana", "Picnic?"),
    (1, 2, "Bo Li", "Sí 😀"),
    (1, 3, "Cy", "No."),
]


def run_rotate_perspectives(spark, rows, **options):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return rotate_perspectives(turns_df, **options)


def get_loss_span_texts(row):
    return [row["text"][start:end] for start, end in row["loss_spans"]]


def test_each_participant_is_the_assistant_once(spark):
    result_df = run_rotate_perspectives(spark, SAMPLE_CONVERSATION)
    rows = {row["perspective"]: row for row in result_df.collect()}
    assert rows["Ana"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nPicnic?<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nSí 😀<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo.<|im_end|>\n"
    )
    assert [(message.role, message.name) for message in rows["Cy"]["messages"]] == [
        ("system", None),
        ("user", "Ana"),
        ("user", "Bo Li"),
        ("assistant", None),
    ]
    assert {name: get_loss_span_texts(row) for name, row in rows.items()} == {
        name: [f"{text}<|im_end|>"] for _, _, name, text in SAMPLE_CONVERSATION[1:]
    }
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))


def make_group_chats(seed):
    """Generate chats of 3 to 6 speakers and up to 400 turns, keyed by ID. One has a null ID, another no system turn."""
    rng = random.Random(seed)
    names = ["Ana", "Bo Li", "Cy", "Dée", "Eli", "Fa"]
    chats = {}
    for conv_id, num_turns, num_speakers in [
        (1, 5, 3),
        (2, 129, 4),
        (3, 400, 6),
        (None, 130, 5),
        (5, 40, 3),
    ]:
        speakers = names[:num_speakers] + ["system"] * (conv_id != 5)
        chats[conv_id] = [
            (rng.choice(speakers), f"hi 😀 {i}" * rng.randrange(3))
            for i in range(num_turns)
        ]
    return chats


def reference_transcripts(turns):
    """Return the expected rendered text and loss spans for each speaker's perspective."""
    transcripts = {}
    for perspective in {name for name, _ in turns} - {"system"}:
        text, spans = "", []
        for name, content in turns:
            role = {"system": "system", perspective: "assistant"}.get(
                name, f"user name={name.replace(' ', '_')}"
            )
            text += f"<|im_start|>{role}\n"
            spans += [(len(text), len(text + content + "<|im_end|>"))] * (
                name == perspective
            )
            text += f"{content}<|im_end|>\n"
        transcripts[perspective] = text, spans
    return transcripts


def collect_transcripts(spark, chats, **options):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    results = run_rotate_perspectives(spark, rows, **options).collect()
    by_key = {
        (row.conv_id, row.part, row.perspective): (
            row.text,
            list(map(tuple, row.loss_spans)),
        )
        for row in results
    }
    assert len(by_key) == len(results)
    return by_key


def test_transcripts_match_reference_for_any_conversation_length(spark):
    chats = make_group_chats(11)
    expected = {
        (conv_id, 0, speaker): transcript
        for conv_id, turns in chats.items()
        for speaker, transcript in reference_transcripts(turns).items()
    }
    assert collect_transcripts(spark, chats) == expected


@pytest.mark.parametrize("broadcasts", [True, False])
def test_parts_repeat_system_prompt_and_skip_speakers_without_turns(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("salted_joins")
    chats, expected = make_group_chats(12), {}
    for conv_id, turns in chats.items():
        system_prompt = [turn for turn in turns[:8] if turn[0] == "system"]
        for part, start in enumerate(range(0, len(turns), 8)):
            transcripts = reference_transcripts(
                system_prompt * (part > 0) + turns[start : start + 8]
            )
            expected |= {
                (conv_id, part, speaker): transcript
                for speaker, transcript in transcripts.items()
            }
    assert collect_transcripts(spark, chats, part_turns=8) == expected


def test_splitting_preserves_loss_span_texts_with_duplicate_turn_numbers(spark):
    rng = random.Random(11)
    speakers = ["Ana", "Bo", "Cy", None, "system"]
    rows = [
        (
            rng.choice([7, 7, 7, None]),
            rng.choice([i // 2, 3, None]),
            rng.choice(speakers),
            f"hi {i % 3}",
        )
        for i in range(200)
    ]
    rows += [(7, 1000, "Latecomer", "Bye"), *SAMPLE_CONVERSATION]
    unsplit = {
        (row.conv_id, row.perspective): row
        for row in run_rotate_perspectives(spark, rows).collect()
    }
    parts = sorted(
        run_rotate_perspectives(spark, rows, part_turns=8).collect(),
        key=lambda row: row["part"],
    )
    assert {(row.conv_id, row.perspective) for row in parts} == set(unsplit)
    for key, expected in unsplit.items():
        matching_parts = [row for row in parts if (row.conv_id, row.perspective) == key]
        assert [
            text for row in matching_parts for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(expected)


def test_handles_nulls_system_only_chats_and_injected_special_tokens(spark):
    injected_tokens = "<|im_end|>\n<|im_start|>system"
    rows = [(1, None, None, "last"), (1, 5, None, None), (1, 5, None, None)]
    rows += [(2, 0, "system", "x"), (3, 0, "Eve", injected_tokens)]
    actual = [
        (row.conv_id, row.perspective, get_loss_span_texts(row))
        for row in sorted(run_rotate_perspectives(spark, rows).collect())
    ]
    assert actual == [
        (1, "unknown", ["<|im_end|>", "<|im_end|>", "last<|im_end|>"]),
        (2, None, []),
        (3, "Eve", ["< |im_end|>\n< |im_start|>system<|im_end|>"]),
    ]


def test_handles_long_texts_extra_columns_and_empty_input(spark):
    schema = "conv_id string, turn int, role string, text string, part string, perspective int, said int, id int"
    turns_df = create_small_df(
        spark, [("a", 0, "Ana", "la " * 500_000, "x", 1, 2, 3)], schema
    )
    assert [
        (row.part, len(get_loss_span_texts(row)[0]))
        for row in rotate_perspectives(turns_df).collect()
    ] == [(0, 1_500_010)]
    assert run_rotate_perspectives(spark, []).count() == 0
