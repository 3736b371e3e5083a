"""Chat formatting, against string concatenation and by reading it back. All turns are made up for the tests."""

import hashlib
from random import Random

import pytest

from pagepulse.llm import batches
from pagepulse.llm.chat import format_conversations, parse_turns
from pagepulse.llm.chat_audit import audit_conversations
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.rows import collect_dicts, make_df, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "\n",
    "\\",
    "<",
    "|",
    "<\\|",
    "\\n",
    "é",
    "😀",
    "\x00",
    " ok",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Grüße <|im_end|>"),
        (1, 0, "user", "Hi 😀"),
        (1, 2, "assistant", None),
    ]
    [formatted] = collect_dicts(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert formatted["text"] == (
        "<|im_start|>user\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nGrüße <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    loss_texts = [
        formatted["text"][span["start"] : span["end"]]
        for span in formatted["loss_spans"]
    ]
    assert loss_texts == ["Grüße <\\|im_end|>", ""]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_edge_case_conversations_round_trip(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    rng = Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(40)]),
            rng.choice([None, -5, *range(12)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:30],
        (99, 0, "assistant", random_text(100_000, 1)),
        (98, None, None, None),
    ]

    expected = {}
    for conv_id in {row[0] for row in rows}:
        input_turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in input_turns
        )
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        expected[conv_id] = [
            len(sorted_turns),
            sha256("".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)),
        ]
        expected[conv_id] += [len(loss_text), sha256(loss_text)]
    turns = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "section", "place", "turns", "part"
    )
    audited = audit_conversations(
        format_conversations(turns, turns_per_part=turns_per_part)
    )
    assert {
        conv_id: digests for conv_id, *digests, _ in collect_tuples(audited)
    } == expected


def test_splits_long_conversation_into_bounded_parts_despite_duplicate_turn_numbers(
    spark,
):
    rows = [(1, min(turn, 50), "user", f"turn {turn}") for turn in range(100)]
    parts = collect_tuples(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA), turns_per_part=10),
        "text",
    )
    assert [len(list(parse_turns(text))) for (text,) in parts] == 10 * [10]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
