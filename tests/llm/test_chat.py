"""Tests for chat formatting. All conversations are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import count_rows
from wordweir.llm.chat import ESCAPE, audit_formatting, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "Yes."),
        (1, 0, "system", "Be brief."),
        (1, 2, "user", "[INST]?"),
        (1, 4, "assistant", "😀"),
        (1, 1, "user", "Hi"),
        (1, 5, "tool", None),
    ]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    prefix = f"<s>[SYS]Be brief.[/SYS][INST]Hi[SEP][{ESCAPE}INST]?[/INST][ANSWER]"
    suffix = "</s>[ROLE]tool[TEXT][/ROLE]"
    assert row.text == f"{prefix}Yes.[SEP]😀{suffix}"
    assert row.loss_mask == "0" * len(prefix) + "1111000001" + "0" * len(suffix)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_turns_and_loss_text_round_trip(spark, turns_per_part):
    rng = Random(0)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SEP]",
        "[TEXT]",
        "[",
        "<",
        "s>",
        ESCAPE,
        "\n",
    ]
    fragments += ["\\", "$1", "é😀", "\r ", "plain words " * 9]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]", "", None]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            or rng.choice(["", None]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (40, 0, "assistant", "long " * 50_000), (41, None, None, None)]
    rows += [(42, turn, roles[turn % 3], f"turn {turn}") for turn in range(1500)]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected[conv_id, len(turns), len(loss_text), *digests] = 1

    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS turns"
    )
    audit_df = audit_formatting(turns, turns_per_part)
    assert (
        count_rows(
            audit_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_concatenated_output_is_independent_of_part_size(spark, turns_per_part):
    # Synthetic turns, with gaps in the numbering and one null turn number.
    turn_numbers = [0, 1, 2, 1023, 1024, 1025, 5000, None]
    roles = [
        "system",
        "user",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "tool",
        "tool",
    ]
    turns = list(zip(turn_numbers, roles, ["a", "b", "c", "d", "", "f", "</s>", "h"]))
    turns_df = spark.createDataFrame(
        [(conv_id, *turn) for conv_id in (1, None) for turn in turns], SCHEMA
    )
    prefix = "<s>[SYS]a[/SYS][INST]b[SEP]c[/INST][ANSWER]"
    suffix = f"</s>[ROLE]tool[TEXT]<{ESCAPE}/s>[SEP]h[/ROLE]"
    expected_text = f"{prefix}d[SEP][SEP]f{suffix}"
    expected_mask = "0" * len(prefix) + "100000000001" + "0" * len(suffix)

    parts = format_conversations(turns_df, turns_per_part).orderBy("part").collect()
    for conv_id in (1, None):
        assert (
            "".join(row.text for row in parts if row.conv_id == conv_id)
            == expected_text
        )
        assert (
            "".join(row.loss_mask for row in parts if row.conv_id == conv_id)
            == expected_mask
        )
    audit_df = audit_formatting(turns_df, turns_per_part)
    assert count_rows(audit_df, "n_turns", "formatted_chars") == {
        (len(turns), len(expected_text)): 2
    }


def test_splits_large_conversation_with_null_turn_numbers_into_parts(spark):
    turns_df = spark.range(100_000).selectExpr(
        "1L AS conv_id",
        "bigint(NULL) AS turn",
        "'user' AS role",
        "string(id % 10) AS text",
    )
    parts = format_conversations(turns_df, 100).orderBy("part").collect()
    message = "[SEP]".join(digit for digit in "0123456789" for _ in range(10_000))
    assert (
        len(parts) == 1000
        and "".join(row.text for row in parts) == f"<s>[INST]{message}[/INST]"
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatting(spark.createDataFrame([], SCHEMA)).collect() == []
