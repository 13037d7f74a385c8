"""Chats read back from their windows as they went in; answers are trained on once."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from lakemart.llm.chat_windows import CONTROLS, chat_digests, escape, format_windows, read_turns, unescape

TURNS = "conv_id long, turn long, role string, text string"


def made_up_chats(seed: int) -> list[tuple]:
    """Invented turns, some with control strings in their texts."""
    draw = random.Random(seed)
    rows = []
    for conv in range(40):
        roles = ["system"] * draw.randint(0, 1) + ["user", "assistant"] * draw.randint(1, 12)
        for turn, role in enumerate(roles):
            text = " ".join(draw.choices(["word", "ü", "\n", "\\", *CONTROLS, "<\\s>", "<|im_end|"], k=draw.choice([0, 3, 30, 120])))
            rows.append((conv, turn, role, text))
    return rows


@pytest.mark.parametrize("block_turns", [4096, 5])
def test_chats_survive_the_round_trip(spark, block_turns):
    rows = made_up_chats(1)
    windows = format_windows(spark.createDataFrame(rows, TURNS).repartition(3), 100, 30, block_turns).cache()
    found = {r.conv_id: r for r in chat_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        answers = "".join(text for role, text in turns if role == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(answers), sha256(answers.encode()).hexdigest())
        system = turns[0][0] == "system"
        for window in windows.where(f"conv_id = {conv}").collect() if conv < 8 else ():
            inside = read_turns(window.text)
            assert not system or inside[0] == turns[0]
            assert window.n_tokens <= 100 or len(inside) - system == 1


@pytest.mark.parametrize("text", [*CONTROLS, "<\\/s>", "<\\\\/s></s>", "[INST][/INST]", "\\", "<", ""])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_missing_values_and_repeated_rows(spark):
    rows = [(None, None, None, None), (1, 0, "assistant", None), (1, 0, "assistant", None), (2, None, "a\nb\\n", "x")]
    windows = format_windows(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: r.n_turns for r in chat_digests(windows).collect()}
    assert found == {None: 1, 1: 2, 2: 1}
    assert read_turns(windows.where("conv_id = 2").first().text) == [("a\nb\\n", "x")]
    assert chat_digests(format_windows(spark.createDataFrame([], TURNS))).collect() == []
