"""Credentials are found where they stand. All of those below are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest

from lakemart.llm.secrets import Novelty, find_secrets, known_forms, secret_spans

RANDOM = "q7Zp0XvT3mKw9LbR2sYd8NcF5hJg"


@pytest.mark.parametrize("text, spans", [
    ('é PassWord = "abcdefgh";', [("assign", 2, 22)]), ("token: short", []), ("api_key=12345678 apikey:'87654321'", [("assign", 0, 16), ("assign", 17, 33)]),
    ("AKIA" + "Z" * 12, [("access", 0, 16)]), ("AKIA" + "Z" * 11, []), ("x" + "0a" * 16, [("hex", 1, 33)]), ("0A" * 16, []),
    ("secret=" + "0a" * 16, [("assign", 0, 39), ("hex", 7, 39)]), ("ſecret=12345678", []),
    (f"auth header {RANDOM} end", [("novel", 12, 40)]), (f"nothing near {RANDOM}", []), ("auth user_account_name_2 is set", []),
    (f"{RANDOM} auth {RANDOM}", [("novel", 34, 62)]), (f"auth {RANDOM}, auth {RANDOM}", [("novel", 5, 33), ("novel", 40, 68)]),
    (f"auth id={RANDOM} and sign(key, {RANDOM})", [("novel", 5, 36), ("novel", 51, 79)]),
    (f"{RANDOM}{' .' * 250} auth {RANDOM}", [("novel", 534, 562)]), ("", [])])
def test_spans(text, spans):
    assert secret_spans(text, Novelty()) == spans


def plain_end(kind: str, text: str, at: int) -> tuple[int, int] | None:
    """End of the form that starts at a place, and the length that counts, read character by character."""
    run = lambda start, allowed: next((k for k in range(start, len(text)) if text[k] not in allowed), len(text))
    digits, upper = string.digits, string.ascii_uppercase
    if kind == "hex":
        end = run(at, digits + "abcdef")
        return (end, end - at) if end > at else None
    if kind == "access":
        end = run(at + 4, upper + digits)
        return (end, end - at) if text[at:at + 4] == "AKIA" and end > at + 4 else None
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at:at + len(name)].lower() != name:
            continue
        k = at + len(name)
        k += text[k:k + 1] in ("'", '"')
        k = run(k, " ")
        if text[k:k + 1] not in (":", "="):
            return None
        k = run(k + 1, " ")
        k += text[k:k + 1] in ("'", '"')
        end = run(k, string.ascii_letters + digits + "+/_.=-")
        return (end, end - k) if end > k else None
    return None


def test_known_forms_equal_reading_character_by_character():
    draw = random.Random(2)
    pieces = ["password", "PASSWD", "secret", "Token", "api_key", "apiKey", "AKIA", "Z9Q7" * 3, "0a1b2c3d" * 4, "ab12", "=", ":", " ", '"', "'", "é", "\n"]
    for _ in range(3000):
        text, expected = "".join(draw.choices(pieces, k=draw.randint(1, 14))), []
        for kind, least in (("assign", 8), ("access", 16), ("hex", 32)):
            at = 0
            while at < len(text):
                if found := plain_end(kind, text, at):
                    expected += [(kind, at, found[0])] * (found[1] >= least)
                at = found[0] if found else at + 1
        assert list(known_forms(text)) == expected, text


def test_columns_with_missing_and_long_texts(documents):
    rows = documents((1, None), (2, ""), (3, "x " * 100_000 + "secret=12345678")).orderBy("doc_id")
    assert [[tuple(s) for s in r.found] for r in rows.select(find_secrets("text").alias("found")).collect()] == [[], [], [("assign", 200_000, 200_015)]]
