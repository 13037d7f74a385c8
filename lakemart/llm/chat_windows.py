"""Formatting chats as training windows of a bounded number of tokens.

A long chat becomes several windows, cut between turns. Each window starts with the
chat's system turn and some of the turns before it, so that its first answer has a
context. Only answers that are new in a window are trained on; repeated ones are masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lakemart.llm.textbytes import arrow_rows

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat models read as control tokens.
CONTROLS = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# A control string in a text gets a backslash after its first character; one that looks escaped already gets one more.
ESCAPABLE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
PIECE = re.compile(r"\w+|[^\w\s]")
MARKUP_TOKENS = 4
LOSS_ROLE, SYSTEM_ROLE = "assistant", "system"
WINDOW = "conv_id long, block long, window long, text string, n_tokens long, n_repeated long, loss array<struct<start:long, end:long>>"


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub("", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a window as (role, text)."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


@dataclass
class Budget:
    """Most tokens of a window, and most tokens of earlier turns repeated in it."""

    window: int
    history: int

    def spans(self, tokens: np.ndarray, system: int) -> Iterator[tuple[int, int, int]]:
        """First repeated, first new and end of the new turns of each window.

        ``tokens`` are those of the turns after the system turn, which has ``system``. A
        turn too long for any window has one to itself, without history.
        """
        sums = np.concatenate([[0], np.cumsum(tokens)])
        new = 0
        while new < len(tokens):
            room = self.window - system
            back = int(np.searchsorted(sums, sums[new] - min(self.history, room - tokens[new])))
            back = min(back, new)
            end = max(new + 1, int(np.searchsorted(sums, sums[back] + room, "right")) - 1)
            yield back, new, end
            new = end


def windows(turns: list[tuple[str, str]], tokens: np.ndarray, budget: Budget, carried: bool) -> Iterator[dict]:
    """Formatted windows of consecutive turns; ``carried``: the first is a repeated system turn."""
    system = int(bool(turns) and turns[0][0] == SYSTEM_ROLE)
    spans = budget.spans(tokens[system:], int(tokens[:system].sum())) if len(turns) > system else [(0, 0, 0)]
    for window, (back, new, end) in enumerate(spans):
        chosen = [*range(system), *range(back + system, end + system)]
        repeated = (system if window or carried else 0) + new - back
        parts, loss, at = [], [], 0
        for place, turn in enumerate(chosen):
            role, text = turns[turn]
            head, body = f"{START}{escape_role(role)}\n", escape(text)
            if role == LOSS_ROLE and place >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END + "\n"]
            at += len(head) + len(body) + len(END) + 1
        yield {"window": window, "text": "".join(parts), "n_tokens": int(tokens[chosen].sum()), "n_repeated": repeated, "loss": loss}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_windows(turns: DataFrame, most_tokens: int = 2048, history_tokens: int = 512, block_turns: int = 4096,
                   tokenizer: str | None = None) -> DataFrame:
    """Training windows of all chats in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, ties by role and text; repeated rows are turns of their
    own, null roles and texts are empty, and rows without a conv_id form one chat. A
    system turn counts as the chat's if it comes first.

    ``text`` is the window with its turns marked and control strings in texts escaped
    (``read_turns`` undoes both), ``loss`` the answers to train on, as spans of code
    points in ``text``. The first ``n_repeated`` turns stood in an earlier window.
    ``tokenizer`` is the path, on every worker, of a ``tokenizers`` file to count tokens
    with; else words and punctuation marks are counted.

    Every ``block_turns`` turn numbers are formatted by themselves, so one endless chat is
    work for many tasks; the system turn is handed on to all its blocks.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(0)).alias("block"),
                        F.lit(0).alias("own"), F.col("turn").cast("long"), text("role"), text("text"))
    first = rows.where("block <= 0").groupBy("conv_id").agg(F.min(F.struct("block", "turn", "role", "text")).alias("first"))
    later = rows.where("block > 0").select(F.col("conv_id").alias("id"), F.col("block").alias("later")).distinct()
    handed_on = (later.join(first.where(F.col("first.role") == SYSTEM_ROLE), F.col("id").eqNullSafe(F.col("conv_id")))
                 .select("conv_id", F.col("later").alias("block"), F.lit(-1).alias("own"), "first.turn", "first.role", "first.text"))
    order = ["conv_id", "block", "own", "turn", "role", "text"]
    budget = Budget(most_tokens, history_tokens)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer:
            from tokenizers import Tokenizer
            encode = Tokenizer.from_file(tokenizer).encode_batch
            count = lambda texts: [len(e.ids) for e in encode(texts, add_special_tokens=False)]
        else:
            count = lambda texts: [sum(1 for _ in PIECE.finditer(t)) for t in texts]
        for (conv, block), group in groupby(_rows(batches), lambda r: (r["conv_id"], r["block"])):
            group = list(group)
            tokens = np.array(count([r["text"] for r in group])) + MARKUP_TOKENS
            found = list(windows([(r["role"], r["text"]) for r in group], tokens, budget, carried=group[0]["own"] < 0))
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "block": block, **w} for w in found], schema=WINDOW_TYPE)

    return rows.union(handed_on).repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(build, WINDOW)


WINDOW_TYPE = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "block", "window")], ("text", pa.string()), ("n_tokens", pa.int64()),
    ("n_repeated", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each chat say when read back, to compare with the chats put in.

    Returns per ``conv_id``: ``n_turns`` without repetitions, ``turns_sha256`` over role
    and text of each turn, a line feed after both; ``loss_chars`` and ``loss_sha256`` of the
    unescaped text trained on, and ``formatted_chars`` of all windows. Windows are read in
    order, one at a time, however long the chat.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, group in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for row in group:
                for role, text in read_turns(row["text"])[row["n_repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss"]:
                    answer = unescape(row["text"][span["start"]:span["end"]])
                    loss.update(answer.encode())
                    loss_chars += len(answer)
                chars += len(row["text"])
            yield arrow_rows(conv_id=pa.array([conv], pa.int64()), n_turns=[n_turns], turns_sha256=[turns.hexdigest()], loss_chars=[loss_chars],
                             loss_sha256=[loss.hexdigest()], formatted_chars=[chars])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "window")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
