"""Chat formatting into windows of a token budget, readable back without loss.

Running sums of the turns' tokens choose spans of whole turns that fit the
budget.  Each later window repeats the leading system turns and a limited
piece of history; everything repeated is outside the loss mask, so each
assistant text is a target exactly once.

A turn reads ``[INST]role[/INST]text</s>``.  Where a role or text holds one of
these control strings, a backslash goes into it; one that holds backslashes
there already gets one more, so reading back is exact.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, END = "[INST]", "[/INST]", "</s>"
CONTROL = re.compile(r"(\[/?|</)(\\*)(?=INST\]|s>)")
ESCAPED = re.compile(r"(\[/?|</)\\(\\*)(?=INST\]|s>)")
#: How the byte-pair vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WINDOWS = ("conv_id long, window long, text string, n_tokens long, n_repeated int, "
           "loss_starts array<int>, loss_ends array<int>")
TURN = pa.struct([("text", pa.string()), ("start", pa.int32()), ("n_tokens", pa.int64())])
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


@cache
def _encoder(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def windows(turns: Iterator[dict], budget: int, history: int) -> Iterator[dict]:
    """Windows of one conversation; ``turns`` hold text, start, n_tokens, role in order.

    A window ends before the turn that would pass the budget.  It always
    takes one new turn, so a turn that is longer than the budget stays whole
    in a window of its own.

    Leading system turns that fit the budget together are repeated in every
    later window, and history only takes what they leave.  One that does not
    fit beside a window's first new turn is left out of that window alone; one
    that passes the budget by itself or with those before it is not repeated.
    """
    system: list[dict] = []
    held: list[dict] = []  # repeated turns, then new ones
    repeated, number, before, total = 0, 0, 0, 0
    leading = 0  # system turns at the start of held

    def window() -> dict:
        starts, ends, length = [], [], 0
        for i, t in enumerate(held):
            if i >= repeated and t["role"] == "assistant":
                starts.append(length + t["start"])
                ends.append(length + len(t["text"]) - len(END))
            length += len(t["text"])
        return {"window": number, "text": "".join(t["text"] for t in held), "n_tokens": total - before,
                "n_repeated": repeated, "loss_starts": starts, "loss_ends": ends}

    only_system = True
    for turn in turns:
        if len(held) > repeated and total + turn["n_tokens"] - before > budget:
            yield window()
            number += 1
            free = budget - turn["n_tokens"]
            kept: list[dict] = []
            for t in system:
                if t["n_tokens"] <= free:
                    kept.append(t)
                    free -= t["n_tokens"]
            room = min(history, free)
            recent: list[dict] = []
            for t in reversed(held[leading:]):
                room -= t["n_tokens"]
                if room < 0:
                    break
                recent.insert(0, t)
            held, leading = kept + recent, len(kept)
            repeated = len(held)
            before = total - sum(t["n_tokens"] for t in held)
        only_system = only_system and turn["role"] == "system" and number == 0
        if only_system and sum(t["n_tokens"] for t in system) + turn["n_tokens"] <= budget:
            system.append(turn)
            leading += 1
        held.append(turn)
        total += turn["n_tokens"]
    if held:
        yield window()


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 512,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into training windows.

    Turns are taken in the order of ``turn``, null first; equal ones by role
    and text.  Null roles and texts count as empty.  Returns one row per
    window: its text, its tokens, how many leading turns it repeats, and the
    start and end of each target in characters.  Tokens are counted before
    the shuffle; a conversation then streams through one task, which holds
    one window at a time however long the conversation is.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("text string, start int, n_tokens long")
    def formatted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for roles, texts in batches:
            out = []
            for role, text in zip(roles.to_pylist(), texts.to_pylist()):
                head = OPEN + escape(role or "") + MIDDLE
                whole = head + escape(text or "") + END
                out.append({"text": whole, "start": len(head), "n_tokens": len(encoder.encode_ordinary(whole))})
            yield pa.array(out, TURN)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(({"conv_id": conv, **w} for conv, turns in groupby(rows, key=lambda r: r["conv_id"])
                             for w in windows(turns, budget, history)), WINDOW_TYPE)

    turns = conversations.select("conv_id", "turn", "role", "text", formatted("role", "text").alias("f"))
    return (turns.select("conv_id", "turn", "role", "f.text", "f.start", "f.n_tokens")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, WINDOWS))


WINDOW_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()),
    ("n_repeated", pa.int32()), ("loss_starts", pa.list_(pa.int32())), ("loss_ends", pa.list_(pa.int32()))])
DIGEST_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def read_turns(window: dict) -> list[tuple[str, str]]:
    """Role and text of the turns that a window adds."""
    turns = []
    for piece in window["text"].split(END)[window["n_repeated"]:-1]:
        role, text = piece[len(OPEN):].split(MIDDLE, 1)
        turns.append((unescape(role), unescape(text)))
    return turns


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest what formatted windows say: one row per conversation.

    ``turns_sha256`` covers role, line end, text, line end of every turn;
    ``loss_sha256`` all text under the loss mask.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches((_digest(conv, found) for conv, found in groupby(rows, key=lambda r: r["conv_id"])),
                            DIGEST_TYPE)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(digest, DIGESTS)


def _digest(conv_id: int | None, found: Iterator[dict]) -> dict:
    n_turns = loss_chars = chars = 0
    turns, loss = hashlib.sha256(), hashlib.sha256()
    for window in found:
        chars += len(window["text"])
        for role, text in read_turns(window):
            n_turns += 1
            turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        for start, end in zip(window["loss_starts"], window["loss_ends"]):
            text = unescape(window["text"][start:end])
            loss_chars += len(text)
            loss.update(text.encode("utf-8", "surrogatepass"))
    return {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(), "formatted_chars": chars}
