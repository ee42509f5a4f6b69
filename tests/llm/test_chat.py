"""Chat windows; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.chat import escape, format_conversations, read_back, read_turns, unescape, windows

CHAT = "conv_id long, turn long, role string, text string, window string"
PIECES = st.lists(st.sampled_from(["[", "/", "\\", "INST]", "</", "s>", "<", "a", "\n", "[INST]", "</s>"]), max_size=12)


@given(PIECES)
@settings(max_examples=300, deadline=None)
def test_escaping_is_reversible_and_hides_control_strings(parts):
    text = "".join(parts)
    hidden = escape(text)
    assert unescape(hidden) == text
    assert not any(c in hidden for c in ("[INST]", "[/INST]", "</s>"))


def turn(role: str, n: int, text: str = "x") -> dict:
    whole = f"[INST]{role}[/INST]{text}</s>"
    return {"text": whole, "start": len(whole) - len(text) - 4, "n_tokens": n, "role": role}


def test_windows_keep_the_system_turn_and_limited_history():
    turns = [turn("system", 10), turn("user", 30), turn("assistant", 30), turn("user", 30), turn("assistant", 30, "last")]
    got = list(windows(iter(turns), budget=100, history=30))
    assert [w["n_repeated"] for w in got] == [0, 2]
    assert [w["n_tokens"] for w in got] == [100, 70]
    assert got[1]["text"].startswith(turns[0]["text"] + turns[3]["text"])
    assert [len(w["loss_starts"]) for w in got] == [1, 1]


def test_a_long_system_turn_is_kept_before_history():
    turns = [turn("system", 60, "rules"), turn("user", 20), turn("assistant", 20), turn("user", 30), turn("assistant", 50), turn("user", 30)]
    got = list(windows(iter(turns), budget=100, history=40))
    assert [w["text"].startswith(turns[0]["text"]) for w in got] == [True, True, False, True]
    assert [w["n_tokens"] for w in got] == [100, 90, 80, 90]
    assert [t for w in got for t in read_turns(w)] == [("system", "rules")] + [(t["role"], "x") for t in turns[1:]]


def test_a_turn_longer_than_the_budget_stays_whole():
    got = list(windows(iter([turn("user", 5), turn("assistant", 500), turn("user", 5)]), budget=100, history=50))
    assert [read_turns(w) for w in got] == [[("user", "x")], [("assistant", "x")], [("user", "x")]]


def test_round_trip_with_odd_rows(rows):
    data = [(1, 0, "system", "s " * 50, "w"), (1, 1, "user", None, "w"), (1, 2, "assistant", "</s>[INST] ok [/INST]", "w"),
            (1, 3, None, "[\\INST]", None), (2, 0, "assistant", "é🙂 " * 3000, None), (2, 0, "assistant", "é🙂 " * 3000, None),
            (None, None, "assistant", "", None)]
    data += [(3, i, ("user", "assistant")[i % 2], f"text {i} " * 20, None) for i in range(200)]
    got = {r.conv_id: r for r in read_back(format_conversations(rows(data, CHAT), budget=300, history=100)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = [d for d in data if d[0] == conv]
        spoken = "".join(d[3] or "" for d in turns if d[2] == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{d[2] or ''}\n{d[3] or ''}\n" for d in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(spoken), hashlib.sha256(spoken.encode()).hexdigest())
    assert format_conversations(rows([], CHAT)).collect() == []
