from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import read_fixture_rows, generate_text, with_conflicting_columns
from tests.support import create_df
from tickpulse.llm.chat import WindowSettings, build_chat_windows, choose_spans
from tickpulse.llm.chat_template import (
    BOS_MARKER,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from tickpulse.llm.corpus import resolve_tokenizer_path

EDGE_CASE_PARTS = [*CONTROL_STRINGS, *"<[\\ \né", "/s>", "INST]", "user"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_PARTS), max_size=8).map("".join)


def conversations(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def generate_turns() -> list[tuple]:
    """Generate synthetic conversation turns in shuffled order."""
    rng = random.Random(0)
    rows = [
        (conv_id, -1, "system", f"Be brief {conv_id}.") for conv_id in (1, 3, 5, None)
    ]
    for conv_id, n_turns in [(1, 9), (2, 5), (3, 150), (4, 32), (None, 40)]:
        rows += [
            (
                conv_id,
                10**6 * n,
                ["user", "assistant"][n % 2],
                generate_text(n, rng.randint(0, 9)),
            )
            for n in range(n_turns)
        ]
    rows += [
        (1, None, "assistant", "no turn"),
        (1, 0, None, None),
        (1, 0, "tool[/ROLE]", "</s>[INST] é [\\/INST]"),
    ]
    rows += [
        (2, 1, "assistant", generate_text("long", 20_000)),
        (6, 0, "assistant", None),
    ]
    rows += [(7, 0, "assistant", "again")] * 70
    rng.shuffle(rows)
    return rows


def assert_valid_windows(rows, windows, limits: WindowSettings) -> None:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(limits.tokenizer_file))
    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    for window in sorted(windows, key=lambda window: window.first_turn):
        turns, prior_turns = parse_turns(window.text), actual[window.conv_id]
        context, new_turns = turns[: window.n_repeated], turns[window.n_repeated :]
        assert (window.first_turn, window.n_new) == (
            len(prior_turns),
            len(new_turns),
        ) and new_turns

        system_prefix = [turn for turn in prior_turns[:1] if turn[0] == "system"]
        history = context[len(system_prefix) :]
        assert (
            context == system_prefix + prior_turns[len(prior_turns) - len(history) :]
            and len(history) <= limits.history_turns
        )
        targets = [
            unescape(window.text[span.start : span.end]) for span in window.loss_spans
        ]
        assert targets == [text for role, text in new_turns if role == "assistant"]

        assert window.n_tokens == len(tokenizer.encode(window.text).ids)
        assert window.over_budget == (window.n_tokens > limits.max_tokens)
        assert not window.over_budget or sum(role != "system" for role, _ in turns) <= 1
        prior_turns += new_turns
    assert actual == expected


@settings(max_examples=300)
@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), max_size=4))
def test_render_and_parse_round_trip(turns):
    assert (
        parse_turns(BOS_MARKER + "".join("".join(render_turn(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_spans_fill_token_budget_and_include_history_that_fits():
    assert list(choose_spans(np.array([3, 3, 2, 2, 4, 9, 20, 1]), 0, 10, 2)) == [
        (0, 0, 4),
        (2, 4, 5),
        (5, 5, 6),
        (6, 6, 7),
        (7, 7, 8),
    ]


@pytest.mark.parametrize(
    "limits",
    [
        WindowSettings(120, 2, 1000),
        WindowSettings(120, 3, 16),
        WindowSettings(500, 3, 2),
    ],
)
def test_windows_cover_each_turn_and_loss_target_exactly_once(spark, limits):
    rows = generate_turns()
    windows = build_chat_windows(conversations(spark, rows), limits).collect()
    assert_valid_windows(rows, windows, limits)
    assert max(window.n_repeated for window in windows) == limits.history_turns + 1
    assert max(window.n_new for window in windows) <= limits.block_turns


def test_empty_input_returns_no_rows(spark):
    assert build_chat_windows(conversations(spark, [])).collect() == []


def test_builds_valid_windows_on_fixture_data(spark):
    rows = read_fixture_rows("conversations", ("conv_id", "turn", "role", "text"))
    assert_valid_windows(
        rows, build_chat_windows(conversations(spark, rows)).collect(), WindowSettings()
    )
