"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of per-turn token counts. Every window starts with the
conversation's system turn and repeats some recent history. The loss mask covers only the first occurrence of each
assistant turn.

No task holds more than a block of turns. Longer conversations are indexed across tasks and partitioned into blocks,
each including the system turn and the history required by its first window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    ddl_to_arrow_schema,
    bounded_slices,
    byte_lengths,
    map_batches,
    lengths_to_offsets,
)
from tickpulse.llm.chat_template import BOS_MARKER, render_turn
from tickpulse.llm.corpus import broadcast_if_small, text_or_empty
from tickpulse.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder
from tickpulse.operators.joins import null_safe_join
from tickpulse.operators.running import with_preceding_sums
from tickpulse.workspace import shared, materialize_to_parquet

_WINDOW_SCHEMA = """
    conv_id long, first_turn long, n_repeated int, n_new int, n_tokens long, over_budget boolean,
    text string, loss_spans array<struct<start: long, end: long>>
"""
_FORMAT_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class WindowSettings:
    """Size limits for training windows.

    A window holds at most ``max_tokens`` tokens. Its history is limited to ``history_turns`` turns and half of the
    available token budget. A new window also starts at every multiple of ``block_turns``.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    block_turns: int = 256
    tokenizer_file: str = DEFAULT_TOKENIZER


def choose_spans(
    token_counts: np.ndarray, start: int, budget: int, history_turns: int
) -> Iterator[tuple[int, int, int]]:
    """Split the turns from ``start`` onward into windows, yielding (history start, first new turn, end) for each.

    Every window has at least one new turn, even if that turn alone exceeds the budget.
    """
    prefix_sums = lengths_to_offsets(token_counts)
    while start < len(token_counts):
        min_history_start = np.searchsorted(
            prefix_sums,
            max(prefix_sums[start + 1] - budget, prefix_sums[start] - budget // 2),
        )
        history_start = min(start, max(start - history_turns, int(min_history_start)))
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[history_start] + budget, "right"
                )
            )
            - 1,
        )
        yield history_start, start, end
        start = end


def _build_block_windows(
    block: dict, token_counts: np.ndarray, bos_tokens: int, settings: WindowSettings
) -> Iterator[dict]:
    turns = block["turns"]
    n_system = int(turns[0]["position"] == 0 and turns[0]["role"] == "system")
    first_new = sum(turn["position"] < block["first_turn"] for turn in turns)
    budget = settings.max_tokens - bos_tokens - token_counts[:n_system].sum()
    spans = list(
        choose_spans(
            token_counts[n_system:],
            max(0, first_new - n_system),
            budget,
            settings.history_turns,
        )
    )
    for history_start, _, end in spans or [(0, 0, 0)]:
        turn_indices = [
            *range(n_system),
            *range(n_system + history_start, n_system + end),
        ]
        n_repeated = sum(i < first_new for i in turn_indices)
        n_tokens = bos_tokens + int(token_counts[turn_indices].sum())
        yield {
            "conv_id": block["conv_id"],
            "first_turn": turns[first_new]["position"],
            "n_repeated": n_repeated,
            "n_new": len(turn_indices) - n_repeated,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > settings.max_tokens,
        } | _render_text_and_loss_mask([turns[i] for i in turn_indices], n_repeated)
        first_new = n_system + end


def _render_text_and_loss_mask(turns: Sequence[dict], n_repeated: int) -> dict:
    parts = [BOS_MARKER]
    loss_spans = []
    offset = len(BOS_MARKER)
    for i, turn in enumerate(turns):
        prefix, body, suffix = turn["parts"]
        if i >= n_repeated and turn["role"] == "assistant":
            loss_spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
        parts += turn["parts"]
        offset += len(prefix) + len(body) + len(suffix)
    return {"text": "".join(parts), "loss_spans": loss_spans}


def _turn_struct(position: Column, role: Column, text: Column) -> Column:
    return F.struct(
        position.cast("long").alias("position"), role.alias("role"), text.alias("text")
    )


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", "role", "text"))
    )
    indexed_turns = F.transform(
        sorted_turns, lambda turn, i: _turn_struct(i, turn["role"], turn["text"])
    )
    return turns_df.groupBy("conv_id").agg(
        F.lit(0).cast("long").alias("first_turn"), indexed_turns.alias("turns")
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Return distinct turns with their ``count`` and their first ``position`` in the conversation."""
    distinct_df = (
        turns_df.groupBy(*turns_df.columns)
        .count()
        .withColumn("unnumbered", F.col("turn").isNull())
    )
    cumulative_df = with_preceding_sums(
        distinct_df, ["conv_id"], ["unnumbered", "turn", "role", "text"], ["count"]
    )
    return materialize_to_parquet(
        cumulative_df.select(
            "conv_id", "role", "text", "count", F.col("count_before").alias("position")
        )
    )


def _split_conversations(turns_df: DataFrame, settings: WindowSettings) -> DataFrame:
    block_size = settings.block_turns
    history_turns = settings.history_turns
    indexed_df = _with_turn_positions(turns_df)
    first_pos = F.col("position")
    last_pos = F.col("position") + F.col("count") - 1
    block_start = F.col("first_turn")
    exploded_df = indexed_df.withColumn(
        "first_turn",
        F.explode(
            F.sequence(
                first_pos - first_pos % block_size,
                last_pos + history_turns,
                F.lit(block_size),
            )
        ),
    )
    positions = F.sequence(
        F.greatest(first_pos, block_start - history_turns),
        F.least(last_pos, block_start + block_size - 1),
    )
    turn_structs = F.transform(
        positions, lambda position: _turn_struct(position, F.col("role"), F.col("text"))
    )
    sorted_turns = F.sort_array(F.flatten(F.collect_list(turn_structs))).alias("turns")
    blocks_df = (
        exploded_df.repartition("conv_id", "first_turn")
        .groupBy("conv_id", "first_turn")
        .agg(sorted_turns)
    )
    blocks_df = blocks_df.filter(F.element_at("turns", -1)["position"] >= block_start)

    system_turn = _turn_struct(first_pos, F.col("role"), F.col("text")).alias("system")
    system_turns_df = indexed_df.filter("position = 0 AND role = 'system'").select(
        "conv_id", system_turn
    )
    needs_system_turn = F.col("system").isNotNull() & (
        F.col("turns")[0]["position"] > 0
    )
    turns_with_system = F.when(
        needs_system_turn, F.array_prepend("turns", F.col("system"))
    ).otherwise(F.col("turns"))
    return null_safe_join(
        blocks_df, broadcast_if_small(system_turns_df), ["conv_id"], "left"
    ).select("conv_id", "first_turn", turns_with_system)


def _build_blocks(conversations: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return one row per block: ``conv_id``, the ``first_turn`` position, and the indexed ``turns`` with context."""
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    turns_df = conversations.select(F.col("conv_id").cast("long"), "turn", *text_cols)
    long_conv_ids_df = materialize_to_parquet(
        turns_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > settings.block_turns)
        .drop("count")
    )
    if long_conv_ids_df.isEmpty():
        return _group_whole_conversations(turns_df)
    long_conv_ids_df = broadcast_if_small(long_conv_ids_df)
    short_convs_df, long_convs_df = (
        null_safe_join(turns_df, long_conv_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _group_whole_conversations(short_convs_df).union(
        _split_conversations(long_convs_df, settings)
    )


def build_chat_windows(
    conversations: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows in which each turn is new exactly once.

    A window's ``text`` has ``n_repeated`` context turns followed by ``n_new`` new turns, starting at position
    ``first_turn`` of the conversation. ``loss_spans`` are the code point ranges of the new assistant texts.
    ``n_tokens`` is the sum of per-turn token counts, which is exact for tokenizers that discard whitespace. Turns are
    never truncated: one that does not fit alongside the system turn gets a window flagged ``over_budget``.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are kept as separate turns.
    Null roles and texts are treated as empty strings, and null IDs form a single conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    encoder = shared(conversations.sparkSession, TokenEncoder(settings.tokenizer_file))
    schema = ddl_to_arrow_schema(_WINDOW_SCHEMA)

    def format_blocks(blocks: list[dict]) -> Iterator[dict]:
        turns = [turn for block in blocks for turn in block["turns"]]
        for turn in turns:
            turn["parts"] = render_turn(turn["role"], turn.pop("text"))
        rendered = pa.array([*("".join(turn["parts"]) for turn in turns), BOS_MARKER])
        token_counts = encoder.value.encode(rendered).value_lengths().to_numpy()
        for block, start in zip(
            blocks,
            lengths_to_offsets([len(block["turns"]) for block in blocks]),
            strict=False,
        ):
            yield from _build_block_windows(
                block,
                token_counts[start : start + len(block["turns"])],
                int(token_counts[-1]),
                settings,
            )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch["turns"]
            block_bytes = np.diff(
                lengths_to_offsets(byte_lengths(turns.values.field("text")) + 256)[
                    turns.offsets.to_numpy()
                ]
            )
            for row_slice in bounded_slices(block_bytes, _FORMAT_CHUNK_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(format_blocks(batch[row_slice].to_pylist())), schema
                )

    return _build_blocks(conversations, settings).mapInArrow(
        format_batches, _WINDOW_SCHEMA
    )
