"""Compile regular expressions to Boolean trigram queries and evaluate them against an inverted index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes with A-Z
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from tickpulse.llm.arrays import (
    byte_lengths,
    concat_bytes,
    run_start_mask,
    count_values,
)

# A subpattern that matches more exact strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``every`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    every: bool
    terms: frozenset[int | TrigramQuery]

    def trigrams(self) -> set[int]:
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, int) else term.trigrams())
        }

    def candidates(self, postings: Mapping[int, np.ndarray]) -> np.ndarray:
        """Intersect or union the sorted posting lists, shortest first. The query must have at least one term."""
        empty = np.empty(0, np.int64)
        posting_lists = [
            postings.get(t, empty) if isinstance(t, int) else t.candidates(postings)
            for t in self.terms
        ]
        posting_lists.sort(key=len)
        if self.every and not len(posting_lists[0]):
            return empty
        return reduce(np.intersect1d if self.every else np.union1d, posting_lists)


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.every else [query])
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def trigram(three_bytes: bytes) -> int:
    return int.from_bytes(three_bytes, "little")


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    """Convert a set of exact strings to a query requiring all trigrams of any one string. Queries pass through."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(trigram(s[i : i + 3]) for i in range(len(s) - 2)))
        for s in known
    )


def _analyze_sequence(
    parts: Iterable[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    exact_strings, required = {b""}, []
    for part in parts:
        if isinstance(part, TrigramQuery):
            exact_strings, required = {b""}, [*required, _as_query(exact_strings), part]
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            exact_strings, required = part, [*required, _as_query(exact_strings)]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_pattern(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the exact strings a parsed pattern matches if there are few, otherwise a query all matches satisfy."""
    return _analyze_sequence(_analyze_node(*node) for node in nodes)


def _analyze_node(opcode: int, operand) -> set[bytes] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return {chr(operand).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if operand[1] - operand[0] < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(operand[0], operand[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in operand])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_pattern(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN if not operand[1] & re.UNICODE:
            return _analyze_pattern(operand[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_pattern(body)])
            unroll_count = min(min_repeats, 3)
            return _analyze_sequence(
                [_analyze_pattern(body)] * unroll_count
                + [MATCH_ALL] * (max_repeats > unroll_count)
            )
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every text matching ``pattern`` satisfies, under ``re.ASCII`` semantics.

    The query has no terms if the pattern has no required trigrams.
    """
    return _as_query(_analyze_pattern(syntax.parse(pattern, re.ASCII)))


def build_inverted_index(
    texts: pa.Array, trigram_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index a segment of texts, returning its trigrams, their posting list offsets, and the postings as row indices.

    ``trigram_mask`` is an optional Boolean mask over all possible trigrams that selects which ones to index.
    """
    content = concat_bytes(texts).lower()
    trigrams = (
        np.ndarray(len(content), "<u4", content + bytes(4), strides=(1,)) & 0xFFFFFF
    )
    positions = (
        np.arange(len(trigrams))
        if trigram_mask is None
        else np.flatnonzero(trigram_mask.take(trigrams))
    )
    text_ends = np.cumsum(byte_lengths(texts))
    row_ids = np.searchsorted(text_ends, positions, "right")
    in_bounds = positions + 3 <= text_ends[row_ids]
    entries, _ = count_values(
        trigrams[positions[in_bounds]].astype(np.int64) << 32 | row_ids[in_bounds]
    )
    run_starts = np.flatnonzero(run_start_mask(entries >> 32))
    return (
        entries[run_starts] >> 32,
        np.append(run_starts, len(entries)),
        entries & 0xFFFFFFFF,
    )
