"""Multi-pattern matching of a text column against a table of keyword rules."""

from __future__ import annotations

import string
from collections.abc import Sequence
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickpulse.functions.columns import ColumnOrName
from tickpulse.operators.skew import salted_lookup_join

MAX_BROADCAST_RULES = 200_000

_HITS_TYPE = "array<struct<rule_id: bigint, ticker: string, whole_word: boolean>>"
_ANCHOR_LENGTH = 6


class KeywordMatcher:
    """Match text against a rules table with ``rule_id``, ``ticker`` and a lowercase ``keyword``.

    Up to ``max_broadcast_rules`` rules are broadcast as an Aho-Corasick automaton, which scans each text once
    regardless of the number of rules and needs no shuffle. Larger tables fall back to a join.
    """

    def __init__(
        self, rules_df: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
    ) -> None:
        self._rules = rules_df.select("rule_id", "ticker", "keyword")
        collected_rules = self._rules.limit(max_broadcast_rules + 1).collect()
        use_automaton = 0 < len(collected_rules) <= max_broadcast_rules and all(
            rule.keyword for rule in collected_rules
        )
        self._automaton = (
            self._broadcast_automaton(sorted(collected_rules))
            if use_automaton
            else None
        )

    def with_first_hit(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Add ``hit``: the ``rule_id`` and ``ticker`` of the matching rule with the lowest ``rule_id``.

        With the automaton, this is much cheaper than taking the first element from :meth:`with_hits`.
        """
        if self._automaton is None:
            return (
                self._join_hits(df, F.lower(text_col))
                .withColumn("hit", F.get("hits", 0))
                .drop("hits")
            )
        automaton_broadcast = self._automaton

        @F.arrow_udf("rule_id bigint, ticker string")
        def find_first_hit(texts: pa.Array) -> pa.Array:
            automaton, rule_ids, tickers = automaton_broadcast.value
            encoded = texts.dictionary_encode()
            no_hit = [[None]]
            hits_per_text = (
                map(itemgetter(1), automaton.iter(text))
                for text in encoded.dictionary.to_pylist()
            )
            rule_indices = pa.array(
                [min(hits, default=no_hit)[0][0] for hits in hits_per_text], pa.int32()
            ).take(encoded.indices)
            return pa.StructArray.from_arrays(
                [rule_ids.take(rule_indices), tickers.take(rule_indices)],
                ["rule_id", "ticker"],
            )

        return df.withColumn("hit", find_first_hit(F.lower(text_col)))

    def with_hits(self, df: DataFrame, text_col: ColumnOrName) -> DataFrame:
        """Add ``hits``: the rules whose keyword occurs in the lowercased text, in ascending ``rule_id`` order.

        ``whole_word`` is true if at least one occurrence has no a-z or 0-9 directly before or after it. Null
        text yields an empty array.
        """
        if self._automaton is None:
            return self._join_hits(df, F.lower(text_col))
        return df.withColumn("hits", self._all_hits(F.lower(text_col)))

    def _broadcast_automaton(self, rules: Sequence[Row]) -> Broadcast:
        automaton = ahocorasick.Automaton()
        for index, rule in enumerate(rules):
            rule_indices, _ = automaton.get(rule.keyword, ((), 0))
            automaton.add_word(
                rule.keyword, ((*rule_indices, index), len(rule.keyword))
            )
        automaton.make_automaton()
        rule_ids = pa.array([rule.rule_id for rule in rules], pa.int64())
        tickers = pa.array([rule.ticker for rule in rules], pa.string())
        return self._rules.sparkSession.sparkContext.broadcast(
            (automaton, rule_ids, tickers)
        )

    def _all_hits(self, lowercase_text: Column) -> Column:
        automaton_broadcast = self._automaton
        word_chars = frozenset(string.ascii_lowercase + string.digits)

        @F.arrow_udf(_HITS_TYPE)
        def find_all_hits(texts: pa.Array) -> pa.Array:
            automaton, rule_ids, tickers = automaton_broadcast.value
            offsets = [0]
            hit_indices = []
            whole_word_flags = []
            for text in texts.to_pylist():
                whole_word_by_rule = {}
                for end_pos, (rule_indices, length) in automaton.iter(text or ""):
                    prev_char = text[end_pos - length] if end_pos >= length else ""
                    is_whole_word = (
                        prev_char not in word_chars
                        and text[end_pos + 1 : end_pos + 2] not in word_chars
                    )
                    for index in rule_indices:
                        whole_word_by_rule[index] = (
                            is_whole_word or whole_word_by_rule.get(index, False)
                        )
                for index in sorted(whole_word_by_rule):
                    hit_indices.append(index)
                    whole_word_flags.append(whole_word_by_rule[index])
                offsets.append(len(hit_indices))
            index_array = pa.array(hit_indices, pa.int32())
            fields = [
                rule_ids.take(index_array),
                tickers.take(index_array),
                pa.array(whole_word_flags, pa.bool_()),
            ]
            hits = pa.StructArray.from_arrays(
                fields, ["rule_id", "ticker", "whole_word"]
            )
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hits)

        return find_all_hits(lowercase_text)

    def _join_hits(self, df: DataFrame, lowercase_text: Column) -> DataFrame:
        """Add ``hits`` by joining every position of each distinct text to the rules on the keyword prefix."""
        rules_df = self._rules.withColumn(
            "anchor", F.substring("keyword", 1, _ANCHOR_LENGTH)
        )
        max_keyword_length, anchor_lengths = rules_df.agg(
            F.max(F.length("keyword")), F.collect_set(F.length("anchor"))
        ).first()
        no_hits = F.array().cast(_HITS_TYPE)
        if not anchor_lengths:
            return df.withColumn("hits", no_hits)

        # Each excerpt fits the longest keyword plus one character on either side for the word boundary check.
        texts_df = (
            df.select(lowercase_text.alias("text"))
            .filter(F.isnotnull("text"))
            .distinct()
        )
        padded_df = texts_df.select(
            F.sha2("text", 256).alias("digest"),
            F.concat(F.lit(" "), "text").alias("text"),
        )
        start_positions = F.sequence(F.lit(1), F.length("text"))
        excerpts = F.transform(
            start_positions,
            lambda start: F.substring("text", start, max_keyword_length + 2),
        )
        anchors = F.array_distinct(
            F.array(*(F.substring("excerpt", 2, length) for length in anchor_lengths))
        )
        excerpts_df = padded_df.select(
            "digest", F.explode(excerpts).alias("excerpt")
        ).withColumn("anchor", F.explode(anchors))

        keyword_length = F.length("keyword")
        boundary_chars = F.concat(
            F.substring("excerpt", 1, 1), F.substring("excerpt", keyword_length + 2, 1)
        )
        hits_df = (
            excerpts_df.join(rules_df, "anchor")
            .filter(F.substring("excerpt", 2, keyword_length) == F.col("keyword"))
            .groupBy("digest", "rule_id", "ticker")
            .agg(F.bool_or(~boundary_chars.rlike("[a-z0-9]")).alias("whole_word"))
            .groupBy("digest")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rule_id", "ticker", "whole_word"))
                ).alias("hits")
            )
        )
        joined_df = salted_lookup_join(
            df.withColumn("digest", F.sha2(lowercase_text, 256)), hits_df, ["digest"]
        )
        return joined_df.select(*df.columns, F.coalesce("hits", no_hits).alias("hits"))
