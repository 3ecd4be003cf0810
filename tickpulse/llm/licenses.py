"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every occurrence contains at least
one seed unchanged, so a single Aho-Corasick pass over the text finds all candidates. Only these few candidates are
verified with the ``regex`` library's fuzzy matching.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import lengths_to_offsets, make_text_udf
from tickpulse.llm.corpus import repartition_if_small, read_documents, text_or_empty

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed when matching it."""

    label: str
    wording: str
    max_edits: int = 0


# The names of four licenses, matched exactly.
BASE_NOTICES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

# The names and standard phrases of common licenses, allowing about one edit per twelve characters.
# This allows no edits for "cc by", which is one edit away from ordinary text such as "cc my".
NOTICES = (
    *(
        replace(notice, max_edits=round(len(notice.wording) / 12))
        for notice in BASE_NOTICES
    ),
    Notice("gpl", "the GNU General Public License", 3),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("apache", "Licensed under the Apache License", 3),
    Notice("apache-2.0", "Apache License, Version 2.0", 1),
    Notice("mit", "under the MIT License", 1),
    Notice("mit", "Permission is hereby granted, free of charge", 4),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("cc-by", "Creative Commons Attribution", 2),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "All rights reserved", 1),
)

_MATCH_TYPE = pa.struct(
    [("label", pa.string()), ("wording", pa.string())]
    + [(name, pa.int64()) for name in ("word", "start", "end", "edits")]
    + [("similarity", pa.float64())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_MATCH_TYPE))]
)


def _normalize_text(text: str) -> tuple[str, int]:
    """Return the text's words joined by single spaces with A-Z lowercased, and the word count."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    return b" ".join(words).decode(), len(words)


class NoticeFinder:
    """Finds notices using one Aho-Corasick automaton for all seeds and one fuzzy regex per notice and edit distance."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._phrases = [_normalize_text(notice.wording)[0] for notice in notices]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase):
                raise ValueError(
                    f"The notice {notice.wording!r} cannot have {notice.max_edits} edits."
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice_index, end - 1))
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={n}}}")
                    for n in range(n_seeds)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notice matches."""
        normalized, n_words = _normalize_text(text)
        hits = self._seeds.iter(normalized) if self._notices else ()
        candidates = {
            (notice_index, hit_end - seed_end)
            for hit_end, occurrences in hits
            for notice_index, seed_end in occurrences
        }
        matches = {self._verify(normalized, *candidate) for candidate in candidates} - {
            None
        }
        return n_words, (
            self._placed(text, _deduplicate_overlapping_matches(matches))
            if matches
            else []
        )

    def _verify(
        self, normalized: str, notice_index: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the best whole-word match near ``start`` as ``(notice_index, start, end, edits)``, or None."""
        end = start + len(self._phrases[notice_index])
        text_length = len(normalized)
        for edits, pattern in enumerate(self._patterns[notice_index]):
            shifts = range(-edits, edits + 1)
            starts = [
                pos
                for shift in shifts
                if (pos := start + shift) == 0
                or 0 < pos < text_length
                and normalized[pos - 1] == " "
            ]
            ends = [
                pos
                for shift in shifts
                if (pos := end + shift) == text_length
                or 0 < pos < text_length
                and normalized[pos] == " "
            ]
            for match_start, match_end in product(starts, ends):
                if match_start < match_end and pattern.fullmatch(
                    normalized[match_start:match_end]
                ):
                    return notice_index, match_start, match_end, edits
        return None

    def _placed(
        self, text: str, matches: Iterable[tuple[int, int, int, int]]
    ) -> list[tuple]:
        """Map match offsets in the normalized text to word indices and offsets in the original text."""
        spans = np.array([word.span() for word in _WORD_PATTERN.finditer(text)])
        normalized_starts = lengths_to_offsets(spans[:, 1] - spans[:, 0] + 1)
        records = []
        for notice_index, start, end, edits in sorted(
            matches, key=lambda match: (match[1], match[0])
        ):
            first_word, last_word = (
                np.searchsorted(normalized_starts, [start, end], "right") - 1
            )
            notice = self._notices[notice_index]
            similarity = 1 - edits / len(self._phrases[notice_index])
            records.append(
                (
                    notice.label,
                    notice.wording,
                    first_word,
                    spans[first_word, 0],
                    spans[last_word, 1],
                    edits,
                    similarity,
                )
            )
        return records


def _deduplicate_overlapping_matches(
    matches: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Among a notice's overlapping matches, keep the one with the fewest edits (earliest on ties) and all exact matches."""
    deduplicated = []
    for match in sorted(matches):
        notice_index, start, _, edits = match
        if (
            not deduplicated
            or deduplicated[-1][0] != notice_index
            or deduplicated[-1][2] <= start
            or edits == deduplicated[-1][3] == 0
        ):
            deduplicated.append(match)
        elif edits < deduplicated[-1][3]:
            deduplicated[-1] = match
    return deduplicated


def find_license_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the matches in ``text`` that are within a notice's maximum edit distance.

    Matching covers whole words and ignores ASCII case, punctuation and spacing. Each match has the notice's ``label``
    and ``wording``, the index of its first ``word``, ``start`` and exclusive ``end`` offsets in code points, its
    ``edits``, and a ``similarity`` of 1 minus the edits per character. Matches are sorted by start, then by notice
    order. A null or empty text has no words and no matches, and long texts are not truncated. All rows are preserved,
    including duplicates, as are all columns except the two output columns, which are overwritten. Empty input gives
    empty output.
    """
    finder = NoticeFinder(notices)
    scan_result = make_text_udf(
        lambda texts: [finder.scan(text) for text in texts.to_pylist()],
        _SCAN_RESULT_TYPE,
    )(text_or_empty())
    return repartition_if_small(documents).withColumns(
        {"n_words": scan_result["n_words"], "notices": scan_result["notices"]}
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license name positions, all matched labels and highest similarity."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_phrases = [notice.wording for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices",
        lambda match: match["wording"].isin(base_phrases) & (match["edits"] == 0),
    )
    return find_license_notices(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )
