"""Keyword matching and tokenization expressions for headlines."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpulse.functions.columns import ColumnOrName
from tickpulse.market import DEFAULT_KEYWORDS, GENERAL_TICKER


def contains_any(lowercase_text: Column, terms: Sequence[str]) -> Column:
    """Check whether ``lowercase_text`` contains any term as a literal substring, ignoring word boundaries."""
    return reduce(
        operator.or_,
        (lowercase_text.contains(term.lower()) for term in terms),
        F.lit(False),
    )


def map_ticker(
    headline: ColumnOrName, keywords: Mapping[str, Sequence[str]] = DEFAULT_KEYWORDS
) -> Column:
    """Return the first ticker in ``keywords`` with a keyword in the headline, or GENERAL if none match.

    This runs one substring search per keyword, so it is best for short lists. For a keyword table, see
    :class:`tickpulse.operators.keywords.KeywordMatcher`.
    """
    lowercase_headline = F.lower(headline)
    candidates = [
        F.when(contains_any(lowercase_headline, terms), ticker)
        for ticker, terms in keywords.items()
    ]
    return F.coalesce(*candidates, F.lit(GENERAL_TICKER))


def words(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and tokenize it into words matching ``[a-z]+``."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
