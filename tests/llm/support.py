"""Synthetic corpora and helpers for testing the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, fixture_data_dir

_SYLLABLES = "ka lo mi ne su ta ri vo ze pa qua dor fen gil hé üb ñor wex".split()

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block candidate count group key label length listed_id n n_words node notices partition piece place position row
    score secrets slice start term text_hash times token trains
""".split()

# Null and empty texts, a duplicate row, a duplicate id, null ids, and special characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "twice the same row"),
    (-4, "twice the same row"),
    (-4, "another text under that id"),
    (None, "no id at all"),
    (None, None),
    (-5, "\x00 ÀÉ İ ß 日本語 😀\x1c<|endoftext|> it's"),
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for idx in rng.sample(range(len(words)), n_replacements):
        words[idx] = f"new{rng.getrandbits(24)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns whose names collide with the operators' columns."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def read_fixture_rows(
    table_name: str = "documents", columns: tuple[str, ...] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{fixture_data_dir()}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def edit_distance(source: str, target: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance or, if ``anywhere`` is set, its minimum over all substrings of ``target``."""
    costs = [0] * (len(target) + 1) if anywhere else list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]
