"""Test the generic operators against reference implementations, with low thresholds to cover every code path."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.odd_tables import HEADLINES, KEYWORDS
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_query_plan,
    to_records,
    trade,
    values,
)
from tickpulse.operators.asof import with_last_price, with_totals_before
from tickpulse.operators.components import find_connected_components
from tickpulse.operators.correlations import pairwise_correlations
from tickpulse.operators.joins import fits_broadcast, prefilter_by_keys
from tickpulse.operators.keywords import KeywordMatcher
from tickpulse.operators.kmeans import fit_centres
from tickpulse.operators.percentiles import compute_exact_percentiles
from tickpulse.operators.running import (
    RUNNING_MAX,
    RUNNING_SUM,
    with_preceding_aggregates,
    accumulate_over_time,
    decayed_sums,
    with_rank,
)
from tickpulse.operators.skew import (
    SALTS_PER_TASK,
    SkewedKeys,
    salted_lookup_join,
    deterministic_salt,
)
from tickpulse.session import get_shuffle_parallelism


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def test_salting_splits_only_skewed_keys_and_splits_them_evenly(spark):
    df = spark.range(0, 2400, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    salted_df = (
        SkewedKeys.find(df, ["key"], min_piece_rows=100)
        .with_pieces(df)
        .withColumn("piece", deterministic_salt())
    )
    assert (
        values(salted_df.where("key = -1").groupBy("piece").count(), "count")
        == [100] * 8
    )
    assert values(salted_df.where("key != -1").select("piece").distinct(), "piece") == [
        0
    ]


def test_skew_detection_requires_large_share_of_total_rows(spark):
    total_salts = SALTS_PER_TASK * get_shuffle_parallelism(spark)
    df = spark.range(100 * total_salts).selectExpr(
        "if(id < 250, -1, id DIV 100) AS key"
    )
    assert SkewedKeys.find(df, ["key"], min_piece_rows=1).sizes[
        "pieces"
    ].to_pylist() == [3]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark,
        "key string, n int",
        zip(["hot", None] * 40 + ["cold", "absent"], itertools.count()),
    )
    lookup_df = create_df(
        spark,
        "key string, found int",
        [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
    )
    salted_df = salted_lookup_join(df, lookup_df, ["key"], how, min_piece_rows=5)
    assert "piece" in get_query_plan(salted_df)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_broadcast_size_is_measured_in_bytes_not_rows(spark):
    assert fits_broadcast(
        create_df(spark, "text string", [("x",)] * 10), limit_bytes=1000
    )
    assert not fits_broadcast(
        create_df(spark, "text string", [("x" * 1000,)]), limit_bytes=1000
    )
    assert not fits_broadcast(create_df(spark, "texts array<string>", [(["x"],)]))


def test_prefilter_applies_only_when_keys_fit_broadcast(spark):
    df = spark.range(100)
    keys_df = spark.range(97, 107)
    assert values(prefilter_by_keys(df, keys_df, "id"), "id") == [97, 98, 99]
    assert prefilter_by_keys(df, keys_df, "id", limit_bytes=100) is df


@pytest.mark.parametrize(
    "min_piece_rows",
    [10_000, 250, 150, 7],
    ids=["hours", "seconds", "instants", "pieces"],
)
def test_accumulate_over_time_matches_single_window_with_skewed_timestamps(
    spark, chance, min_piece_rows
):
    spans = [
        timedelta(days=3),
        timedelta(minutes=30),
        timedelta(microseconds=40),
        timedelta(0),
    ]
    timestamps = [
        at("23:00:00") + span * chance.random() for span in spans for _ in range(100)
    ]
    rows = [("hot", ts) for ts in timestamps] + [
        ("cold", ts) for ts in timestamps[::40]
    ]
    events_df = create_df(
        spark,
        "key string, t timestamp, total bigint, peak int",
        [
            (
                *row,
                chance.choice([None, 1, -7, 20]),
                chance.choice([None, chance.randrange(999)]),
            )
            for row in rows
        ],
    )
    running_window = Window.partitionBy("key").orderBy("t")
    assert_same_rows(
        accumulate_over_time(
            events_df,
            ["key"],
            "t",
            {"total": RUNNING_SUM, "peak": RUNNING_MAX},
            min_piece_rows,
        ),
        events_df.withColumns(
            {
                "total": F.sum("total").over(running_window),
                "peak": F.max("peak").over(running_window),
            }
        ),
    )


def test_preceding_aggregates_over_nested_blocks_match_single_window(spark, chance):
    rows = [
        (key, step, chance.choice([None, 1, 5]))
        for key in "ab"
        for step in chance.sample(range(-500, 500), 60)
    ]
    df = create_df(spark, "key string, step int, n int", rows)
    block_fns = [lambda step: F.floor(step / 10), lambda block: F.floor(block / 10)]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        with_preceding_aggregates(df, ["key"], "step", {"n": RUNNING_SUM}, block_fns),
        df.withColumn("n_before", F.sum("n").over(preceding_window)),
    )


def test_ties_share_rank_and_leave_gaps_across_blocks(spark):
    df = create_df(
        spark,
        "score double",
        [(score,) for score in (0.0, -0.0, None, 2.5, 2.5, 2.75, -1.0)],
    )
    ranked = values(
        with_rank(df, "rank", F.col("score"), block_width=1), "score", "rank"
    )
    assert ranked == [
        (None, None),
        (-1.0, 6),
        (0.0, 4),
        (0.0, 4),
        (2.5, 2),
        (2.5, 2),
        (2.75, 1),
    ]


def test_decayed_sums_match_recurrence_across_blocks_and_long_gaps(spark, chance):
    steps = sorted({*range(-400, 400), *chance.sample(range(400, 9000), 50), 10**6})
    rows = [("key", step, *[chance.uniform(1, 9)] * 2) for step in steps]
    decays = {"fast": 0.5, "slow": 0.99}
    series_df = create_df(
        spark, "key string, step bigint, fast double, slow double", rows
    )
    result_df = decayed_sums(series_df, ["key"], "step", decays)
    for name, decay in decays.items():
        expected = [
            sum(
                value * decay ** (now - step)
                for _, step, value, _ in rows
                if step <= now
            )
            for now in steps
        ]
        assert [total for _, total in values(result_df, "step", name)] == pytest.approx(
            expected, rel=1e-11
        )


def test_last_price_excludes_future_and_stale_prices(spark):
    ticks = [
        trade(trade_id="b", price=1.0),
        trade(trade_id="a", price=2.0),
        trade("10:00:01", ticker="OTHER"),
    ]
    times = ["09:59:59.999999", "10:00:00", "10:01:00", "10:01:00.000001"]
    probes_df = create_df(
        spark,
        "ticker string, instant timestamp",
        [("NVDA", at(time)) for time in times],
    )
    result_df = with_last_price(
        probes_df, create_df(spark, "raw_trades", ticks), max_age_seconds=60
    )
    assert [price for _, price in values(result_df, "instant", "price")] == [
        None,
        1.0,
        1.0,
        None,
    ]


def test_totals_before_exclude_trades_at_same_timestamp(spark):
    trades_df = create_df(
        spark,
        "raw_trades",
        [trade(volume=5), trade(volume=5), trade("07 10:00:00", volume=1)],
    )
    times = ["10:00:00", "10:00:00.000001", "09 00:00:00"]
    probes_df = create_df(
        spark,
        "ticker string, instant timestamp",
        [("NVDA", at(time)) for time in times],
    )
    assert values(
        with_totals_before(probes_df, trades_df, {"shares": F.col("volume")}), "shares"
    ) == [0, 10, 11]


def test_exact_percentiles_match_numpy(spark, chance):
    groups = {
        "wide": [
            chance.choice([-1, 1]) * chance.lognormvariate(0, 6) for _ in range(500)
        ],
        "narrow": [1000 + chance.random() / 1000 for _ in range(200)],
        "tied": [0.0] * 50 + [3.0] * 50,
        None: [4.0],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    actual = to_records(
        compute_exact_percentiles(
            create_df(spark, "key string, value double", rows),
            ["key"],
            "value",
            quantiles,
        )
    )
    assert {row["key"]: [row[name] for name in quantiles] for row in actual} == {
        key: pytest.approx(
            np.quantile(samples, list(quantiles.values())).tolist(), rel=1e-12
        )
        for key, samples in groups.items()
    }


def test_connected_components_handle_long_shuffled_chains_and_stars(spark, chance):
    chain = chance.sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 199]),
        (301, 300),
    ]
    assert (
        values(
            find_connected_components(create_df(spark, "a int, b int", edges)),
            "node",
            "root",
        )
        == expected
    )


def test_tiled_correlations_match_pandas(spark, chance):
    rows = [
        (f"s{name}", step, chance.gauss(0, 1))
        for name in range(9)
        for step in chance.sample(range(-10, 15), 12)
    ]
    rows += [("constant", step, 0.1) for step in range(-10, 15)]
    series_df = create_df(spark, "name string, step bigint, value double", rows)
    wide_pdf = pd.DataFrame(rows).pivot(index=1, columns=0, values=2)
    expected = []
    for a, b in itertools.combinations(wide_pdf.columns, 2):
        if len(overlap := wide_pdf[[a, b]].dropna()) >= 6:
            expected.append(
                (
                    a,
                    b,
                    len(overlap),
                    (
                        None
                        if a == "constant"
                        else pytest.approx(overlap[a].corr(overlap[b]))
                    ),
                )
            )
    result_df = pairwise_correlations(
        series_df, min_shared=6, tile_series=3, tile_steps=7
    )
    assert values(result_df, *result_df.columns) == expected


@pytest.mark.parametrize("max_broadcast_rules", [100, 1], ids=["automaton", "join"])
def test_keyword_hits_match_naive_search(spark, max_broadcast_rules):
    rules = sorted(
        [*KEYWORDS, (11, "X", "beats and beats"), (12, "X", "😀"), (13, "X", "absent")]
    )
    word_characters = set("abcdefghijklmnopqrstuvwxyz0123456789")

    def naive_search(text: str) -> list[dict]:
        hits = []
        for rule_id, ticker, keyword in rules:
            starts = [
                start for start in range(len(text)) if text.startswith(keyword, start)
            ]
            adjacent_chars = [
                {text[:start][-1:], text[start + len(keyword) :][:1]}
                for start in starts
            ]
            if starts:
                whole_word = any(
                    word_characters.isdisjoint(pair) for pair in adjacent_chars
                )
                hits.append(
                    {"rule_id": rule_id, "ticker": ticker, "whole_word": whole_word}
                )
        return hits

    titles = [*HEADLINES, HEADLINES[0], "ev", None]
    matcher = KeywordMatcher(
        create_df(spark, "ticker_keywords", rules), max_broadcast_rules
    )
    result_df = matcher.with_hits(
        create_df(spark, "number int, title string", enumerate(titles)), "title"
    )
    assert [hits for _, hits in values(result_df, "number", "hits")] == [
        naive_search((title or "").lower()) for title in titles
    ]


@pytest.mark.parametrize(
    "distinct_points",
    [
        [(0.0, 0.0)],
        [(0.0, -1.0), (0.0, 1.0)],
        [(0.01, 0.01), (0.02, 0.01), (90.0, 90.0)],
    ],
    ids=["one", "two", "two in a cell and one off the grid"],
)
def test_kmeans_returns_one_centroid_per_distinct_point_when_k_is_large_enough(
    spark, distinct_points
):
    points_df = create_df(
        spark, "x double, y double", distinct_points + distinct_points[:1] * 30
    )
    assert fit_centres(points_df, ["x", "y"], 3) == pytest.approx(
        np.array(distinct_points)
    )
