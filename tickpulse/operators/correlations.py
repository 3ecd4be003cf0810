"""Pairwise correlation matrix for many series with missing values, computed in tiles.

A self-join would shuffle one row per pair per time step. Instead, series are hash-partitioned into blocks
and time steps are bucketed into spans. Each task processes two blocks over one span and computes the partial
sums for all their pairs with a few matrix products, so it emits only one row per pair and span.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.functions.statistics import clamp_to_unit_range

TILE_SERIES = 256
TILE_STEPS = 4096

# A variance this small relative to the mean square is floating-point error, so the series is treated as constant.
_CONSTANT_TOLERANCE = 1e-13
_SUMS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def pairwise_correlations(
    series_df: DataFrame,
    min_shared: int,
    tile_series: int = TILE_SERIES,
    tile_steps: int = TILE_STEPS,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their overlapping steps.

    ``series_df`` must have a non-null string ``name``, an integer ``step`` and a ``value``, and be unique by
    name and step. It is scanned twice. The result has ``name_a`` < ``name_b``, the overlap count ``shared``
    and ``correlation``, which is null if either series is constant over the overlap.
    """

    def compute_tile_sums(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        def pivot_block(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            wide_pdf = tile_pdf[tile_pdf["block"] == block].pivot(
                index="name", columns="step", values="value"
            )
            values = wide_pdf.reindex(columns=tile_pdf["step"].unique()).to_numpy(float)
            return (
                wide_pdf.index.to_numpy(object),
                np.nan_to_num(values),
                1.0 - np.isnan(values),
            )

        low_block = tile_pdf["low_block"].iloc[0]
        high_block = tile_pdf["high_block"].iloc[0]
        (names_a, a, mask_a), (names_b, b, mask_b) = pivot_block(
            low_block
        ), pivot_block(high_block)
        overlap_counts = mask_a @ mask_b.T
        pairs = np.nonzero(
            np.triu(overlap_counts, 1) if low_block == high_block else overlap_counts
        )
        return pd.DataFrame(
            {
                "name_a": names_a[pairs[0]],
                "name_b": names_b[pairs[1]],
                "shared": overlap_counts[pairs].astype(np.int64),
                "sum_a": (a @ mask_b.T)[pairs],
                "sum_b": (mask_a @ b.T)[pairs],
                "sum_aa": ((a * a) @ mask_b.T)[pairs],
                "sum_bb": (mask_a @ (b * b).T)[pairs],
                "sum_ab": (a @ b.T)[pairs],
            }
        )

    def comoment(x: str, y: str) -> Column:
        return F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}") / F.col(
            "shared"
        )

    def has_variance(x: str) -> Column:
        return comoment(x, x) > _CONSTANT_TOLERANCE * F.col(f"sum_{x}{x}")

    num_blocks = max(
        1, math.ceil(series_df.select("name").distinct().count() / tile_series)
    )
    tiled_df = (
        series_df.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .withColumn("span", F.floor(F.col("step") / tile_steps))
    )
    sums_schema = "name_a string, name_b string, shared bigint, " + ", ".join(
        f"{name} double" for name in _SUMS
    )
    coefficient = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    return (
        tiled_df.groupBy("low_block", "high_block", "span")
        .applyInPandas(compute_tile_sums, sums_schema)
        .groupBy("name_a", "name_b")
        .agg(*(F.sum(name).alias(name) for name in ("shared", *_SUMS)))
        .where(F.col("shared") >= min_shared)
        .select(
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            "shared",
            F.when(
                has_variance("a") & has_variance("b"), clamp_to_unit_range(coefficient)
            ).alias("correlation"),
        )
    )
