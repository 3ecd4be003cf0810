"""Column functions over arrays of spans, which are structs with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is referenced per array element."""
    return F.transform(F.array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return evaluate_once(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def extract_gaps(merged_spans: Column, content: Column) -> Column:
    """Return the slices of a string or binary column before, between and after the merged spans."""

    def slice_gaps(spans: Column, value: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(value)))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(value, start + 1, end - start)
        )

    return evaluate_once(
        F.struct(merged_spans.alias("spans"), content.alias("whole")),
        lambda row: slice_gaps(row["spans"], row["whole"]),
    )
