"""I-Match fingerprints, implemented using only built-in Spark functions.

The lexicon contains the terms with mid-range inverse document frequency (IDF), and a text's signature is the hash of
its sorted distinct lexicon terms (Chowdhury et al., "Collection statistics for fast duplicate document detection",
2002). Changing a single term changes that signature, so signatures are also computed for random subsets of the lexicon
(Kolcz et al., "Improved robustness of signature-based near-replica detection via lexicon randomization", 2004).

Here the subsets are disjoint and shrink geometrically. The number of subsets containing only a few of a text's terms
is then roughly independent of text length, so the number of matching signatures measures similarity at any length.

The lexicon poorly represents a text whose terms are mostly outside the IDF range, as happens in very large duplicate
clusters. Such texts also get secondary signatures, computed over terms both inside and outside the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpulse.llm.corpus import (
    broadcast_if_small,
    repartition_if_small,
    text_hash,
    text_or_empty,
)
from tickpulse.llm.spans import evaluate_once
from tickpulse.workspace import materialize_to_parquet

# Natural-log IDF bounds, corresponding to document frequencies between 1 in 8,100 and 1 in 7.
MIN_IDF = 2.0
MAX_IDF = 9.0

# Number of subsets over which the subset size decays by a factor of e.
RESOLUTION = 16

_DRAW_BITS = 31


def _distinct_terms() -> Column:
    return F.array_distinct(F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+"))


def build_idf_lexicon(
    documents: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Materialize the hash of each ``term`` whose ``idf`` is between ``min_idf`` and ``max_idf``, inclusive.

    Terms are lowercased runs of letters and digits. IDF is computed over all rows, including duplicates and rows with
    null or empty text.
    """
    terms_df = (
        repartition_if_small(documents)
        .select(F.explode(_distinct_terms()).alias("spelling"))
        .filter("spelling != ''")
    )
    doc_freq_df = terms_df.groupBy(F.xxhash64("spelling").alias("term")).count()
    idf = F.log(documents.count() / F.col("count"))
    return materialize_to_parquet(
        doc_freq_df.select("term", idf.alias("idf")).filter(
            F.col("idf").between(min_idf, max_idf)
        )
    )


def _subset_signatures(draws: Column) -> Column:
    """Return one hash per non-empty subset.

    A term's random draw determines its subset, so sorted draws are also sorted by subset.
    """

    def find_run_starts(subset_ids: Column) -> Column:
        starts_or_null = F.transform(
            subset_ids,
            lambda subset_id, i: F.when(
                ~subset_id.eqNullSafe(F.get(subset_ids, i - 1)), i
            ),
        )
        return F.array_compact(starts_or_null)

    def hash_runs(run_starts: Column) -> Column:
        def hash_run(start: Column, i: Column) -> Column:
            return F.hash(
                F.slice(
                    draws,
                    start + 1,
                    F.coalesce(F.get(run_starts, i + 1), F.size(draws)) - start,
                )
            )

        return F.transform(run_starts, hash_run)

    subset_ids = F.transform(
        draws,
        lambda draw: F.floor(-RESOLUTION * F.log((draw + 0.5) / (1 << _DRAW_BITS))),
    )
    return evaluate_once(evaluate_once(subset_ids, find_run_starts), hash_runs)


def compute_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full ``text``, using a lexicon from ``build_idf_lexicon``.

    A fingerprint contains a signature for the ``whole`` lexicon and for each of the ``subsets`` in which the text has
    terms. If fewer than half of its terms are in the lexicon, it also contains ``secondary`` signatures over subsets of
    all its terms. Identical texts have identical fingerprints. A text with no lexicon terms falls back to its text hash
    as the ``whole`` signature, so a text with no terms at all (e.g. null or empty) matches only exact duplicates.

    Keys may be null, and rows are deduplicated on keys and text. Other columns are ignored, and empty input produces
    empty output. Texts are never shuffled, and no shuffle is needed at all if the lexicon is small and the input is
    partitioned by one of the keys.
    """
    key_aliases = {key: f"key_{i}" for i, key in enumerate(keys)}
    key_cols = [F.col(key).alias(alias) for key, alias in key_aliases.items()]
    # Hash the text before exploding; in the same select, the hash would be recomputed for every term.
    hashed_df = documents.select(*key_cols, text_hash(), "text")
    exploded_df = hashed_df.select(
        "*", F.posexplode(_distinct_terms()).alias("place", "spelling")
    )
    terms_df = exploded_df.withColumn("term", F.xxhash64("spelling")).drop(
        "text", "spelling"
    )
    lookup_df = broadcast_if_small(lexicon.select(F.col("term").alias("listed")))
    joined_df = terms_df.join(lookup_df, F.col("term") == F.col("listed"), "left")
    draw = F.shiftrightunsigned(F.xxhash64("term", F.lit(seed)), 64 - _DRAW_BITS).cast(
        "int"
    )
    lexicon_draws = F.sort_array(
        F.array_distinct(F.collect_list(F.when(F.col("listed").isNotNull(), draw)))
    )
    non_lexicon_draws = F.collect_list(
        F.when(
            F.col("listed").isNull() & (F.col("term") != F.xxhash64(F.lit(""))), draw
        )
    )
    grouped_by_text = joined_df.groupBy(*key_aliases.values(), "text_hash")
    draws_df = grouped_by_text.agg(
        lexicon_draws.alias("draws"),
        F.array_distinct(non_lexicon_draws).alias("others"),
    )

    whole_signature = F.when(F.size("draws") > 0, F.xxhash64("draws")).otherwise(
        F.col("text_hash")
    )
    secondary_draws = F.when(
        F.size("draws") < F.size("others"), F.array_union("draws", "others")
    ).otherwise(F.array())
    fingerprint = F.struct(
        whole_signature.alias("whole"),
        _subset_signatures(F.col("draws")).alias("subsets"),
        evaluate_once(F.sort_array(secondary_draws), _subset_signatures).alias(
            "secondary"
        ),
    )
    return draws_df.select(
        *(F.col(alias).alias(key) for key, alias in key_aliases.items()),
        fingerprint.alias("fingerprint"),
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their fingerprints.

    If both have secondary signatures, the estimate covers all their terms instead.
    At similarity J, long texts are expected to have ``-RESOLUTION * ln(1 - J)`` matching subset signatures.
    """

    def count_to_similarity(n_signatures: Column) -> Column:
        return 1 - F.exp(-n_signatures / RESOLUTION)

    def estimate_similarity(field: str) -> Column:
        n_matching = F.size(F.array_intersect(left[field], right[field]))
        return count_to_similarity(n_matching) / count_to_similarity(
            F.greatest(F.size(left[field]), F.size(right[field]), F.lit(1))
        )

    lexicon_similarity = F.when(left["whole"] == right["whole"], 1.0).otherwise(
        estimate_similarity("subsets")
    )
    both_have_secondary = (F.size(left["secondary"]) > 0) & (
        F.size(right["secondary"]) > 0
    )
    return F.when(both_have_secondary, estimate_similarity("secondary")).otherwise(
        lexicon_similarity
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures.

    The whole-lexicon signature comes first. Secondary signatures come last, each prefixed with a plus sign.
    """

    def to_hex(value: Column) -> Column:
        return F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF))

    secondary_hex = F.transform(
        fingerprint["secondary"], lambda value: F.concat(F.lit("+"), to_hex(value))
    )
    subsets_hex = F.transform(fingerprint["subsets"], to_hex)
    return F.lower(
        F.concat_ws(":", F.hex(fingerprint["whole"]), subsets_hex, secondary_hex)
    )
