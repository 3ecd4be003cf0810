"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit decreasing. A lower
bound on the sequence count gives each partition's optimality gap. Partitions that exceed their bound then merge the
pieces of their underfilled sequences and repack them with best-fit decreasing and item exchanges. Packing shuffles
only lengths; token ids are shuffled once, when the sequences are assembled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpulse.llm.arrays import (
    ddl_to_arrow_schema,
    bounded_slices,
    split_batches,
    map_batches,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from tickpulse.llm.bins import best_fit_decreasing, lower_bound, improve_packing
from tickpulse.llm.corpus import (
    select_keyed_texts,
    read_documents,
    materialize_with_small_batches,
)
from tickpulse.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder
from tickpulse.operators.joins import null_safe_join
from tickpulse.operators.skew import SkewedKeys, deterministic_salt
from tickpulse.workspace import shared, materialize_to_parquet

MAX_TOKENS = 4096
EOS_TOKEN_ID = 1

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long, partition long, lower_bound long, movable boolean"

_ENCODE_CHUNK_BYTES = 7 << 20
_SPLIT_CHUNK_TOKENS = 1 << 20
_SEQUENCE_BITS = 28
_PASS_BITS = 4


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split only documents longer than ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its ``length``,
    the CRC-32 of its token ids as little-endian 32-bit integers, and the ``ids`` if ``with_ids`` is set. A null or
    empty text yields one piece containing only ``eos_token_id``. Every input row is treated as a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = shared(documents.sparkSession, TokenEncoder(tokenizer_file))
    schema_ddl = _PIECE_SCHEMA + ", ids array<int>" * with_ids
    schema = ddl_to_arrow_schema(schema_ddl)

    def split_into_pieces(doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_token_id
        ).astype("<i4", copy=False)
        piece_counts = -(-doc_lengths // max_tokens)
        rows = owners(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[rows] - piece_indices * max_tokens, max_tokens)
        offsets = lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(token_ids[start:end])
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
        columns = [
            doc_ids.take(rows),
            piece_indices,
            piece_indices * max_tokens,
            lengths,
            checksums,
        ]
        return pa.record_batch(
            columns + [pa.ListArray.from_arrays(offsets, token_ids)] * with_ids,
            schema=schema,
        )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _ENCODE_CHUNK_BYTES):
            encoded = encoder.value.encode(chunk["text"])
            for rows in bounded_slices(
                encoded.value_lengths().to_numpy(), _SPLIT_CHUNK_TOKENS
            ):
                yield split_into_pieces(chunk["doc_id"][rows], encoded[rows])

    return map_batches(
        select_keyed_texts(documents).select("doc_id", "text"),
        tokenize_and_split,
        schema_ddl,
    )


def _pack_partitions(pieces: DataFrame, max_tokens: int, pass_number: int) -> DataFrame:
    """Bin-pack each ``partition``. Repacking pieces that have a ``sequence_id`` never increases the sequence count."""
    schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)

    def pack_partition(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in PIECE_COLUMNS])
        sizes = group["length"].to_numpy()
        if sizes.max() > max_tokens:
            raise ValueError(
                f"A piece of {sizes.max()} tokens fits no sequence of {max_tokens}."
            )
        bins = best_fit_decreasing(sizes, max_tokens)
        if "sequence_id" in group.column_names:
            initial_packings = bins, group["sequence_id"].to_numpy()
            bins = min(
                (
                    improve_packing(sizes, packing, max_tokens)
                    for packing in initial_packings
                ),
                key=np.max,
            )

        order = np.argsort(bins, kind="stable")
        bins, sizes = bins[order], sizes[order]
        token_offsets = lengths_to_offsets(sizes)[:-1]
        min_bins = lower_bound(sizes, max_tokens)
        partition_id = key[0].as_py() << _PASS_BITS | pass_number
        placement_columns = [
            partition_id << _SEQUENCE_BITS | bins,
            token_offsets - token_offsets[run_start_mask(bins)][bins],
            np.full(len(bins), partition_id),
            np.full(len(bins), min_bins),
            (bins[-1] + 1 > min_bins) & (np.bincount(bins, sizes)[bins] < max_tokens),
        ]
        return pa.table(
            [*group.select(PIECE_COLUMNS).take(order).columns, *placement_columns],
            schema=schema,
        )

    return pieces.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    partition_pieces: int = 20_000,
    exchanges: int = 2,
    merge_factor: int = 3,
) -> DataFrame:
    """Assign each row of ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset``, contiguous from 0 per sequence.

    Initial partitions have about ``partition_pieces`` rows. In each of up to ``exchanges`` repacking passes, groups
    of ``merge_factor`` adjacent partitions merge into a new partition the underfilled sequences of those that exceed
    their lower bound. No task therefore holds more than ``partition_pieces * merge_factor ** exchanges`` lengths.
    The ``partition`` and ``lower_bound`` columns are used by ``compute_optimality_gaps``. Ties in length are broken
    by ``doc_id``, duplicate rows are all packed, other columns are dropped, and empty input yields empty output.
    """
    if exchanges >= 1 << _PASS_BITS:
        raise ValueError(f"There can be at most {(1 << _PASS_BITS) - 1} exchanges.")
    pieces = materialize_with_small_batches(pieces.select(*PIECE_COLUMNS))
    num_partitions = max(1, math.ceil(pieces.count() / partition_pieces))
    salted = SkewedKeys.find(pieces, PIECE_COLUMNS, partition_pieces).with_pieces(
        pieces
    )
    partition_id = F.pmod(
        F.xxhash64(*PIECE_COLUMNS, deterministic_salt()), F.lit(num_partitions)
    )
    placements = _pack_partitions(
        salted.select(*PIECE_COLUMNS, partition_id.alias("partition")), max_tokens, 0
    )

    finalized_dfs = []
    for pass_number in range(1, exchanges + 1):
        placements = materialize_to_parquet(placements)
        movable = placements.filter("movable")
        if movable.isEmpty():
            break
        finalized_dfs.append(placements.filter("NOT movable"))
        merged_partition = F.floor(
            F.shiftright("partition", _PASS_BITS) / merge_factor
        ).alias("partition")
        placements = _pack_partitions(
            movable.select(*PIECE_COLUMNS, "sequence_id", merged_partition),
            max_tokens,
            pass_number,
        )
    for finalized_df in finalized_dfs:
        placements = placements.unionByName(finalized_df)
    return placements.drop("movable")


def compute_optimality_gaps(placements: DataFrame) -> DataFrame:
    """Return each partition's number of ``sequences``, its ``lower_bound``, and their ``gap``, where 0 means optimal.

    A partition whose pieces were moved for repacking retains only full sequences, so its count is its own lower bound.
    """
    partition_stats = placements.groupBy("partition", "lower_bound").agg(
        F.count_if(F.col("offset") == 0).alias("sequences"),
        F.sum("length").alias("tokens"),
    )
    clamped_stats = partition_stats.withColumn(
        "lower_bound", F.least("lower_bound", "sequences")
    )
    return clamped_stats.withColumn("gap", F.col("sequences") - F.col("lower_bound"))


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, plus the piece ``doc_ids`` and ``offsets`` needed for an attention mask.

    ``pieces`` must be the pieces that were packed, generated with ``with_ids=True``.
    """
    placed_pieces = null_safe_join(
        placements, pieces.dropDuplicates(PIECE_COLUMNS), PIECE_COLUMNS
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement; see ``tokenize_into_pieces`` and ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_file, max_tokens, eos_token_id),
        max_tokens,
    )


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, returning one row per piece."""
    return pack_documents(read_documents(spark, data_dir))
