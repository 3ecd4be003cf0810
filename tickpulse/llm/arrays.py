"""NumPy and Arrow helpers for processing batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

# The multipliers of the SplitMix64 generator's output function.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def concat_bytes(texts: pa.Array) -> bytes:
    """Concatenate the bytes of all texts without a separator."""
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(list_array, pa.scalar(b""))[0].as_py()


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the number of code points in each text."""
    return (
        np.frombuffer(concat_bytes(texts).decode().encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` to keep intermediate arrays small. A text is never split."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in bounded_slices(byte_lengths(batch["text"]), max_bytes)
        )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release their unused memory to the OS on exit."""
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, then release unused memory, since Python workers are reused."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], Iterable],
    return_type: pa.DataType,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts. ``func`` must return one value per text."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        with returning_memory():
            chunks = [
                pa.array(func(texts[rows]), return_type)
                for rows in bounded_slices(byte_lengths(texts), max_bytes)
            ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return apply_in_chunks


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in log(width) passes. The combined sub-windows may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a fast hash of each n-gram of ``width`` symbols, in their unsigned dtype. High bits are best mixed."""
    half_bits = 4 * symbols.itemsize
    multiplier = symbols.dtype.type(_HASH_MULTIPLIERS[0] % (1 << 2 * half_bits))

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * multiplier
        return (mixed ^ (mixed >> half_bits)) + right

    return sliding_reduce(symbols, width, combine_hashes) * multiplier


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenised on ASCII whitespace and dictionary-encoded.

    Per-word values are computed once on the ``distinct`` vocabulary and mapped back to tokens through ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        vocab = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_code = pc.index(vocab, "").as_py()
        if empty_code >= 0:
            empty_positions = np.flatnonzero(codes == empty_code)
            codes = np.delete(codes, empty_positions)
            offsets = offsets - np.searchsorted(empty_positions, offsets)
            codes -= codes > empty_code
            vocab = pa.concat_arrays([vocab[:empty_code], vocab[empty_code + 1 :]])
        return cls(vocab, codes, offsets.astype(np.int64))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(owners(self.counts), values, len(self.counts)).astype(
            np.float64
        )
