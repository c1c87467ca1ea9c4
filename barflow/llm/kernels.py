"""Vectorised text kernels that run inside Spark tasks on batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[[pa.Array], pa.Array]


def make_text_udf(
    make_kernel: Callable[[], TextKernel], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a kernel that maps each non-null string or list to one value.

    `make_kernel` is called once per task.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for values in _with_memory_cleanup(batches):
            sizes = (
                values.value_lengths().to_numpy()
                if pa.types.is_list(values.type)
                else byte_lengths(values)
            )
            yield pa.concat_arrays(
                [kernel(values[chunk]) for chunk in slice_by_size(sizes, SLICE_BYTES)]
            )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame,
    process_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with batches bounded by the byte size of `column`, which must be non-null."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_cleanup(batches):
            yield from (
                batch[chunk]
                for chunk in slice_by_size(byte_lengths(batch[column]), slice_bytes)
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: process_batches(slice_batches(batches)), schema
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input batches must be non-empty and sorted by `column`."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(batch[column], batch[column][-1]).as_py()
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless it is already configured.

    Spark defaults to 64 MB, and several copies of each batch are held off-heap and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def _with_memory_cleanup(batches: Iterator) -> Iterator:
    """Yield all batches, then release unused Arrow memory to the OS, since workers are reused across tasks."""
    yield from batches
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is less than `limit`."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. Inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        .cast(pa.binary())
        .view(kind)
    )


def substrings(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract byte ranges from the given rows of `texts`."""
    data, offsets = to_bytes(texts)
    return from_bytes(
        data[concat_ranges(offsets[row_indices] + starts, sizes)],
        sizes_to_offsets(sizes),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, bit-compatible with Spark's ``xxhash64``."""
    digest = xxhash.xxh64_intdigest
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array([digest(value, 42) for value in encoded], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


class HashArray(NamedTuple):
    """A lookup table from 64-bit hashes to numbers, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        """Build a lookup table from distinct `hashes` (signed or unsigned) and their `values`."""
        hashes = hashes.view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Look up the value for each hash, returning `default` for missing hashes."""
        if not len(self.hashes):
            return np.full(len(hashes), default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, so each distinct token is processed only once.

    Text ``i`` consists of ``values[codes[bounds[i]:bounds[i + 1]]]``.
    """

    values: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> Tokens:
        """Dictionary-encode a flat token array with the given per-text offsets."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def frequencies(
        self, code_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as (text index, code, count) arrays, optionally filtered by `code_mask`."""
        vocab_size = max(len(self.values), 1)
        keys = self.owners() * vocab_size + self.codes
        keys, counts = np.unique(
            keys if code_mask is None else keys[code_mask[self.codes]],
            return_counts=True,
        )
        return *np.divmod(keys, vocab_size), counts

    def concatenate(self, bytes_by_code: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Map each token through `bytes_by_code` and return the concatenated bytes and per-text offsets."""
        data, offsets = to_bytes(
            pa.array(bytes_by_code, pa.large_binary()).take(self.codes)
        )
        return data, offsets[self.bounds]


def split_into_tokens(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> Tokens:
    """Split UTF-8 texts in `to_bytes` format before each byte where `start_mask` is true."""
    is_boundary = np.r_[start_mask, True]
    is_boundary[offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    return Tokens.of(
        from_bytes(data, token_offsets, pa.string()),
        np.searchsorted(token_offsets, offsets),
    )


def words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.r_[False, in_word] & np.r_[in_word, False]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    tokens = from_bytes(data[in_word], sizes_to_offsets(ends + 1 - starts), pa.string())
    return Tokens.of(tokens, np.searchsorted(starts, offsets))
