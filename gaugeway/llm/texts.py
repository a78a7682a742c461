"""Vectorised text splitting and hashing within a task, with no per-word Python loop.

Tasks process their rows in slices of a few megabytes, so memory use scales with the longest
single text rather than with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20

_BYTE_VALUES = np.arange(256)
_IS_NON_SPACE_BYTE = ~np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


class StringCache:
    """Cache the results of ``compute`` for distinct strings, using at most ``limit`` bytes.

    Entries are never evicted, since frequent strings tend to appear early. Strings that do not
    fit are recomputed on each call.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._keys = pa.array([], pa.large_string())
        self._values = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        indices = np.full(len(keys), -1)
        key_positions = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        indices[key_positions[key_positions >= 0]] = np.flatnonzero(key_positions >= 0)
        misses = keys.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(misses)])
        if self._keys.nbytes + misses.nbytes + values.nbytes <= self._limit:
            self._keys, self._values = pa.concat_arrays([self._keys, misses]), values
        return values.take(indices)


def sanitize_text(column: str | Column = "text") -> Column:
    """Return the column as ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive ranges whose sizes sum to at most ``limit``, or that hold a single item."""
    offsets = sizes_to_offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive ranges of ``texts`` with about ``limit`` bytes each."""
    return iter_bounded_ranges(pc.binary_length(texts).to_numpy(), limit)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_range in iter_text_ranges(batch[column], limit):
            yield batch[row_range]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, for segments delimited by ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `strings_to_buffers`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    return _extract_byte_runs(texts, _IS_NON_SPACE_BYTE)


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters and combining marks in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]+", " "
    )
    return _extract_byte_runs(normalized, _IS_LETTER_BYTE)


def pack_bytes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack ``counts`` bytes (at most eight) from each of ``starts`` into a 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string."""
    data, offsets = strings_to_buffers(strings)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = sizes_to_offsets(block_counts)
    consumed = 8 * positions_in_segments(block_offsets)
    remaining = np.repeat(lengths, block_counts) - consumed
    packed = pack_bytes(
        data, np.repeat(offsets[:-1], block_counts) + consumed, remaining
    )
    return segment_sums(
        mix64(packed + remaining.astype(np.uint64) * GOLDEN_RATIO_64), block_offsets
    )


def iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's lowercased words, as split by `split_on_whitespace`."""
    for row_range in iter_text_ranges(texts, 1 << 18):
        words = split_on_whitespace(pc.utf8_lower(texts[row_range]))
        yield from np.split(hash_strings(words.values), words.bounds[1:-1])


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words. A shorter, non-empty input forms a single shingle."""
    num_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    hashes = np.ones(num_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def _extract_byte_runs(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, offsets = strings_to_buffers(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    values = strings_from_buffers(data[in_word], sizes_to_offsets(ends + 1 - starts))
    return Words(values, np.searchsorted(starts, offsets))
