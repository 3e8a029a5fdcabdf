"""Flat NumPy representations of text batches, for vectorised byte- and word-level processing on executors.

A ragged array is a flat array together with its *bounds*: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, isnotnull, make_valid_utf8, when
from xxhash import xxh64_intdigest

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_WHITESPACE = byte_class_table(rb"[^\x20\x09-\x0D]")


def slice_by_weight(
    rows: pa.Array, weights: np.ndarray, budget: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total weight, excluding the first row of each, is at most ``budget``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // budget)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(rows)]):
        yield rows[start:end]


def slice_texts(
    texts: pa.Array, budget: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield slices of about ``budget`` bytes and at most ``SLICE_ROWS`` whole texts. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for text_slice in slice_by_weight(
        texts, pc.binary_length(texts).to_numpy() + budget // SLICE_ROWS, budget
    ):
        yield text_slice
        # Arrow's memory pool would otherwise retain the freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_text_slices(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice from ``slice_texts`` in an Arrow UDF. It must return one value per text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_texts(texts, budget))

    # Referencing a computed column twice stops Spark inlining it into the UDF call, where not every expression works.
    udf_input = when(isnotnull(text), sanitize_utf8(text))
    # Mark the UDF as nondeterministic so the optimiser doesn't evaluate it again for a filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(udf_input)


def pad_texts(
    texts: pa.LargeStringArray, prefix: str, suffix: str
) -> pa.LargeStringArray:
    """Add a prefix and a suffix to every text."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_string()) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, along with their bounds."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    """Build an Arrow string array from bytes and bounds. The inverse of ``utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RangeHasher:
    """Constant-time rolling hash of any range of an integer sequence. Equal contents hash equally at any position."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), self.BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values) + 1, pow(self.BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class TokenizedWords:
    """A slice of texts split into words: maximal runs of bytes in ``alphabet``, after ASCII lower-casing.

    Attributes:
        data: the bytes of all texts, each followed by a newline.
        starts, ends: the byte offsets of each word in ``data``.
        bounds: the range of word indices for each text.
    """

    def __init__(self, texts: pa.LargeStringArray, alphabet: bytes = NON_WHITESPACE):
        self.data, self._text_bounds = utf8_buffers(
            pad_texts(pc.ascii_lower(texts), "", "\n")
        )
        self._inside = np.frombuffer(self.data.tobytes().translate(alphabet), bool)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self._text_bounds)

    def strings(self) -> pa.LargeStringArray:
        """Return all words in order."""
        return strings(
            self.data[self._inside], sizes_to_bounds(self.ends - self.starts)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the bytes of all words, each followed by one space, along with their bounds."""
        data = self.data.copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), sizes_to_bounds(self.ends - self.starts + 1)

    @cached_property
    def hash(self) -> RangeHasher:
        """A hasher for ranges of words."""
        encoded = self.strings().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return RangeHasher(hashes[encoded.indices.to_numpy()])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def positions(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Convert word ranges to ``start`` and ``end`` code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_code_points(offsets: np.ndarray) -> np.ndarray:
            return offsets - np.searchsorted(continuation_offsets, offsets)

        text_starts = to_code_points(self._text_bounds)[self.text_of(starts)]
        byte_spans = {"start": self.starts[starts], "end": self.ends[ends - 1]}
        return {
            name: (to_code_points(offsets) - text_starts).astype(np.int32)
            for name, offsets in byte_spans.items()
        }


def shingle_ranges(
    starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and bounds of all shingles of ``width`` words within the given word ranges.

    A range shorter than ``width`` yields one shingle, and an empty range yields none.
    """
    sizes = ends - starts
    counts = np.maximum(sizes - width + 1, sizes > 0)
    shingle_starts = concat_ranges(starts, counts)
    return (
        shingle_starts,
        shingle_starts + np.repeat(np.minimum(sizes, width), counts),
        sizes_to_bounds(counts),
    )
