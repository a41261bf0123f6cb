"""Helpers for processing texts within a task as size-bounded slices and flat word arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from tripyard.functions import ColumnOrName
from tripyard.llm.documents import WHITESPACE

SLICE_BYTES = 2 << 20

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield slices of consecutive texts as UTF-8 bytes, treating null as empty.

    A slice ends once it reaches ``max_bytes``, so its last text may take it over the limit.
    """
    text_slice, slice_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        text_slice.append(text.as_py() or b"")
        slice_bytes += len(text_slice[-1])
        if slice_bytes >= max_bytes:
            yield text_slice
            text_slice, slice_bytes = [], 0
    if text_slice:
        yield text_slice


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[bytes]], Iterable],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of texts in an Arrow UDF. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(text_slice), arrow_type)
            for text_slice in iter_text_slices(texts, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)(text)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window to one value. ``combine`` merges subwindows that may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive ``hashes``."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix64(mix64(left) + right)
    )


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of each ``values[start:end]``. Sums of hashes wrap around on overflow."""
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    return prefix_sums[ends] - prefix_sums[starts]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_structs_by_text(
    text_indices: np.ndarray, num_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per text.

    ``text_indices`` maps each struct to its text and must be sorted in ascending order.
    """
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), structs
    )


class TokenizedBatch:
    """A batch of texts split into ASCII-lowercased words, indexed across the whole batch.

    Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``. Word ``j`` is ``lengths[j]``
    bytes long and starts at byte offset ``places[j]`` in the texts joined by a one-byte separator.
    """

    def __init__(self, texts: list[bytes], separators: str = WHITESPACE) -> None:
        to_spaces = bytes.maketrans(separators.encode(), b" " * len(separators))
        raw = np.frombuffer(
            b" ".join([b"", *texts, b""]).lower().translate(to_spaces), np.uint8
        )
        in_word = raw != _SPACE
        self._spaced = raw[1:][in_word[1:] | in_word[:-1]]
        self._offsets = np.append(0, np.flatnonzero(self._spaced == _SPACE) + 1)
        self.lengths = np.diff(self._offsets) - 1
        self.places = np.flatnonzero(in_word[1:] & ~in_word[:-1])
        self._text_places = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.places, self._text_places)

    def __len__(self) -> int:
        return len(self.places)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        sums = np.add.reduceat(np.append(values, 0), self.bounds[:-1])
        return np.where(self.counts() > 0, sums, 0)

    def spans(
        self, first: np.ndarray, last: np.ndarray, **fields: np.ndarray
    ) -> pa.Array:
        """Convert inclusive word ranges to byte spans ``(start, end, *fields)`` for each text."""
        text_indices = np.searchsorted(self.bounds, first, side="right") - 1
        start = self.places[first] - self._text_places[text_indices]
        end = self.places[last] + self.lengths[last] - self._text_places[text_indices]
        return group_structs_by_text(
            text_indices, len(self.bounds) - 1, start=start, end=end, **fields
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their codes and the vocabulary."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spaced)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), pc.binary_slice(words.dictionary, 0, -1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        codes, vocabulary = self.encoded()
        return np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64)[
            codes
        ]
