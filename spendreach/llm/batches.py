"""Vectorized, memory-bounded text processing within a task, using NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

WHITESPACE = b" \t\n\v\f\r"

# Minimum size counted for each text, which also bounds the number of rows per chunk.
_MIN_TEXT_BYTES = 1024


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    run_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a text column and any extra columns.

    ``func`` receives chunks of whole texts, about ``run_bytes`` each. Null texts are passed as empty.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = runs(columns[0], run_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic so the optimiser does not copy the call into every filter on its result.
    udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))), *extra_columns)


def runs(texts: pa.Array, run_bytes: int) -> Iterator[slice]:
    """Slice the texts into chunks that exceed ``run_bytes`` by at most their last text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    chunk_ids = (np.cumsum(sizes) - sizes) // run_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as newline-terminated UTF-8 and return the bytes and text offsets."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def ascii_except(excluded: str) -> bytes:
    """Return all ASCII characters not in ``excluded``."""
    return bytes(code for code in range(128) if chr(code) not in excluded)


@dataclass
class TokenizedTexts:
    """The words of a chunk of texts, in order, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray  # Index of the text containing each word.
    counts: np.ndarray  # Word count of each text.
    extents: (
        np.ndarray
    )  # Byte range [start, end) of each word in the concatenated texts.

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize the texts on ASCII ``separators``. ``lower`` lowercases ASCII letters only."""
        data, offsets = concat_utf8(texts)
        is_word_byte = bytes(code not in separators for code in range(256))
        word_mask = np.frombuffer(data.translate(is_word_byte), bool)
        extents = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2)

        word_bytes = (data.lower() if lower else data).translate(None, separators)
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(extents[:, 1] - extents[:, 0]), word_bytes),
        )
        words = pa.LargeStringArray.from_buffers(
            len(extents), *buffers
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(extents[:, 0], offsets))
        text_indices = np.repeat(np.arange(len(texts)), counts)
        vocabulary = words.dictionary.cast(pa.string())
        return cls(vocabulary, words.indices.to_numpy(), text_indices, counts, extents)

    def each(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up each word's value in an array indexed by vocabulary id."""
        return np.asarray(vocab_values)[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers a plain sort is far faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an ``array<float>`` column."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
