"""Vectorized whitespace tokenization that operates directly on Arrow buffers.

A word is a maximal run of characters other than space and U+0009 to U+000D. Null text has
no words.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    counts_to_offsets,
    ranges,
    row_sums,
    counts_to_row_indices,
    mix64,
    batch_slices,
)
from featureloom.llm.shipping import prepare_executors

# Process texts in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` bytes, never splitting a text."""
    return batch_slices(from_binary(texts, np.uint8)[1], target_bytes)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    sums = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], seed)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_indices = ranges(1, n_extra_blocks)
    block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_indices
    blocks = (
        uint64_view[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_blocks) - block_starts, 8)
        ]
    )
    sums[long_spans] += row_sums(
        mix64(blocks ^ mix64(block_indices, seed), seed),
        counts_to_offsets(n_extra_blocks),
    )
    return mix64(sums + lengths.astype(np.uint64) * GOLDEN_GAMMA, seed)


class Words:
    """Word spans for a batch of texts, indexed consecutively across the batch.

    ``data`` holds the concatenated UTF-8 bytes and ``text_offsets`` each text's byte range. Word
    ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        """Find word boundaries. If ``lower`` is set, lowercase ASCII letters first."""
        data, self.text_offsets = from_binary(texts, np.uint8)
        self.data = (
            data | (_is_ascii_upper(data).view(np.uint8) << 5) if lower else data
        )
        self.in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)

        prev_in_word = np.concatenate([[False], self.in_word])
        next_in_word = np.concatenate([self.in_word, [False]])
        continues_word = prev_in_word & next_in_word
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(next_in_word & ~continues_word)
        self.ends = np.flatnonzero(prev_in_word & ~continues_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return counts_to_row_indices(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends, seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def _is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are uppercase ASCII letters."""
    return data - np.uint8(ord("A")) < 26


def word_count(text: Column) -> Column:
    """Count the words in each text."""
    prepare_executors()

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Words(texts[row_slice]).counts for row_slice in text_slices(texts)]
            )
        )

    return count_words(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
