"""Document-level text statistics used by the quality ranker and the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.llm.arrays import (
    coverage_mask,
    duplicate_mask,
    row_sums,
    mix64,
    sequence_hashes,
)
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.words import Words, span_hashes, text_slices

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of at most SHORT_WORD_BYTES bytes",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "ASCII characters in words that are not letters, digits or symbols",
}

_OTHER, _SPACE, _CONTINUATION, _SYMBOL, _CAPITAL, _DIGIT, _MARK = _KINDS = range(7)


def text_statistics(text: Column) -> Column:
    """Return a struct column of ``COUNTS``. Null text yields all zeros; lines end at U+000A."""
    prepare_executors()

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        slice_counts = [
            compute_text_counts(texts[row_slice]) for row_slice in text_slices(texts)
        ]
        columns = [
            np.concatenate([counts[name] for counts in slice_counts]) for name in COUNTS
        ]
        return pa.StructArray.from_arrays(columns, list(COUNTS))

    return compute_statistics(text)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNTS`` for each text, comparing words, windows and lines by 64-bit hash."""
    words = Words(texts)
    bin_offsets = np.repeat(
        np.arange(len(texts)) * len(_KINDS), np.diff(words.text_offsets)
    )
    class_counts = np.bincount(
        bin_offsets + _BYTE_CLASSES[words.data], minlength=len(texts) * len(_KINDS)
    )
    class_counts = class_counts.reshape(len(texts), len(_KINDS))

    # Salt with the row index so the same word hashes differently in different texts.
    hashes = words.hashes() ^ mix64(words.rows)
    starts = words.window_starts(REPEAT_WINDOW)
    starts = starts[
        duplicate_mask(sequence_hashes(hashes, starts, starts + REPEAT_WINDOW))
    ]
    is_repeat = coverage_mask(starts, starts + REPEAT_WINDOW, len(words))
    line_rows, line_hashes = _lines_with_words(words)
    n_lines = np.bincount(line_rows, minlength=len(texts))
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, _SPACE]
        - class_counts[:, _CONTINUATION],
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": n_lines
        - _count_distinct_per_text(line_hashes, line_rows, len(texts)),
        "n_repeat_words": row_sums(is_repeat, words.offsets),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_text(hashes, words.rows, len(texts)),
        "n_short_words": row_sums(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.offsets
        ),
        "n_capitals": class_counts[:, _CAPITAL],
        "n_digits": class_counts[:, _DIGIT],
        "n_marks": class_counts[:, _MARK],
    }


def shares(counts: Column) -> dict[str, Column]:
    """Derive ratios in [0, 1] from a ``text_statistics`` struct; all are 0 for blank text."""

    def safe_ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / F.greatest(counts[denominator_field], F.lit(1))

    return {
        "symbol_share": safe_ratio(counts["n_symbols"], "word_chars"),
        "capital_share": safe_ratio(counts["n_capitals"], "word_chars"),
        "digit_share": safe_ratio(counts["n_digits"], "word_chars"),
        "mark_share": safe_ratio(counts["n_marks"], "word_chars"),
        "words_per_char": safe_ratio(counts["n_words"], "word_chars"),
        "dup_line_share": safe_ratio(counts["n_dup_lines"], "n_lines"),
        "lines_per_word": safe_ratio(counts["n_lines"], "n_words"),
        "repeat_share": safe_ratio(counts["n_repeat_words"], "n_words"),
        "reused_word_share": safe_ratio(
            counts["n_words"] - counts["n_distinct_words"], "n_words"
        ),
        "long_word_share": safe_ratio(
            counts["n_words"] - counts["n_short_words"], "n_words"
        ),
    }


def _lines_with_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and row-salted hash of each non-blank line."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    first_word = np.searchsorted(words.starts, starts)
    has_word = np.searchsorted(words.starts, ends) > first_word
    rows = words.rows[first_word[has_word]]
    return rows, span_hashes(words.data, starts[has_word], ends[has_word]) ^ mix64(rows)


def _count_distinct_per_text(
    hashes: np.ndarray, rows: np.ndarray, n_texts: int
) -> np.ndarray:
    encoded = pa.array(hashes).dictionary_encode()
    row_by_hash = np.zeros(len(encoded.dictionary), np.int64)
    row_by_hash[encoded.indices.to_numpy()] = rows
    return np.bincount(row_by_hash, minlength=n_texts)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80:
        return _CONTINUATION if byte < 0xC0 else _OTHER
    if character in " \t\n\v\f\r":
        return _SPACE
    if character.isalpha():
        return _CAPITAL if character.isupper() else _OTHER
    return _DIGIT if character.isdigit() else _SYMBOL if character in SYMBOLS else _MARK


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
