"""Tests for word tokenization, hashing and counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featureloom.llm.arrays import sequence_hashes
from featureloom.llm.text_statistics import compute_text_counts
from featureloom.llm.words import Words, normalize_whitespace, text_slices, word_count
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of

TEXT_FRAGMENTS = [*"abAé😀#7.  \n\r\x0b\x00", "a b a b a b "]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_words_match_reference_and_hash_consistently(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:])
    actual = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        words, lines = words_of(text), list(filter(words_of, (text or "").split("\n")))
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
        expected = {
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "n_distinct_words": len(set(words)),
        }
        assert {name: counts[name][row] for name in expected} == expected


def test_sequence_hash_is_position_independent():
    def hash_trigram(text: str, start: int) -> int:
        hashes = Words(pa.array([text])).hashes()
        return sequence_hashes(hashes, np.array([start]), np.array([start + 3]))[0]

    assert (
        hash_trigram("a b c", 0)
        == hash_trigram("x y a b c z", 2)
        != hash_trigram("a c b", 0)
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * 30, None, "ab", "cd", "y" * 9, ""])
    assert [(part.start, part.stop) for part in text_slices(texts, 10)] == [
        (0, 1),
        (1, 4),
        (4, 6),
    ]


def test_column_functions_match_reference(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    text = F.col("text")
    result = docs.select(text, word_count(text), normalize_whitespace(text))
    for text, count, normalized in result.collect():
        assert (count, normalized) == (len(words_of(text)), " ".join(words_of(text)))
