"""Tests for recompression and duplicate substring removal."""

from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm.recompression import recompression_rounds
from featureloom.llm.repeats import remove_duplicate_substrings
from featureloom.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def remove_repeats_brute_force(texts: list[str | None], window: int) -> list[list[str]]:
    seen, result = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return result


def generate_texts_with_repeats(rng) -> list[str | None]:
    """Generate texts mixing random words, runs, periodic patterns and spans of earlier texts."""
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            source_words = rng.choice(texts or [[]])
            start = rng.randrange(len(source_words) + 1)
            words += rng.choice(
                [
                    generate_words(rng, rng.randrange(90)),
                    generate_words(rng, rng.randrange(60), vocabulary=2),
                    generate_words(rng, rng.randrange(1, 5)) * rng.randrange(40),
                    source_words[start : start + rng.choice([19, 20, 21, 50, 300])],
                    source_words,
                ]
            )
        texts.append(words[:2_000])
    joined_texts = [
        "".join(word + rng.choice("    \n\t") for word in words) for words in texts
    ]
    return joined_texts + EDGE_CASE_TEXTS


def test_identical_contexts_produce_identical_symbols(rng):
    passage = generate_words(rng, 400, vocabulary=6)
    prefix = generate_words(rng, 37, vocabulary=6)
    suffix = generate_words(rng, 11, vocabulary=6)
    words = Words(pa.array([" ".join(passage), " ".join(prefix + passage + suffix)]))
    max_symbol_length = 0
    for _, level in islice(recompression_rounds(words, words.hashes()), 20):
        positions = np.column_stack(
            [level.bounds[:-1], level.context_starts, level.context_ends]
        )
        interior_symbols = []
        for offset in (0, len(passage) + len(prefix)):
            in_passage = (positions[:, 1] >= offset) & (
                positions[:, 2] <= offset + len(passage)
            )
            interior_symbols.append(
                (
                    level.names[in_passage].tolist(),
                    (positions[in_passage] - offset).tolist(),
                )
            )
            max_symbol_length = max(
                max_symbol_length, np.diff(level.bounds)[in_passage].max(initial=0)
            )
        assert interior_symbols[0] == interior_symbols[1]
    assert max_symbol_length > 20


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_removal_matches_brute_force(spark, rng, window):
    texts = generate_texts_with_repeats(rng)
    rows = (
        remove_duplicate_substrings(documents(spark, enumerate(texts)), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in rows] == remove_repeats_brute_force(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed or row.text == text


def test_finds_duplicates_at_end_of_very_long_text(spark, rng):
    words = generate_words(rng, 300_000)
    texts = [" ".join(words + words[5:30]), " ".join(words[-20:])]
    rows = (
        remove_duplicate_substrings(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_removed) for row in rows] == [(300_025, 25), (20, 20)]


def test_preserves_whitespace_around_removed_spans(spark):
    texts = ["a b c", "one\n\na b  c two\n", " a b c", "end\ta b c\n"]
    rows = (
        remove_duplicate_substrings(documents(spark, enumerate(texts)), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b c", "one\n\ntwo\n", " ", "end\n"]


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c d"), (2, "x a b c")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "N_WORDS"
    )
    result = remove_duplicate_substrings(docs, 3)
    assert result.columns == [
        *docs.withColumnRenamed("N_WORDS", "n_words").columns,
        "n_removed",
    ]
    actual = (
        result.orderBy("doc_id", "text")
        .select("doc_id", "text", "n_words", "row")
        .collect()
    )
    expected = [
        (None, "a b c", 3),
        (1, "a b c", 3),
        (1, "a b c", 3),
        (2, "d", 4),
        (2, "x", 4),
    ]
    assert actual == [(*row, "row") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
