"""Tests for tokenization and deficit round-robin sequence packing."""

import json
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureloom.llm.packing import RoundRobinSchedule, pack, sequences
from featureloom.llm.tokenizing import Encoder, read_tokenizer
from featureloom.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\n \t\r\xa0\u2003\x85\x1c<.'7é😀語",
    "the",
    "'s",
    "ing",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer()


@pytest.fixture(scope="module")
def encoder(definition) -> Encoder:
    return Encoder(definition)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.none() | TEXT_STRATEGY, max_size=5))
def test_chunked_encoding_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_tokenizer_with_normalizer_encodes_without_chunking(definition, ids_of):
    lowercase_definition = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    )
    ids, offsets = Encoder(lowercase_definition).encode(pa.array(["THE İ END", None]))
    assert ids.tolist() == ids_of("THE İ END".lower()) and offsets[1] == offsets[2]


def test_closed_form_schedule_matches_sequential_round_robin(rng):
    for _ in range(40):
        totals = {f"s{n}": rng.randrange(1, 400) for n in range(rng.randrange(1, 7))}
        weights = {source: rng.choice([0, 0.01, 1, 2, 7]) for source in totals}
        schedule = RoundRobinSchedule.of(totals, weights, rng.choice([1, 5, 64]))
        remaining = list(schedule.totals)
        deficits = [Fraction(0)] * len(totals)
        for rounds in range(1, schedule.sequences + 1):
            capacity = min(schedule.length, sum(remaining))
            for i, share in enumerate(schedule.shares):
                deficits[i] += capacity * Fraction(share, 2**31)
                min_required = capacity - sum(remaining[i + 1 :])
                allocated = min(
                    max(math.floor(deficits[i]), min_required), remaining[i]
                )
                deficits[i] -= allocated
                remaining[i] -= allocated
                capacity -= allocated
            source_indices = np.arange(len(totals))
            closed_form, _ = schedule.taken(
                source_indices, np.full_like(source_indices, rounds)
            )
            assert capacity == 0 and (closed_form + remaining).tolist() == list(
                schedule.totals
            )


def test_every_token_is_packed_once_and_sequences_are_full(spark, rng, ids_of):
    texts = [
        " ".join(generate_words(rng, rng.randrange(80))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    texts.append(" ".join(generate_words(rng, 50_000)))
    rows = [
        (doc, text, "en", rng.choice(["a", "a", "b", None]))
        for doc, text in enumerate(texts)
    ]
    segments_df = pack(with_conflicting_columns(documents(spark, rows)), 256)
    segments = segments_df.orderBy("start").collect()

    sequence_rows = sequences(segments_df, 256).orderBy("sequence_id").collect()
    assert [row.n_tokens for row in sequence_rows[:-1]] == [256] * (
        len(sequence_rows) - 1
    )
    packed = [np.frombuffer(row.ids, "<u4") for row in sequence_rows]
    tokens_by_doc = defaultdict(list)
    for segment in segments:
        assert (
            segment.start == len(tokens_by_doc[segment.doc_id]) and segment.length > 0
        )
        tokens_by_doc[segment.doc_id] += packed[segment.sequence_id][segment.offset :][
            : segment.length
        ].tolist()
    assert tokens_by_doc == {doc: [*ids_of(text), 1] for doc, text in enumerate(texts)}
    assert all(
        segment.doc_tokens == len(tokens_by_doc[segment.doc_id]) for segment in segments
    )

    with session_settings(spark, LARGE_DATA_CONF | {SHUFFLE_PARTITIONS: "3"}):
        assert_same_rows(pack(documents(spark, rows, 5), 256), segments)


def test_sequences_match_target_proportions_until_source_is_exhausted(spark, rng):
    rows = [
        (doc, " ".join(generate_words(rng, 40)), "en", "abc"[doc % 3])
        for doc in range(150)
    ]
    token_counts = defaultdict(Counter)
    for segment in pack(
        documents(spark, rows), 100, {"a": 1, "b": 2, "c": 4}
    ).collect():
        token_counts[segment.sequence_id][segment.source] += segment.length
    num_with_all_sources = sum("c" in counts for counts in token_counts.values()) - 1
    assert num_with_all_sources > 50
    for source, weight in zip("abc", (1, 2, 4)):
        deficits = np.cumsum(
            [
                100 * weight / 7 - token_counts[n][source]
                for n in range(num_with_all_sources)
            ]
        )
        assert np.abs(deficits).max() < 2
    assert token_counts[num_with_all_sources + 1] in (
        {"a": 33, "b": 67},
        {"a": 34, "b": 66},
    )


@pytest.mark.parametrize("weights", [None, {"s7": 1, None: 3}])
def test_packs_all_sources_when_max_sources_is_exceeded(spark, rng, ids_of, weights):
    sources = 20 * ["large"] + [None] + [f"s{n}" for n in range(19)]
    rows = [
        (doc, " ".join(generate_words(rng, 40)), "en", source)
        for doc, source in enumerate(sources)
    ]
    segments = (
        pack(documents(spark, rows), 64, weights, max_sources=2)
        .orderBy("start")
        .collect()
    )
    tokens_by_doc, positions = defaultdict(list), []
    for segment in segments:
        tokens_by_doc[segment.doc_id, segment.source] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
        positions += [
            64 * segment.sequence_id + segment.offset + n for n in range(segment.length)
        ]
    assert tokens_by_doc == {
        (doc, source): [*ids_of(text), 1] for doc, text, _, source in rows
    }
    assert sorted(positions) == list(range(len(positions)))

    first_sequence_counts = {
        segment.source: segment.length
        for segment in segments
        if segment.sequence_id == 0
    }
    if weights:
        assert first_sequence_counts == {"s7": 16, None: 48}
    else:
        share = sum(
            segment.length for segment in segments if segment.source == "large"
        ) / len(positions)
        assert first_sequence_counts["large"] == pytest.approx(64 * share, abs=2)


def test_packs_rows_with_null_and_duplicate_ids_separately(spark):
    segments = pack(
        documents(spark, [(None, "a"), (None, None), (1, "a"), (1, "a")])
    ).collect()
    assert_same_rows(
        [(s.doc_id, s.length) for s in segments], [(None, 2), (None, 1), (1, 2), (1, 2)]
    )
    assert len({segment.offset for segment in segments}) == 4


@pytest.mark.parametrize(("docs", "ids"), [(2, [1, 1]), (3, [1, 1, 1, 9, 9, 9, 9, 9])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, docs, ids):
    (row,) = sequences(
        pack(documents(spark, zip(range(docs))), 8), 8, pad_id=9
    ).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == ids


def test_empty_input_returns_no_sequences(spark):
    assert sequences(pack(documents(spark, []))).collect() == []
