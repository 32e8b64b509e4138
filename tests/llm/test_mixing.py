"""Tests for source mixing with min-cost max-flow."""

from collections import Counter
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from featureloom.llm.mixing import MixPlan, capped_targets, min_cost_max_flow
from featureloom.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_df


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 1_000, "b": 10, "c": 100, None: 0, "unweighted": 90}
    targets = capped_targets(
        sizes, {"a": 1, "b": 2, "c": 1, None: 4}, Fraction(1_200), 3
    )
    assert targets == {"a": 870, "b": 30, "c": 300, None: 0, "unweighted": 0}


def test_min_cost_max_flow_matches_brute_force(rng):
    patterns = [("a",), ("a", "b"), ("b", "c"), ("c",)]
    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    for _ in range(25):
        sizes = {pattern: rng.choice([0, 1, 2, 4]) for pattern in patterns}
        quotas = {source: rng.randrange(5) for source in "abc"}

        def score_flow(amounts) -> tuple[int, int]:
            pattern_flow, source_flow = Counter(), Counter()
            for (pattern, source), amount in zip(arcs, amounts):
                pattern_flow[pattern] += amount
                source_flow[source] += amount
            if any(
                pattern_flow[p] > 2 * sizes[p] for p in sizes
            ) or not source_flow <= Counter(quotas):
                return -1, 0
            costs = (
                8 * unit // sizes[p]
                for p in sizes
                for unit in range(1, pattern_flow[p] + 1)
            )
            return sum(amounts), -sum(costs)

        flow = min_cost_max_flow(sizes, quotas, max_epochs=2)
        best_score = max(
            map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
        )
        assert (
            score_flow([flow[source].get(pattern, 0) for pattern, source in arcs])
            == best_score
        )


def test_assigns_shared_documents_to_undersupplied_source(spark):
    patterns = (
        200 * [["web"]]
        + 50 * [["web", "books"], ["books", "web", "web"]]
        + 20 * [["books"]]
    )
    rows = [(doc_id, "word " * 10, sources) for doc_id, sources in enumerate(patterns)]
    docs = make_df(spark, "doc_id long, text string, source array<string>", rows)
    allocations = MixPlan.plan(docs, {"web": 5, "books": 3}).allotments().collect()
    assert all(
        row.credited == ["books" if "books" in row.source else "web"]
        for row in allocations
    )


def test_source_totals_are_within_one_document_of_targets(spark, rng):
    sources = 600 * ["hot"] + 200 * ["mid"] + 100 * [None] + 10 * ["tiny"]
    rows = [
        (doc_id, "w " * rng.randrange(50), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 1, "mid": 2, None: 1, "tiny": 3}
    mix = MixPlan.plan(documents(spark, rows), weights)
    allocations = mix.allotments().collect()
    for quota in mix.quotas().collect():
        source_rows = [
            row for row in allocations if row.source == quota.source and row.size
        ]
        epochs = {row.taken / row.size for row in source_rows}
        assert abs(sum(row.taken for row in source_rows) - quota.target) <= 26
        assert max(epochs) <= min(3, min(epochs) + 1)
    copy_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert all(copy_counts[row.doc_id] * row.size == row.taken for row in allocations)

    with session_settings(spark, LARGE_DATA_CONF | {SHUFFLE_PARTITIONS: "3"}):
        assert_same_rows(
            MixPlan.plan(documents(spark, rows, 5), weights).allotments(), allocations
        )
    reseeded_rows = (
        MixPlan.plan(documents(spark, rows), weights, seed=1).documents().collect()
    )
    assert Counter(row.doc_id for row in reseeded_rows) != copy_counts


def test_treats_edge_case_rows_as_regular_documents(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "c"),
        (1, "c"),
        (2, None),
        (3, ""),
        (4, "x " * 10**6),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = MixPlan.plan(docs, {None: 1}, budget_share=2).documents()
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, 2 * docs.filter(F.length("text") > 0).collect())


def test_empty_input_returns_empty_mix(spark):
    mix = MixPlan.plan(documents(spark, []), {"web": 1})
    assert (
        mix.allotments().collect()
        == mix.documents().collect()
        == mix.quotas().collect()
        == []
    )
