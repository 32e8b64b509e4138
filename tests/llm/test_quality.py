"""Tests for the pairwise quality ranker and the risk-controlled quality rules."""

import math
import random

import pytest
from pyspark.sql import functions as F

from featureloom.llm.quality_ranking import (
    QualityRanker,
    Ranking,
    preference_pairs,
    text_features,
)
from featureloom.llm.quality_rules import QualityRules, RiskLimit, binomial_tail
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(rng, noise_ratio: float) -> str:
    """Generate synthetic text with symbols appended to the given fraction of its words."""
    words = generate_words(rng, 100)
    return " ".join(
        word + "###" * (index < 100 * noise_ratio) for index, word in enumerate(words)
    )


def test_ranker_learns_order_from_pairwise_preferences(spark, rng):
    features = text_features(
        documents(spark, [(n, generate_noisy_text(rng, n / 200)) for n in range(200)])
    )
    comparisons = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(600)]
    pairs = make_df(
        spark, "winner long, loser long", [*comparisons, (None, 2), (999, 4)]
    )
    strengths = dict(QualityRanker.fit(features, pairs).strengths(features).collect())
    holdout_pairs = [(better, better + 30) for better in range(1, 170, 2)]
    assert all(strengths[better] > strengths[worse] for better, worse in holdout_pairs)


def test_preference_pairs_cover_all_labelled_documents(spark, as_if_large):
    labels = [(doc, int(doc >= 7)) for doc in range(60)]
    edge_case_labels = [(None, 1), (70, None), (71, 0), (71, 1), (8, 1)]
    pairs = preference_pairs(
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    ).collect()
    assert sorted(pair.winner for pair in pairs) == list(range(7, 60))
    assert {pair.loser for pair in pairs} == set(range(7))


@pytest.mark.parametrize(
    ("quantile", "kept"), [(0.0, 100), (0.25, 75), (0.55, 50), (0.8, 20), (1.0, 0)]
)
def test_quantile_cutoff_rejects_bottom_fraction_without_splitting_ties(
    spark, quantile, kept
):
    strengths = [(doc, 5.0 if 50 <= doc < 60 else doc / 10) for doc in range(100)]
    scores = Ranking.of(
        make_df(spark, "doc_id long, strength double", strengths)
    ).scores(quantile)
    assert_same_rows(
        scores.filter("kept").select("doc_id"), [(d,) for d in range(100 - kept, 100)]
    )


def test_best_quantile_generalizes_to_unlabelled_documents(spark, rng, folder):
    rows = [(doc, generate_noisy_text(rng, 0.8 * (doc % 4 == 0))) for doc in range(200)]
    features = text_features(with_conflicting_columns(documents(spark, rows)))
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc, int(doc % 4 > 0)) for doc in range(120)]
    )
    QualityRanker.fit(features, preference_pairs(labels)).save(folder)
    ranking = Ranking.of(QualityRanker.load(folder).strengths(features))
    scores = ranking.scores(ranking.best_quantile(labels))
    assert scores.filter(F.col("kept") != (F.col("doc_id") % 4 > 0)).count() <= 2


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (0, None), (9, "b " * 10**6)]],
)
def test_keeps_all_rows_when_labels_are_empty(spark, rows):
    features = text_features(documents(spark, rows))
    labels = make_df(spark, LABELS_SCHEMA, [])
    ranking = Ranking.of(
        QualityRanker.fit(features, preference_pairs(labels)).strengths(features)
    )
    scores = ranking.scores(ranking.best_quantile(labels)).collect()
    assert len(scores) == len(rows) and all(
        row.kept and row.score <= 1 for row in scores
    )


@pytest.mark.parametrize(
    ("hits", "trials"), [(0, 0), (0, 59), (3, 40), (40, 40), (35, 900)]
)
def test_binomial_tail_matches_exact_cdf(hits, trials):
    expected = sum(
        math.comb(trials, n) * 0.05**n * 0.95 ** (trials - n) for n in range(hits + 1)
    )
    assert binomial_tail(hits, trials, 0.05) == pytest.approx(expected, rel=1e-9)


@pytest.fixture(scope="module")
def rules(spark):
    """Calibrate rules on a corpus where symbols indicate low quality.

    In stratum ``code`` some good texts also contain symbols. Stratum ``rare`` has few labels.
    """
    rng, rows, labels = random.Random(3), [], []
    for stratum, count in [("en", 1_500), (None, 1_500), ("code", 150), ("rare", 20)]:
        for i in range(count):
            is_good = i % 4 > 0
            has_symbols = not is_good or stratum == "code" and i % 4 == 1
            labels.append((len(rows), int(is_good)))
            rows.append(
                (len(rows), generate_noisy_text(rng, 0.9 * has_symbols), stratum)
            )
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[1], (None, rows[1][1], "en")])
    )
    return QualityRules.calibrate(
        docs, make_df(spark, LABELS_SCHEMA, [*labels, (None, 0), (5, None)])
    )


def test_cutoffs_apply_only_to_strata_certified_within_risk_limit(spark, rules, rng):
    certificates = {row.stratum: row for row in rules.certificates.collect()}
    assert {stratum for stratum, row in certificates.items() if row.steps_in_force} == {
        "en",
        None,
    }
    assert all(
        row.p_value <= (1 - RiskLimit().confidence) / 4 for row in certificates.values()
    )

    strata = ["en", None, "code", "rare", "unseen"]
    rows = [
        (is_bad, generate_noisy_text(rng, 0.9 * is_bad), stratum)
        for stratum in strata
        for is_bad in (0, 1)
    ]
    rejected_df = rules.apply(documents(spark, rows)).filter("NOT kept")
    assert_same_rows(rejected_df.select("doc_id", "lang"), [(1, "en"), (1, None)])


def test_base_rules_handle_boundary_and_edge_case_rows(spark, rules, rng):
    distinct_words = [f"w{i}" for i in range(56)]
    passing = [
        distinct_words[:20],
        distinct_words + 2 * generate_words(rng, 12),
        generate_words(rng, 200_000, vocabulary=10**6),
    ]
    failing = [distinct_words[:19], distinct_words[1:] + 2 * generate_words(rng, 12)]
    texts = [*map(" ".join, passing + failing), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "rare") for text in texts])
    )
    result = rules.apply(docs.withColumn("kept", F.lit("old")))
    assert result.columns[: len(docs.columns)] == docs.columns
    expected = [
        (text, n >= 3, n < 3, "base" if n >= 3 else None)
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        result.select("text", "base_failed", "kept", "rejected_by"), expected
    )


def test_calibration_on_empty_input_falls_back_to_base_rules(spark, rng):
    rules = QualityRules.calibrate(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert rules.apply(documents(spark, [])).collect() == []
    assert (
        rules.apply(documents(spark, [(1, generate_noisy_text(rng, 1))])).first().kept
    )
