"""Tests for the subword toxicity classifier."""

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureloom.llm.toxicity import ToxicityModel, TrainingSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"

# The insults and their misspellings are synthetic test data.
INSULTS = ["snarkwort", "blöttish", "vexmonger"]
MISSPELLINGS = ["snarkworrt", "BLÖTTISCH", "v3xmonger!"]


def generate_text_containing(rng, injected_words: list[str]) -> str:
    words = generate_words(rng, rng.randrange(30, 200)) + injected_words
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = [(doc, int(doc % 5 == 0)) for doc in range(400)]
    texts = [
        (doc, generate_text_containing(rng, rng.choices(INSULTS, k=2 * is_toxic)))
        for doc, is_toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (3, 0), (999, 1)]
    docs = documents(spark, [*texts, texts[0], (None, "no id"), (3, None)])
    return with_conflicting_columns(docs), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(*labelled)


def test_classifies_unseen_texts(model, rng):
    clean = [generate_text_containing(rng, []) for _ in range(200)] + EDGE_CASE_TEXTS
    toxic = [
        generate_text_containing(rng, rng.choices(INSULTS, k=2)) for _ in range(200)
    ]
    assert model.probabilities(pa.array(clean)).max() < 0.5
    assert model.probabilities(pa.array(toxic)).min() > 0.5


def test_detects_unseen_misspellings(model, rng):
    texts = [generate_text_containing(rng, 4 * [word]) for word in MISSPELLINGS]
    assert model.probabilities(pa.array(texts)).min() > 0.5


def test_learns_insults_that_also_occur_in_long_clean_texts(spark, rng):
    toxic = [
        generate_text_containing(rng, 3 * [rng.choice(INSULTS)]) for _ in range(30)
    ]
    clean = [generate_text_containing(rng, []) for _ in range(100)]
    clean += [" ".join(generate_words(rng, 8_000) + INSULTS) for _ in range(50)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc, int(doc < len(toxic))) for doc in range(180)]
    )
    model = ToxicityModel.fit(documents(spark, enumerate(toxic + clean)), labels)
    holdout_texts = [generate_text_containing(rng, 3 * [word]) for word in 10 * INSULTS]
    assert model.probabilities(pa.array(holdout_texts)).min() > 0.5
    assert model.probabilities(pa.array(clean)).max() < 0.5


def test_learns_rare_insults_in_large_vocabulary(spark, rng):
    # These insults are synthetic strings of random letters.
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(250)]
    injected_words = 4 * insults + 4 * insults[:200]
    toxic = [generate_text_containing(rng, 4 * [word]) for word in injected_words]
    texts = toxic + [generate_text_containing(rng, []) for _ in range(3 * len(toxic))]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc, int(doc < len(toxic))) for doc in range(len(texts))],
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels)
    rare_insult_texts = [
        generate_text_containing(rng, 4 * [word]) for word in insults[200:]
    ]
    assert (model.probabilities(pa.array(rare_insult_texts)) < 0.5).sum() == 0
    assert (
        model.probabilities(
            pa.array([generate_text_containing(rng, []) for _ in range(200)])
        ).max()
        < 0.5
    )


def test_detects_toxic_text_padded_with_clean_words(model, rng):
    padded = [" ".join(generate_words(rng, 450) + 2 * [word]) for word in INSULTS]
    assert model.probabilities(pa.array(padded)).min() > 0.5


def test_detects_toxicity_at_end_of_very_long_text(model, rng):
    text = " ".join(generate_words(rng, 300_000))
    clean_score, toxic_score = model.probabilities(
        pa.array([text, " ".join([text, *2_000 * INSULTS])])
    )
    assert clean_score < 0.5 < toxic_score


def test_score_is_independent_of_other_rows(spark, model, rng):
    texts = [generate_text_containing(rng, INSULTS[:1]), *EDGE_CASE_TEXTS]
    scored_df = documents(spark, enumerate(texts)).select(
        "text", model.score(F.col("text"))
    )
    for text, score in scored_df.collect():
        assert score == pytest.approx(model.probabilities(pa.array([text or ""]))[0])


def test_drop_toxic_preserves_clean_rows_and_all_columns(model, labelled):
    docs, _ = labelled
    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns
    assert clean_df.count() == 322 and clean_df.filter("doc_id % 5 = 0").isEmpty()


def test_training_is_deterministic_and_respects_max_subwords(labelled):
    docs, labels = labelled
    settings = TrainingSettings(examples_per_label=60, max_subwords=20, steps=30)
    input_dfs = docs, docs.coalesce(1)
    original_model, coalesced_model = (
        ToxicityModel.fit(df, labels, "toxic", settings) for df in input_dfs
    )
    assert original_model.vectors.shape == (20, settings.dimensions)
    assert (original_model.vectors == coalesced_model.vectors).all()


def test_save_and_load_preserves_scores(model, folder):
    model.save(folder)
    texts = pa.array(INSULTS + ["bade"])
    assert (
        ToxicityModel.load(folder).probabilities(texts) == model.probabilities(texts)
    ).all()


def test_model_trained_on_empty_input_predicts_non_toxic(spark, folder):
    ToxicityModel.fit(documents(spark, []), make_df(spark, LABELS_SCHEMA, [])).save(
        folder
    )
    model = ToxicityModel.load(folder)
    assert model.probabilities(pa.array(["any text", None])) == pytest.approx(1 / 3)
    assert model.drop_toxic(documents(spark, [])).collect() == []
