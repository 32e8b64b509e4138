"""Rank documents by quality with a Bradley-Terry model and apply a quantile cutoff.

A document's *strength* is a linear function of its text features. The probability that one document
is preferred to another is the sigmoid of their difference in strength. The weights minimize the
logistic loss on the feature differences of preference pairs. Strengths are only relative, so the
filtering threshold is chosen afterwards as a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.hashing import seeded_hash
from featureloom.llm.arrays import from_lists, sigmoid
from featureloom.llm.frames import (
    materialize_compacted,
    id_column,
    materialize_frame,
    text_column,
)
from featureloom.llm.labelled import known_labels
from featureloom.llm.text_statistics import shares, text_statistics
from featureloom.operators.timeline import Timeline
from featureloom.sources.files import Location

# Each feature is expanded into a piecewise-linear basis on these knots to allow nonlinear effects.
_KNOTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0)
_LONG_TEXT_WORDS = 1_000

# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_STRENGTH_STEP = 0.005
_QUANTILES = 1_000


def text_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize (``doc_id``, ``counts``) for each input row. This is the only scan of the text.

    Null text is treated as empty. Null and duplicate ids are preserved.
    """
    counts = text_statistics(text_column(text_col)).alias("counts")
    return materialize_compacted(docs.select(id_column(id_col).alias("doc_id"), counts))


def preference_pairs(
    labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Build (``winner``, ``loser``) pairs from documents labelled 1 and 0, respectively.

    Both classes are randomly ordered and the minority class is oversampled, so every labelled
    document appears in a pair. Null and conflicting labels are ignored. The result is empty unless
    both classes are present.
    """
    labelled_df = known_labels(labels, label_col, id_col)
    labelled_df = materialize_frame(
        labelled_df.withColumn("draw", seeded_hash("doc", seed))
    )
    class_counts = labelled_df.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    timeline = Timeline.plan(
        labelled_df, ["label"], ["draw", "doc"], row_count=sum(class_counts)
    )
    join_key = F.col("number") % max(min(class_counts), 1)
    keyed_df = timeline.number(labelled_df, "number").withColumn("seat", join_key)
    losers, winners = (
        keyed_df.filter(F.col("label") == label).select(
            "seat", F.col("doc").alias(role)
        )
        for label, role in enumerate(["loser", "winner"])
    )
    return winners.join(losers, "seat").select("winner", "loser")


@dataclass(frozen=True)
class QualityRanker:
    """A Bradley-Terry model. If ``weights`` is empty, all documents have the same strength."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        pairs: DataFrame,
        max_pairs: int = 20_000,
        ridge: float = 0.3,
    ) -> QualityRanker:
        """Fit the model on up to ``max_pairs`` (``winner``, ``loser``) pairs, sampled by hash.

        Pairs that reference a null or unknown document id are ignored.
        """
        pairs = pairs.select("winner", "loser").dropna()
        pairs = materialize_frame(
            pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs)
        )
        paired_ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
        train_df = features.join(F.broadcast(paired_ids), "doc_id", "left_semi")
        train_df = train_df.groupBy("doc_id").agg(F.max("counts").alias("counts"))
        doc_features = train_df.select(
            "doc_id", F.array(*_normalized_features()).alias("levels")
        )
        doc_features = doc_features.toArrow().sort_by("doc_id")
        ids = doc_features["doc_id"].to_numpy()
        train_pairs = np.column_stack(pairs.toArrow().columns)
        train_pairs = np.searchsorted(
            ids, train_pairs[np.isin(train_pairs, ids).all(axis=1)]
        )
        if not len(train_pairs):
            return cls(())

        values = (
            from_lists(doc_features["levels"])[0].to_numpy().reshape(len(ids), -1, 1)
        )
        basis = np.clip((values - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1).reshape(
            len(ids), -1
        )
        train_pairs = train_pairs[np.lexsort(train_pairs.T)]
        return cls(
            tuple(
                _fit_logistic(
                    basis[train_pairs[:, 0]] - basis[train_pairs[:, 1]], ridge
                ).tolist()
            )
        )

    def strengths(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` for each row produced by ``text_features``."""
        strength = F.lit(0.0)
        for feature, weights in zip(
            _normalized_features(), np.reshape(self.weights, (-1, len(_KNOTS) - 1))
        ):
            knot_values, slopes = np.cumsum(weights) - weights, weights / np.diff(
                _KNOTS
            )
            segments = (
                F.when(
                    feature <= high, float(knot_value) + float(slope) * (feature - low)
                )
                for low, high, knot_value, slope in zip(
                    _KNOTS, _KNOTS[1:], knot_values, slopes
                )
            )
            strength += F.coalesce(*segments)
        return features.select("doc_id", strength.alias("strength"))

    def save(self, model_dir: Location) -> None:
        """Save the model as a new version in ``model_dir``."""
        model_dir.publish_settings({"weights": self.weights})

    @classmethod
    def load(cls, model_dir: Location) -> QualityRanker:
        """Load the latest saved version of the model."""
        return cls(tuple(model_dir.current_settings()["weights"]))


@dataclass(frozen=True)
class Ranking:
    """Document strengths for a whole corpus and their histogram. Create one with ``of``."""

    strengths: DataFrame
    steps: np.ndarray
    """The non-empty strength bins, in ascending order."""
    weaker: np.ndarray
    """The cumulative document count below each bin, followed by the total count."""

    @classmethod
    def of(cls, strengths: DataFrame) -> Ranking:
        """Build a ranking by counting the documents in each strength bin."""
        strength_bin = F.floor(F.col("strength") / _STRENGTH_STEP)
        strengths = materialize_frame(strengths.withColumn("step", strength_bin))
        histogram = strengths.groupBy("step").count().toArrow().sort_by("step")
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(histogram["count"].to_numpy())]
        )
        return cls(strengths, histogram["step"].to_numpy(), cumulative_counts)

    def cutoffs(self, quantiles: np.ndarray | float) -> np.ndarray:
        """Return the strength cutoff for each corpus quantile, as closely as ties allow."""
        if not len(self.steps):
            return np.zeros_like(quantiles)
        indices = (
            np.searchsorted(
                self.weaker, np.multiply(quantiles, self.weaker[-1]), "right"
            )
            - 1
        )
        bins = np.concatenate([self.steps[:1] - 2, self.steps, self.steps[-1:] + 1])
        return (bins[indices] + bins[indices + 1] + 1) // 2 * _STRENGTH_STEP

    def best_quantile(
        self,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        pass_mark: float = 0.3,
    ) -> float:
        """Find the quantile, in steps of 0.001, minimizing misclassification cost on ``labels``.

        Keeping a bad document costs ``pass_mark`` and dropping a good one costs ``1 - pass_mark``.
        Ties are broken by taking the middle quantile. Return 0 if no document is labelled bad.
        """
        labelled_df = known_labels(labels, label_col, id_col).withColumnRenamed(
            "doc", "doc_id"
        )
        drop_cost = F.sum(F.col("label")) - pass_mark * F.count("*")
        costs = (
            self.strengths.join(labelled_df, "doc_id").groupBy("step").agg(drop_cost)
        )
        bins, costs = (
            column.to_numpy() for column in costs.toArrow().sort_by("step").columns
        )
        if not (costs < 0).any():
            return 0.0
        quantiles = np.arange(_QUANTILES + 1) / _QUANTILES
        cutoff_indices = np.searchsorted(
            (bins + 0.5) * _STRENGTH_STEP, self.cutoffs(quantiles)
        )
        total_costs = np.concatenate([[0.0], np.cumsum(costs)])[cutoff_indices]
        best_quantiles = quantiles[total_costs <= total_costs.min() + 1e-9]
        return float(best_quantiles[(len(best_quantiles) - 1) // 2])

    def scores(self, quantile: float, pass_mark: float = 0.3) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``kept`` (false below the quantile).

        The score is the probability of being preferred to a baseline, calibrated so that a document
        at the cutoff scores ``pass_mark``. Documents of equal strength are all kept or all dropped.
        """
        baseline = float(self.cutoffs(quantile)) - math.log(pass_mark / (1 - pass_mark))
        score = 1 / (1 + F.exp(baseline - F.col("strength")))
        meets_threshold = (score >= pass_mark).alias("kept")
        return self.strengths.select(
            "doc_id", "strength", score.alias("score"), meets_threshold
        )


def _normalized_features() -> list[Column]:
    """Return the model's input features, each in [0, 1]: text ratios and log-scaled word count."""
    length = F.log1p(F.col("counts.n_words")) / math.log1p(_LONG_TEXT_WORDS)
    return [*shares(F.col("counts")).values(), F.least(length, F.lit(1.0))]


def _fit_logistic(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = sigmoid(-differences @ weights)
        gradient = ridge * weights - error_probs @ differences
        hessian = (differences.T * (error_probs * (1 - error_probs))) @ differences
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-8:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
