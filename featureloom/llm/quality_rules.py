"""Quality filters with statistically certified cutoffs (Angelopoulos et al., 2021).

A rule rejects a text if one of its ratio metrics, such as the symbol ratio, exceeds a cutoff. The
labelled documents are split in two. The *design* split, pooled over all strata, is used to propose
a sequence of increasingly strict rule sets. The *holdout* split is used to test them in that order
within each stratum, with an exact binomial test of the null hypothesis that the set's false
rejection rate exceeds the limit. Each stratum uses the last set before its first failed test.
Fixed-sequence testing needs no multiple-testing correction, and the significance level is divided
among the strata (Bonferroni), so the limit holds in all strata simultaneously with the stated
confidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.hashing import uniform
from featureloom.llm.frames import (
    nest_row,
    id_column,
    materialize_frame,
    text_column,
    unnest_row,
)
from featureloom.llm.labelled import known_labels
from featureloom.llm.text_statistics import shares, text_statistics
from featureloom.operators.lookup import look_up

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Cutoffs are multiples of 1 / _GRID_SIZE.
_GRID_SIZE = 500
_MIN_GAIN = 0.001

Steps = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class RiskLimit:
    """The risk bound to certify, and the fraction of labels (``design_share``) used to propose rules.

    With probability ``confidence``, no stratum rejects more than ``false_rejection`` of its good
    documents that pass the base rules.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    design_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class QualityRules:
    """Certified cutoffs per stratum. Create them with ``calibrate``."""

    steps: Steps
    """``(metric, cutoff)`` pairs. The first ``n`` steps make up the ``n``-th rule set."""
    certificates: DataFrame
    """Per ``stratum``: ``steps_in_force``, the number of good holdout documents and how many those
    steps reject (``n_good``, ``n_rejected``), and the test's ``p_value``."""
    stratum_col: str

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limit: RiskLimit = RiskLimit(),
        *,
        stratum_col: str = "lang",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityRules:
        """Propose and certify cutoffs from all labelled documents; label 1 means good.

        Null is a separate stratum. Null and conflicting labels are ignored. Duplicate texts count
        once per stratum and label and fall into the same split, as the test needs independent
        trials. A stratum with too few labels for any guarantee uses only the base rules.
        """
        texts = docs.select(
            id_column(id_col).alias("doc"),
            _stratum_key(stratum_col).alias("stratum"),
            text_column(text_col).alias("text"),
        )
        rows = look_up(
            texts, materialize_frame(known_labels(labels, label_col, id_col)), ["doc"]
        ).select(
            "stratum",
            "label",
            F.xxhash64("text").alias("text_hash"),
            text_statistics(F.col("text")).alias("counts"),
        )
        rows = materialize_frame(rows.distinct()).filter(
            ~_fails_base_rules(F.col("counts"))
        )
        in_design_split = uniform("text_hash", limit.seed) < limit.design_share
        steps = _propose_cutoffs(rows.filter(in_design_split), limit.false_rejection)
        holdout_df = rows.filter(~in_design_split & (F.col("label") == 1))
        return cls(steps, _certify_cutoffs(holdout_df, steps, limit), stratum_col)

    def apply(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``rejected_by`` columns to every row.

        Existing columns with these names are replaced. A text fails the base rules if it is null,
        empty or shorter than ``MIN_WORDS``, or if its repetition exceeds ``MAX_REPEAT_PERCENT``.
        ``rejected_by`` is ``base``, the first metric above its cutoff, or null if the text passes.
        """
        counts = text_statistics(text_column(text_col))
        rows = nest_row(docs, stratum=_stratum_key(self.stratum_col), counts=counts)
        certificates = self.certificates.withColumn("stratum", _stratum_key("stratum"))
        rows = look_up(rows, certificates, ["stratum"], "left")

        steps_passed = _count_steps_passed(self.steps)
        metric_names = F.array(*(F.lit(name) for name, _ in self.steps)).cast(
            "array<string>"
        )
        base_failed = _fails_base_rules(F.col("counts"))
        exceeds_cutoff = steps_passed < F.col("steps_in_force")
        reason = F.when(base_failed, "base").when(
            exceeds_cutoff, F.get(metric_names, steps_passed)
        )
        result_columns = {
            "base_failed": base_failed,
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
        return unnest_row(
            rows, {name: F.col("counts")[name] for name in BASE_COUNTS} | result_columns
        )


def binomial_tail(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial CDF, ``P(X <= successes)``."""
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1)) + math.log(
        probability / (1 - probability)
    )
    log_terms = trials * math.log1p(-probability) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(float(np.exp(np.logaddexp.reduce(log_terms))), 1.0)


def _stratum_key(stratum_col: str) -> Column:
    """Return a null-safe join key for the stratum."""
    return F.array(text_column(stratum_col))


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _count_steps_passed(steps: Steps) -> Column:
    """Count the steps a row passes before its first rejection."""
    metrics = shares(F.col("counts"))
    failures = (
        F.when(metrics[name] > cutoff, index)
        for index, (name, cutoff) in enumerate(steps)
    )
    return F.coalesce(*failures, F.lit(len(steps)))


def _propose_cutoffs(design_df: DataFrame, false_rejection: float) -> Steps:
    """Greedily add the cutoff that rejects the most bad documents, penalizing false rejections.

    Stops when no cutoff within the rejection budget gains more than both one document and
    ``_MIN_GAIN`` of the bad documents. Each step is one aggregation into a fixed-size histogram.
    """
    metrics = shares(F.col("counts"))
    bins = F.posexplode(
        F.array(*(F.ceil(value * _GRID_SIZE) for value in metrics.values()))
    )
    steps = ()
    while True:
        remaining_df = design_df.filter(_count_steps_passed(steps) == len(steps))
        counts = np.zeros((2, len(metrics), _GRID_SIZE + 1), np.int64)
        histogram = (
            remaining_df.select("label", bins).groupBy("label", "pos", "col").count()
        )
        for label, metric_index, bin_index, count in histogram.collect():
            counts[label, metric_index, bin_index] = count
        bad_rejected, good_rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(
            axis=2
        )
        if not steps:
            min_gain, rejection_budget = counts[:, 0].sum(axis=1) * [
                _MIN_GAIN,
                false_rejection,
            ]
        gains = np.where(
            good_rejected <= rejection_budget, bad_rejected - 2 * good_rejected, 0
        )
        if gains.max() <= max(min_gain, 1):
            return steps
        # Break ties with the middle cutoff of the widest range, to maximize the margin on both sides.
        is_best = gains == gains.max()
        metric_index = is_best.sum(axis=1).argmax()
        best_bins = np.flatnonzero(is_best[metric_index])
        bin_index = best_bins[len(best_bins) // 2]
        steps += ((list(metrics)[metric_index], float(bin_index / _GRID_SIZE)),)
        rejection_budget -= good_rejected[metric_index, bin_index]


def _certify_cutoffs(
    holdout_df: DataFrame, steps: Steps, limit: RiskLimit
) -> DataFrame:
    by_stratum = holdout_df.select(
        "stratum", _count_steps_passed(steps).alias("passed")
    ).groupBy("stratum")
    rejections = F.array(
        *(F.count_if(F.col("passed") < n) for n in range(len(steps) + 1))
    )
    counts_df = materialize_frame(
        by_stratum.agg(F.count("*").alias("n_good"), rejections.alias("rejections"))
    )
    alpha = (1 - limit.confidence) / max(counts_df.count(), 1)

    def certify_stratum(n_good: int, rejections: list[int]) -> dict:
        certificate = {"steps_in_force": 0, "n_rejected": 0, "p_value": 0.0}
        for n_steps, n_rejected in enumerate(rejections[1:], start=1):
            p_value = binomial_tail(n_rejected, n_good, limit.false_rejection)
            if p_value > alpha:
                break
            certificate = {
                "steps_in_force": n_steps,
                "n_rejected": n_rejected,
                "p_value": p_value,
            }
        return certificate

    @F.arrow_udf("steps_in_force long, n_rejected long, p_value double")
    def run_fixed_sequence_tests(n_good: pa.Array, rejections: pa.Array) -> pa.Array:
        return pa.array(
            list(map(certify_stratum, n_good.to_pylist(), rejections.to_pylist()))
        )

    results_df = counts_df.withColumn(
        "test", run_fixed_sequence_tests("n_good", "rejections")
    )
    return materialize_frame(
        results_df.select(F.col("stratum")[0].alias("stratum"), "n_good", "test.*")
    )
