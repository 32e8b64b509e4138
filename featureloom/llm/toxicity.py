"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word's subwords are the word itself and its character n-grams. Their embeddings are averaged over
a text and passed to a linear softmax layer; embeddings and softmax are trained jointly. A
misspelling unseen in training still shares most n-grams with the intended word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_lists,
    counts_to_offsets,
    ranges,
    row_sums,
    counts_to_row_indices,
    run_offsets,
    mix64,
    sigmoid,
    to_lists,
)
from featureloom.llm.frames import text_column
from featureloom.llm.labelled import Examples
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.words import SLICE_BYTES, Words, text_slices
from featureloom.sources.files import Location

NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 22

# Smoothing term added to each word count, so very short texts do not produce extreme averages.
_BLANK_WORDS = 100

# A text casts a full vote for a subword at or above this term frequency, and a fractional vote
# below it. A single occurrence in a long clean text is thus weak evidence that a word is clean.
_FULL_VOTE_FRACTION = 0.01

# Votes are accumulated as fixed-point integers so their sum is independent of row order.
_VOTE_SCALE = 256

# Minimum association with toxicity (G statistic, one-sided p < 0.05) for a subword to be embedded.
_MIN_EVIDENCE = 2.7

# Natural log of the toxic-to-clean ratio at which a subword trains at the full learning rate.
_DECISIVE_LOG_RATIO = 4

# Data augmentation scale factors for clean and toxic examples. A toxic text is still toxic when it
# is padded, or when some of its insults use spellings unseen in training.
_STRENGTHS = np.array([[1.0, 1.0], [1.0, 0.6]])


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    By default, every subword that passes the G-test gets an embedding, since the hash space bounds
    the vocabulary size. Set ``max_subwords`` for a smaller model that misses rarer insults.
    """

    examples_per_label: int = 5_000
    max_subwords: int | None = None
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.3
    weight_penalty: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer. Out-of-vocabulary subwords map to the zero vector."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        settings: TrainingSettings = TrainingSettings(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Train on a bounded sample of the labelled documents.

        Feature selection and bag-of-subwords extraction run in Spark; the model is then fitted in
        NumPy. Null and conflicting labels are ignored. If either class has no examples, the model
        always predicts the smoothed fraction of toxic examples, which is 1/3 if both are empty.
        """
        prepare_executors()
        examples = Examples.draw(
            docs,
            labels,
            label_col,
            per_label=settings.examples_per_label,
            seed=settings.seed,
            id_col=id_col,
            text_col=text_col,
        )
        sample_sizes = np.minimum(examples.available, settings.examples_per_label)
        log_prior = np.log(np.add(examples.available, [2, 1]))
        if not sample_sizes.all():
            return cls(
                np.empty(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2)), log_prior
            )

        subwords, log_ratios = _select_informative_subwords(
            examples.rows, sample_sizes, settings.max_subwords
        )
        bags = _to_subword_bags(examples.rows, subwords).toArrow().sort_by("doc")
        class_weights = np.divide(examples.available, sample_sizes) / sum(
            examples.available
        )
        return cls(
            subwords, *_train(bags, class_weights, log_ratios, log_prior, settings)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the toxicity probability of each full text. Null text is treated as empty."""
        # The model is linear before the softmax, so each embedding reduces to a scalar weight.
        bucket_weights = np.zeros(1 << _BUCKET_BITS, np.float32)
        bucket_weights[self.subwords] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        logits = np.full(len(texts), self.biases[1] - self.biases[0])
        for row_slice in text_slices(texts, 2 * SLICE_BYTES):
            features = _Subwords(texts[row_slice])
            word_scores = np.bincount(
                features.owners,
                bucket_weights[features.buckets],
                features.distinct_words,
            )
            score_sums = row_sums(
                word_scores[features.word_numbers], features.words.offsets
            )
            logits[row_slice] += score_sums / (features.words.counts + _BLANK_WORDS)
        return sigmoid(logits)

    def score(self, text: Column) -> Column:
        """Return a column of toxicity scores computed by ``probabilities``."""
        prepare_executors()

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return predict_toxicity(text)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Keep rows whose text scores below ``threshold``. Rows are scored independently."""
        return docs.filter(self.score(text_column(text_col)) < threshold)

    def save(self, folder: Location) -> None:
        """Save the model as a new version in ``folder``."""
        folder.publish_settings(
            {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Location) -> ToxicityModel:
        """Load the latest model version from ``folder``."""
        saved = {
            name: np.array(values) for name, values in folder.current_settings().items()
        }
        vectors = saved["vectors"].reshape(-1, len(saved["weights"]))
        return cls(
            saved["subwords"].astype(np.int64),
            vectors,
            saved["weights"],
            saved["biases"],
        )


class _Subwords:
    """Hashed subword features for the distinct lowercased words in a batch of texts.

    ``word_numbers`` maps each word to its distinct-word index; ``owners`` does so for ``buckets``.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(pc.utf8_lower(texts))
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.word_numbers = encoded.indices.to_numpy()
        self.distinct_words = len(encoded.dictionary)
        occurrence_indices = np.zeros(self.distinct_words, np.int64)
        occurrence_indices[self.word_numbers] = np.arange(len(words))

        # Pad each distinct word with a space on both sides to mark word boundaries in the n-grams.
        lengths = words.ends[occurrence_indices] - words.starts[occurrence_indices] + 2
        offsets = counts_to_offsets(lengths)
        padded = words.data.take(
            ranges(words.starts[occurrence_indices] - 1, lengths), mode="clip"
        )
        padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
        code_points = np.frombuffer(padded.tobytes().decode().encode("utf-32le"), "<u4")
        is_space = code_points == ord(" ")
        char_to_word = (np.cumsum(is_space, dtype=np.int32) - 1) >> 1

        hashes = [encoded.dictionary.to_numpy()]
        word_indices = [np.arange(self.distinct_words)]
        ngram_hashes = mix64(code_points)
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            ngram_hashes = (
                ngram_hashes[:-1] + code_points[length - 1 :]
            ) * GOLDEN_GAMMA
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    char_to_word[length - 1 :] == char_to_word[: len(ngram_hashes)]
                )
                hashes.append(ngram_hashes[valid_starts])
                word_indices.append(char_to_word[valid_starts])
        self.buckets = (np.concatenate(hashes) >> 64 - _BUCKET_BITS).view(np.int64)
        self.owners = np.concatenate(word_indices)

    def per_text(
        self, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row index, bucket and term frequency for selected ``buckets``, sorted by row."""
        word_indices = self.owners[selection]
        buckets = self.buckets[selection][np.argsort(word_indices, kind="stable")]
        sizes = np.bincount(word_indices, minlength=self.distinct_words)
        counts = sizes[self.word_numbers]
        exploded_buckets = buckets[
            ranges(counts_to_offsets(sizes)[self.word_numbers], counts)
        ]
        packed_keys = np.sort(
            np.repeat(self.words.rows, counts) << _BUCKET_BITS | exploded_buckets
        )
        key_offsets = run_offsets(packed_keys)
        rows, buckets = np.divmod(packed_keys[key_offsets[:-1]], 1 << _BUCKET_BITS)
        return (
            rows,
            buckets,
            np.diff(key_offsets) / (self.words.counts[rows] + _BLANK_WORDS),
        )


def _select_informative_subwords(
    examples: DataFrame, sample_sizes: np.ndarray, max_subwords: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets associated with toxicity and their toxic-to-clean log ratios."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                rows, buckets, term_freqs = _Subwords(
                    batch["text"][row_slice]
                ).per_text(slice(None))
                labels = batch["label"][row_slice].to_numpy()[rows]
                scaled_votes = np.rint(
                    np.minimum(term_freqs / _FULL_VOTE_FRACTION, 1) * _VOTE_SCALE
                )
                np.add.at(
                    totals.ravel(),
                    labels << _BUCKET_BITS | buckets,
                    scaled_votes.astype(np.int32),
                )
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}
        )

    votes = examples.mapInArrow(
        count_votes, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    votes = votes.agg(
        *((F.sum(name) / _VOTE_SCALE).alias(name) for name in ("clean", "toxic"))
    )
    clean, toxic, (n_clean, n_toxic) = (
        F.col("clean"),
        F.col("toxic"),
        sample_sizes.tolist(),
    )

    def log_likelihood(hits: Column, trials: int) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (hits, trials - hits)
        )
        return sum(terms, F.lit(0.0))

    alt_log_likelihood = log_likelihood(clean, n_clean) + log_likelihood(toxic, n_toxic)
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(clean + toxic, n_clean + n_toxic)
    )
    smoothing = 1 / (n_clean + n_toxic)
    log_ratio = F.log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    significant = votes.filter((log_ratio > 0) & (g_statistic >= _MIN_EVIDENCE))
    if max_subwords is not None:
        significant = significant.orderBy(g_statistic.desc(), "bucket").limit(
            max_subwords
        )
    selected = (
        significant.select("bucket", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _to_subword_bags(examples: DataFrame, subwords: np.ndarray) -> DataFrame:
    """Convert each example to a sparse vector of ``subwords`` indices and term frequencies."""

    def to_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                features = _Subwords(batch["text"][row_slice])
                rows, buckets, term_freqs = features.per_text(
                    np.isin(features.buckets, subwords)
                )
                sizes = np.bincount(rows, minlength=len(features.words.counts))
                indices = to_lists(
                    np.searchsorted(subwords, buckets).astype(np.int32), sizes
                )
                bags = (
                    batch[row_slice]
                    .select(["doc", "label"])
                    .append_column("slots", indices)
                )
                yield bags.append_column(
                    "shares", to_lists(term_freqs.astype(np.float32), sizes)
                )

    schema = "doc long, label int, slots array<int>, shares array<float>"
    return examples.mapInArrow(to_bags, schema)


def _train(
    bags: pa.Table,
    loss_weights: np.ndarray,
    log_ratios: np.ndarray,
    log_prior: np.ndarray,
    settings: TrainingSettings,
) -> list[np.ndarray]:
    """Jointly fit embeddings, softmax weights and biases by minimizing cross-entropy with Adam.

    ``loss_weights`` reweights the two classes to correct for sampling. Each embedding's learning
    rate grows with its ``log_ratios`` entry, which keeps n-grams shared with clean words near zero.
    """
    indices, sizes = from_lists(bags["slots"])
    indices = indices.to_numpy().astype(np.intp)
    rows = counts_to_row_indices(sizes)
    term_freqs = from_lists(bags["shares"])[0].to_numpy()
    labels = bags["label"].to_numpy()
    offsets = counts_to_offsets(sizes)
    rng = np.random.default_rng(settings.seed)
    input_scales = _STRENGTHS[labels]
    loss_weights = loss_weights[labels, None] / _STRENGTHS.shape[1]

    vectors = np.zeros((len(log_ratios), settings.dimensions))
    weights = rng.normal(size=(settings.dimensions, 2))
    biases = log_prior.copy()
    parameters = [vectors, weights, biases]
    lr_scales = [
        np.minimum(log_ratios[:, None] / _DECISIVE_LOG_RATIO, 1) ** 4,
        1.0,
        0.1,
    ]
    weight_decay = settings.weight_penalty / len(labels)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    for step in range(1, settings.steps + 1):
        # A two-class softmax depends only on the logit difference, so the gradients are opposite.
        weight_diff = weights[:, 1] - weights[:, 0]
        scores = row_sums((vectors @ weight_diff)[indices] * term_freqs, offsets)
        logits = scores[:, None] * input_scales + biases[1] - biases[0]
        errors = (sigmoid(logits) - labels[:, None]) * loss_weights
        score_grads = (errors * input_scales).sum(axis=1)
        subword_grads = np.bincount(
            indices, score_grads[rows] * term_freqs, len(vectors)
        )
        gradients = [
            np.outer(subword_grads, weight_diff) + weight_decay * vectors,
            np.outer(subword_grads @ vectors, [-1, 1]) + weight_decay * weights,
            errors.sum() * np.array([-1, 1]),
        ]
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for parameter, gradient, lr_scale, (mean, mean_sq) in zip(
            parameters, gradients, lr_scales, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            rms = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-12
            parameter -= lr * lr_scale * mean / (1 - 0.9**step) / rms
    return parameters
