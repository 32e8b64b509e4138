"""Jobs that run each corpus operator on a full table and return per-row results.

Each takes a SparkSession and a directory containing ``documents``, ``labels``, ``pages`` and
``embeddings`` as ``<name>.parquet``. Models are trained only on labels outside the held-out fold.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.labelled import is_held_out
from featureloom.llm.mixing import MixPlan, Source
from featureloom.llm.near_duplicates import JaccardJoin
from featureloom.llm.neighbours import nearest_neighbours
from featureloom.llm.packing import pack
from featureloom.llm.quality_ranking import (
    QualityRanker,
    Ranking,
    preference_pairs,
    text_features,
)
from featureloom.llm.quality_rules import BASE_COUNTS, QualityRules
from featureloom.llm.repeats import remove_duplicate_substrings
from featureloom.llm.toxicity import ToxicityModel
from featureloom.llm.words import normalize_whitespace
from featureloom.llm.wrappers import extract_main_text
from featureloom.sources.datasets import dataset_path, repartition_small_scan

QUALITY_THRESHOLD = 0.3
TOXICITY_CUTOFF = 0.5
QUERY_ID_STEP = 100
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(dataset_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign default mix weights by cycling ``SOURCE_WEIGHT_CYCLE`` over the sorted sources."""
    return dict(zip(sources, cycle(SOURCE_WEIGHT_CYCLE)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents by quality and pass those above the quantile that best fits the labels."""
    labels = training_labels(spark, data_dir)
    features = text_features(_read_documents(spark, data_dir))
    ranking = Ranking.of(
        QualityRanker.fit(features, preference_pairs(labels)).strengths(features)
    )
    quantile = ranking.best_quantile(labels, pass_mark=QUALITY_THRESHOLD)
    return _predict_labels(
        ranking.scores(quantile, QUALITY_THRESHOLD), QUALITY_THRESHOLD
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the source mix and return the manifest."""
    return piece_manifest(pack(_read_documents(spark, data_dir)))


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the origin, sequence position and token id checksum of each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    origin_cols = "doc_id", "start", "length", checksum, "doc_tokens"
    return pieces.select(*origin_cols, "sequence_id", "offset", "source", *extra_cols)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(embeddings, queries).withColumnRenamed(
        "distance", "score"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents against the base rules and calibrated per-language thresholds."""
    docs = _read_documents(spark, data_dir)
    evaluated = QualityRules.calibrate(docs, training_labels(spark, data_dir)).apply(
        docs
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document the least id of its group of near duplicates."""
    return JaccardJoin.of(_read_documents(spark, data_dir)).groups()


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the subword classifier and predict each document's toxicity probability."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir))
    return _predict_labels(
        docs.withColumn("score", model.score(F.col("text"))), TOXICITY_CUTOFF
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mix."""
    mix = MixPlan.plan(
        _read_documents(spark, data_dir).select("doc_id", "text", "source"),
        cycling_weights,
    )
    allocations = mix.allotments()
    quotas = mix.quotas().withColumnRenamed("source", "quota_of")
    # Safe to broadcast: there is one quota per source, and the plan bounds the source count.
    joined = allocations.join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("quota_of"))
    )
    return joined.select("doc_id", "size", "source_size", "target", "taken", "source")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _predict_labels(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted)
