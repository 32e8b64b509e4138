"""Holdout split and bounded training samples for labelled documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import quoted_col
from featureloom.functions.hashing import seeded_hash
from featureloom.llm.frames import id_column, materialize_frame, text_column
from featureloom.sources.datasets import repartition_small_scan, union_all

NUM_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% held-out fold, based on a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS == 0


def known_labels(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Return one (``doc``, ``label``) row per id whose 0/1 labels agree, ignoring other values."""
    rows = labels.select(id_column(id_col), quoted_col(label_col).cast("int")).toDF(
        "doc", "label"
    )
    labels_by_doc = rows.filter(
        F.col("doc").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc")
    labels_by_doc = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return labels_by_doc.filter("label = highest").drop("highest")


@dataclass(frozen=True)
class Examples:
    """Labelled texts sampled by a hash of the id. Create an instance with ``draw``."""

    rows: DataFrame
    """Sampled rows with columns ``doc``, ``label`` and ``text``."""
    available: tuple[int, int]
    """Document counts for labels 0 and 1 before sampling."""

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        *,
        per_label: int,
        seed: int,
        id_col: str,
        text_col: str,
    ) -> "Examples":
        """Sample up to ``per_label`` whole documents for each label, deduplicated by id."""
        texts = docs.select(
            id_column(id_col).alias("doc"), text_column(text_col).alias("text")
        )
        valid_labels = materialize_frame(
            known_labels(labels, label_col, id_col).join(texts, "doc", "left_semi")
        )
        label_counts = valid_labels.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        sampled_labels = union_all(
            valid_labels.filter(F.col("label") == label)
            .orderBy(seeded_hash("doc", seed))
            .limit(per_label)
            for label in (0, 1)
        )
        grouped = texts.join(F.broadcast(sampled_labels), "doc").groupBy("doc", "label")
        return cls(
            repartition_small_scan(
                materialize_frame(grouped.agg(F.max("text").alias("text")))
            ),
            tuple(label_counts),
        )
