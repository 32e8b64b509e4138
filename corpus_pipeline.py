"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, so stages can be run, materialized and inspected independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm import jobs
from featureloom.llm.frames import materialize_frame
from featureloom.llm.mixing import MixPlan
from featureloom.llm.near_duplicates import drop_near_duplicates
from featureloom.llm.packing import pack
from featureloom.llm.repeats import remove_duplicate_substrings
from featureloom.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in ``sf_dir`` and drop toxic rows. No-op without labels."""
    labelled_df = jobs.read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(labelled_df, jobs.training_labels(spark, sf_dir))
    return model.drop_toxic(docs, jobs.TOXICITY_CUTOFF)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near duplicates, and all rows without words or id."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings and update ``n_chars``. Rows left empty are retained."""
    deduplicated_df = remove_duplicate_substrings(docs, with_counts=False)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.char_length("text").cast(deduplicated_df.schema["n_chars"].dataType),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping rows with no words."""
    return MixPlan.plan(docs, jobs.cycling_weights).documents()


def pack_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including upsampled copies, into sequences that preserve the source mix."""
    return jobs.piece_manifest(pack(docs), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_frame(stage(spark, docs, sf_dir))
    return docs
