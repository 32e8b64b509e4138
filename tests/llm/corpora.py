"""Small synthetic corpora for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc variant findings cut queue draw stretch middle bounds counts stratum label rank "
    "first host cohort vector id digest payload Tokens results"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\xa0b \u2003 c\x1fd",
    "Ünï 😀 \x00 x\x0by\x0cz",
    "\n\n",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as a reference tokenizer."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [spelled(int(vocabulary * rng.random() ** 2)) for _ in range(count)]


def spelled(number: int) -> str:
    """Encode a number as a pronounceable word, with one syllable per digit."""
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(number)
    )


def documents(spark, rows: Iterable[Sequence], partitions: int = 3) -> DataFrame:
    """Create a multi-partition DataFrame of documents, padding short rows with nulls."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' intermediate columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"])
    )
