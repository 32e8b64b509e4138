"""Seeded train and test splits of exact sizes.

Rows are put in a pseudo-random order by a hash of their key, and the first ones become the test
set. That order is never fully sorted. The hash also deals the rows into buckets, whose sizes show
which buckets are wholly test or train; only the one on the boundary has to be ranked.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import alias_by_position
from featureloom.functions.hashing import seeded_hash
from featureloom.functions.values import flag
from featureloom.operators.lookup import look_up
from featureloom.operators.timeline import (
    WindowFrame,
    Timeline,
    running_count,
    running_sum,
)
from featureloom.sources.workspace import materialize

SPLIT, TRAIN, TEST = "split", "train", "test"
TEST_FRACTION = 0.2
SEED = 42

_NUM_BUCKETS = 256


def train_test_split(
    rows: DataFrame,
    key: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify: str | None = None,
) -> DataFrame:
    """Add ``split``, which is ``test`` for exactly ``ceil(n * test_share)`` of the n rows.

    The choice depends only on the keys and the seed. With ``stratify``, every class of that column
    gets its share of the test rows. That is impossible if a class has a single row or a split is
    too small to hold all classes; the split is then a plain one.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    renamed, columns = alias_by_position(rows)
    helpers = {
        "_class": F.xxhash64(columns[stratify]) if stratify else F.lit(0),
        "_key": columns[key],
        "_draw": seeded_hash(columns[key], seed),
        "_bucket": F.pmod(seeded_hash(columns[key], seed), F.lit(_NUM_BUCKETS)),
    }
    drawn = renamed.withColumns(helpers)
    cells = drawn.groupBy("_class", "_bucket").count()
    buckets = F.array_sort(F.collect_list(F.struct("_bucket", "count"))).alias(
        "buckets"
    )
    classes = materialize(
        cells.groupBy("_class").agg(F.sum("count").alias("size"), buckets)
    )

    sizes = (
        F.zeroifnull(F.sum("size")),
        F.min("size"),
        F.sum(F.array_max("buckets.count")),
    )
    class_count, total, smallest, contestants = classes.agg(
        F.count("*"), *sizes
    ).first()
    if total < 2:
        raise ValueError(f"a split needs at least two rows, but there are {total}")
    test_size = math.ceil(total * Fraction(str(test_share)))
    if test_size == total:
        raise ValueError(
            f"a test share of {test_share} leaves none of {total} rows to train on"
        )
    if smallest < 2 or min(test_size, total - test_size) < class_count:
        return train_test_split(rows, key, test_share=test_share, seed=seed)

    quotas = allocate_quotas(classes, "_class", test_size, total, class_count)
    edges = quotas.select("_class", _boundary_bucket().alias("_edge"))
    if stratify:
        placed = look_up(drawn, edges, ["_class"])
    else:
        # A join on the one constant class would be planned as a nested loop.
        edge = edges.first()["_edge"].asDict()
        fields = (F.lit(value).alias(name) for name, value in edge.items())
        placed = drawn.withColumn("_edge", F.struct(*fields))
    bucket = F.col("_bucket")
    boundary = F.col("_edge.bucket")
    contested = placed.filter(bucket == boundary)
    timeline = Timeline.plan(
        contested, ["_class"], ["_draw", "_key"], row_count=contestants
    )
    ranked = timeline.number(contested, "_rank")
    return (
        placed.filter(bucket != boundary)
        .select(*renamed.columns, _split_label(bucket < boundary))
        .union(
            ranked.select(
                *renamed.columns, _split_label(F.col("_rank") <= F.col("_edge.places"))
            )
        )
        .toDF(*rows.columns, SPLIT)
    )


def split_by_time(time: Column, cutoff: Column) -> Column:
    """``train`` before the cutoff and ``test`` from then on, so that tests look forward."""
    return _split_label(time >= cutoff)


def allocate_quotas(
    classes: DataFrame, key: str, places: int, total: int, class_count: int
) -> DataFrame:
    """Add each class's ``quota`` of the places, by its ``size`` and the largest remainders."""
    claim = f"CAST(size AS DECIMAL(19)) * CAST({places} AS DECIMAL(18))"
    shares = {
        "whole": F.expr(f"{claim} div {total}"),
        "shortfall": F.expr(f"-({claim} % {total})"),
    }
    classes = classes.withColumns(shares)
    timeline = Timeline.plan(classes, [], ["shortfall", key], row_count=class_count)
    folds = {"rank": running_count(), "given": running_sum("whole", WindowFrame.ALL)}
    quota = F.col("whole") + flag(F.col("rank") <= places - F.col("given"))
    return (
        timeline.accumulate(classes, folds)
        .withColumn("quota", quota)
        .drop(*shares, *folds)
    )


def _boundary_bucket() -> Column:
    """The ``bucket`` in which a class's quota runs out, and the ``places`` left for it."""

    def state(bucket: Column, places: Column) -> Column:
        return F.struct(bucket.cast("long").alias("bucket"), places.alias("places"))

    def fill(so_far: Column, cell: Column) -> Column:
        places = so_far["places"]
        return (
            F.when(so_far["bucket"].isNotNull(), so_far)
            .when(places <= cell["count"], state(cell["_bucket"], places))
            .otherwise(state(F.lit(None), places - cell["count"]))
        )

    return F.aggregate("buckets", state(F.lit(None), F.col("quota")), fill)


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
