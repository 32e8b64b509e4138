"""Skew-tolerant joins against lookup tables of any size with one row per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.hashing import hash_bucket, seeded_hash
from featureloom.operators.timeline import Timeline
from featureloom.sources.datasets import is_broadcastable

_BLOOM_FILTER_WORDS = 1 << 21


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a stored lookup ``table`` with an inner, left or left-semi equi-join.

    A table that is small on disk is broadcast. Otherwise both sides are shuffled and every hot key
    is salted: its rows are spread across several tasks, and its lookup row is replicated to each.
    Spark's built-in skew handling uses compressed sizes, so it misses skew from many similar rows.
    """
    keys = list(keys)
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)

    plan = Timeline.plan(rows, keys, order=[])
    if not plan.cuts:
        return rows.join(table, keys, how)
    # Salt by input partition id, which spreads out duplicate rows and is stable across task retries.
    num_salts = plan.segment_count()
    salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling them, allowing false positives.

    A key set too large to broadcast is sent as a fixed-size Bloom filter, in which each key sets
    three bits of one word. The false positive rate is about 1% at ten million keys.
    """
    keys_df = keys_df.select(key)
    if is_broadcastable(keys_df):
        return rows.join(F.broadcast(keys_df), key, "left_semi").select(*rows.columns)

    word_index = hash_bucket(key, _BLOOM_FILTER_WORDS).alias("_word")
    positions = (
        F.pmod(seeded_hash(key, seed), F.lit(64)).cast("int") for seed in range(3)
    )
    flags = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    bitmask = reduce(lambda acc, flag: acc.bitwiseOR(flag), flags)
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).select(
        *rows.columns
    )
