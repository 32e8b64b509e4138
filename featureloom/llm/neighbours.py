"""Nearest-neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using rotations learned by iterative quantization (Gong and
Lazebnik, 2011). Each code is split into ``m`` separately indexed substrings. Two codes that differ
in fewer than ``m * (s + 1)`` bits differ in at most ``s`` bits of some substring, so probing every
index within ``s`` bits retrieves every code within that Hamming radius. The radius grows until it
contains enough codes. All retrieved candidates are then reranked by exact distance, because Hamming
distance is too coarse to order near-duplicates. Distance bounds derived from dot products prune the
candidates first, so exact distances are only computed for those that could be in the top k.

Rows are hash-partitioned by id into shards of bounded size, which also spreads duplicate vectors
across shards. Queries are sent to the shards in bounded blocks, so only the rotations are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.columns import quoted_col
from featureloom.functions.hashing import hash_bucket, seeded_hash
from featureloom.llm.arrays import from_lists, counts_to_offsets, ranges
from featureloom.llm.frames import id_column
from featureloom.llm.shipping import prepare_executors

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, distance double"

_QUANTIZATION_ROUNDS = 20
_QUERIES_PER_BATCH = 16


@dataclass(frozen=True)
class SearchSettings:
    """Code and shard sizes, and the minimum number of candidates a shard reranks per neighbour.

    ``sample_rows`` only limits the sample used to learn the rotations. Every row is indexed.
    """

    substrings: int = 20
    substring_bits: int = 12
    reranked_per_neighbour: int = 40
    shard_rows: int = 8_192
    block_queries: int = 4_096
    sample_rows: int = 10_000
    seed: int = 0


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as the sign bits of their centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> BinaryCoder:
        """Learn rotations of the principal axes that minimize quantization error on the sample.

        Multiple rotations are used when ``bits`` exceeds the vector dimension.
        """
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        centred = sample - centre
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
        reduced, num_axes = centred @ axes, axes.shape[1]
        projections = []
        for _ in range(math.ceil(bits / num_axes)):
            rotation = np.linalg.qr(rng.normal(size=(num_axes, num_axes)))[0]
            for _ in range(_QUANTIZATION_ROUNDS):
                u, _, vt = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vt
            projections.append(axes @ rotation)
        return cls(centre, np.hstack(projections)[:, :bits])

    def substrings(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Encode each vector as a row of integer substrings, each ``bits`` bits wide."""
        signs = (vectors - self.centre) @ self.projection > 0
        return (signs.reshape(len(vectors), -1, bits) @ (1 << np.arange(bits))).astype(
            np.uint32
        )


class MultiIndex:
    """One hash table per substring, mapping each substring value to the codes that contain it."""

    def __init__(self, codes: np.ndarray, bits: int):
        self._count, self._bits = len(codes), bits
        self._substrings = np.ascontiguousarray(
            codes.T, np.min_scalar_type((1 << bits) - 1)
        )
        self._tables = np.arange(codes.shape[1]) << bits
        buckets = (codes + self._tables).ravel()
        # Lookups are random access, so use the smallest dtypes to keep the tables in the CPU cache.
        dtype = np.min_scalar_type(len(codes))
        self._sizes = np.bincount(buckets, minlength=codes.shape[1] << bits).astype(
            dtype
        )
        self._starts = counts_to_offsets(self._sizes).astype(
            np.min_scalar_type(len(buckets))
        )
        self._entries = (np.argsort(buckets, kind="stable") // codes.shape[1]).astype(
            dtype
        )

    def nearest(self, code: np.ndarray, count: int) -> np.ndarray:
        """Return indices of all codes in the smallest Hamming radius containing ``count`` codes."""
        indices, distances = self.probe(code, count)
        return indices[distances <= np.sort(distances)[:count][-1]]

    def probe(self, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search radius until it is guaranteed to cover the ``count`` nearest codes.

        Return the indices and Hamming distances of all retrieved codes.
        """
        count = min(count, self._count)
        query = code.astype(self._substrings.dtype)[:, None]
        distances = np.full(self._count, np.inf)
        is_unseen = np.ones(self._count, bool)
        for flipped in range(self._bits + 1):
            candidates = self._candidates(code, flipped, is_unseen)
            bit_diffs = np.bitwise_count(
                self._substrings.take(candidates, axis=1) ^ query
            )
            in_radius = bit_diffs.min(axis=0) <= flipped
            candidates = candidates[in_radius]
            distances[candidates] = bit_diffs.sum(axis=0, dtype=np.int32)[in_radius]
            is_unseen[candidates] = False
            if np.count_nonzero(distances < len(code) * (flipped + 1)) >= count:
                break
        indices = np.flatnonzero(~is_unseen)
        return indices, distances[indices]

    def _candidates(
        self, code: np.ndarray, flipped: int, is_unseen: np.ndarray
    ) -> np.ndarray:
        """Return unseen candidates, including all that differ in ``flipped`` bits of a substring.

        A large radius probes many buckets that mostly contain codes already seen. Once the buckets
        outnumber the unseen codes, skip the lookup and return all unseen codes instead.
        """
        masks = _bit_masks(self._bits, flipped)
        if np.count_nonzero(is_unseen) < len(code) * len(masks):
            return np.flatnonzero(is_unseen)
        buckets = ((code + self._tables)[:, None] ^ masks).ravel()
        hits = self._entries.take(
            ranges(self._starts.take(buckets), self._sizes.take(buckets))
        )
        is_hit = np.zeros(self._count, bool)
        is_hit[hits.astype(np.intp)] = True
        return np.flatnonzero(is_hit & is_unseen)


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
    *,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours by Euclidean distance.

    The result follows ``NEIGHBOURS_SCHEMA``. Ties are broken by ascending id. Distances are exact,
    in double precision. Rows and queries are dropped if their id is null, or if their vector is
    null, all zeros, has a null or non-finite component, or does not have the most common dimension
    in ``df``. Repeated ids are deduplicated, keeping the smallest distance.
    """
    prepare_executors()
    df, queries = (
        _filter_valid_vectors(frame, id_col, vector_col) for frame in (df, queries)
    )
    dim_counts = df.groupBy(F.size("vector").alias("length")).count()
    modal_dim = dim_counts.orderBy(F.desc("count"), "length").first()
    if modal_dim is None:
        return df.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    df, queries = (
        frame.filter(F.size("vector") == modal_dim.length) for frame in (df, queries)
    )

    sample = (
        df.orderBy(seeded_hash("id", settings.seed))
        .limit(settings.sample_rows)
        .toArrow()
    )
    bits = settings.substring_bits
    coder = BinaryCoder.fit(
        _to_matrix(sample), settings.substrings * bits, settings.seed
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            ids = shard["id"].to_numpy()
            vectors = _to_matrix(shard)
            targets = _to_matrix(block)
            index = MultiIndex(coder.substrings(vectors, bits), bits)
            codes = coder.substrings(targets, bits)
            num_duplicates = len(ids) - len(np.unique(ids))
            query_ids = block["id"].to_numpy()
            bounds = _squared_distance_bounds(vectors, targets)
            for query_id, target, code, (lower, upper) in zip(
                query_ids, targets, codes, bounds
            ):
                hits, _ = index.probe(code, k * settings.reranked_per_neighbour + 1)
                hits = hits[ids[hits] != query_id] if exclude_own_id else hits
                hits = _prune_candidates(hits, lower, upper, k + num_duplicates)
                top_ids, distances = _rerank(
                    ids[hits], _distances(vectors, hits, target), k, num_duplicates
                )
                matches.append((np.full(len(top_ids), query_id), top_ids, distances))
        names = ["query_id", "vec_id", "distance"]
        pairs = pa.table(list(map(np.concatenate, zip(*matches))), names).group_by(
            names[:2], False
        )
        return pairs.aggregate([("distance", "min")]).rename_columns(names)

    num_shards = math.ceil(modal_dim["count"] / settings.shard_rows)
    num_blocks = math.ceil(max(queries.count(), 1) / settings.block_queries)
    df = df.withColumns(
        {"shard": hash_bucket("id", num_shards), "block": _explode_range(num_blocks)}
    )
    queries = queries.withColumns(
        {"shard": _explode_range(num_shards), "block": hash_bucket("id", num_blocks)}
    )
    cogrouped = df.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    matches_df = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, distance double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        id_column(id_col).alias("id"), quoted_col(vector_col).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        from_lists(table["vector"])[0]
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )


def _squared_distance_bounds(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lower and upper bounds on each target's squared distance to every vector.

    ``|v|^2 + |t|^2 - 2 * dot(v, t)`` is cheap but loses precision for near-duplicates. The margin
    covers rounding error both here and in ``_distances``, including underflow.
    """
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    float_info = np.finfo(float)
    rtol = 4 * (vectors.shape[1] + 4) * float_info.eps
    for start in range(0, len(targets), _QUERIES_PER_BATCH):
        batch = targets[start : start + _QUERIES_PER_BATCH]
        for target, dot_products in zip(batch, batch @ vectors.T):
            norm_sums = squared_norms + target @ target
            estimates = norm_sums - 2 * dot_products
            margins = rtol * norm_sums + float_info.tiny
            yield estimates - margins, estimates + margins


def _prune_candidates(
    indices: np.ndarray, lower: np.ndarray, upper: np.ndarray, count: int
) -> np.ndarray:
    """Drop candidates whose distance bounds rule them out of the nearest ``count``.

    A bound that has overflowed is NaN and never prunes a candidate.
    """
    if len(indices) <= count:
        return indices
    return indices[~(lower[indices] > np.partition(upper[indices], count)[count])]


def _distances(
    vectors: np.ndarray, indices: np.ndarray, target: np.ndarray
) -> np.ndarray:
    differences = vectors[indices]
    differences -= target
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _rerank(
    ids: np.ndarray, distances: np.ndarray, k: int, max_duplicates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and their distances.

    Assumes that at most ``max_duplicates`` rows repeat an id.
    """
    if len(ids) > k + max_duplicates:
        within_cutoff = (
            distances <= np.partition(distances, k + max_duplicates)[k + max_duplicates]
        )
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    order = np.lexsort([ids, distances])
    top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_k], distances[top_k]


@cache
def _bit_masks(bits: int, flipped: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``flipped`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == flipped)
