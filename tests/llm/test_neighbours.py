"""Tests for nearest neighbour search with multi-index hashing."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from featureloom.llm import neighbours
from featureloom.llm.neighbours import (
    BinaryCoder,
    MultiIndex,
    SearchSettings,
    nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("count", [1, 30, 5_000])
def test_probing_retrieves_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, 2**8, (2_000, 6), dtype=np.uint32)
    index = MultiIndex(codes, 8)
    for code in rng.integers(0, 2**8, (20, 6), dtype=np.uint32):
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        radius = np.sort(distances)[:count][-1]
        assert (
            index.nearest(code, count).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


@pytest.mark.parametrize("size", [1, 255, 256, 8_000])
def test_large_radius_probes_match_by_substring_without_scanning_all_buckets(size):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 2**12, (size, 20), dtype=np.uint32)
    index = MultiIndex(codes, 12)
    for code in rng.integers(0, 2**12, (5, 20), dtype=np.uint32):
        substring_distances = np.bitwise_count(codes ^ code)
        radius = np.sort(substring_distances.sum(axis=1))[:400][-1] // 20
        with patch.object(neighbours, "ranges", wraps=neighbours.ranges) as ranges_spy:
            candidates, distances = index.probe(code, 400)
        assert (
            candidates.tolist()
            == np.flatnonzero(substring_distances.min(axis=1) <= radius).tolist()
        )
        assert (
            distances.tolist() == substring_distances[candidates].sum(axis=1).tolist()
        )
        assert all(len(call.args[0]) <= size for call in ranges_spy.call_args_list)


@pytest.mark.parametrize(
    ("scale", "offset", "most"),
    [(1, 0, 12), (1e-3, 10, 12), (1e-6, 1e6, 600), (1e-165, 0, 600), (1e160, 0, 600)],
)
def test_pruning_limits_candidates_and_keeps_true_neighbours(scale, offset, most):
    vectors = (
        np.random.default_rng(3).normal(size=(300, 64)).repeat(2, axis=0) * scale
        + offset
    )
    rows = np.arange(len(vectors))
    queries = vectors[::15]
    with np.errstate(all="ignore"):
        for query, bounds in zip(
            queries, neighbours._squared_distance_bounds(vectors, queries)
        ):
            candidates = neighbours._prune_candidates(rows, *bounds, 10)
            distances = neighbours._distances(vectors, rows, query)
            assert set(rows[distances <= np.sort(distances)[9]]) <= set(candidates)
            assert len(candidates) <= most


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    vertices = rng.choice([-1.0, 1.0], (3_000, 8)) @ rotation
    coder = BinaryCoder.fit(vertices, 8, seed=1)
    assert np.abs(vertices @ coder.projection).mean() > np.abs(vertices).mean() + 0.03


def test_recall_against_brute_force_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(5).normal(size=(9_000, 64)).astype(np.float32)
    vectors[6_000:] = vectors[0] + vectors[6_000:] / 100
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(shard_rows=5_000, block_queries=40)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), 10, settings
    ).collect()
    hits = 0
    for query in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query], axis=1)
        query_results = sorted(row[1:] for row in actual if row.query_id == query)
        ranks, ids, scores = map(list, zip(*query_results))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / len(actual) >= 0.9


@pytest.mark.parametrize("noise", [0.25, 0.3])
def test_recall_in_large_near_duplicate_cluster_on_full_shards(spark, noise):
    size = 2 * SearchSettings().shard_rows
    vectors = np.random.default_rng(7).normal(size=(size, 64)).astype(np.float32)
    vectors[::3] = vectors[1] + noise * vectors[::3]
    df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    actual = nearest_neighbours(df, df.filter("vec_id % 150 = 0")).collect()
    expected = {
        (query, int(vec_id))
        for query in range(0, size, 150)
        for vec_id in np.linalg.norm(
            vectors.astype(float) - vectors[query], axis=1
        ).argsort()[1:11]
    }
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert recall >= 0.99


def test_handles_ties_duplicate_ids_and_invalid_vectors(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (7, [1, 0]), (3, [1, 0]), (3, [9, 9])]
    valid_rows += [(5, [1, 2]), (8, [1, -2])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
    ]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, start=10)],
    )
    df = with_conflicting_columns(df)
    actual = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert_same_rows(
        actual, [(0, 1, 3, 0.0), (0, 2, 7, 0.0), (0, 3, 5, 2.0), (0, 4, 8, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert nearest_neighbours(df, df).collect() == []
