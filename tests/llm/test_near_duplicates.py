"""Tests for the Jaccard similarity join, its partition filter, and connected components."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest

from featureloom.llm.components import connected_components
from featureloom.llm.near_duplicates import JaccardJoin, drop_near_duplicates
from featureloom.llm.pigeonhole import PigeonholeScheme, allocate_probe_budget
from featureloom.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, physical_plan


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicate_texts(rng) -> list[str | None]:
    """Generate clusters of edited, truncated and chained copies above and below the threshold."""
    texts = []
    for length, num_variants in [
        (3, 4),
        (7, 8),
        (12, 10),
        (36, 12),
        (68, 90),
        (135, 25),
        (600, 8),
    ]:
        cluster = [generate_words(rng, length)]
        for _ in range(num_variants):
            words = list(rng.choice([cluster[0], cluster[0], rng.choice(cluster)]))
            for _ in range(rng.randrange(2 + length // 40)):
                words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
            truncated = words[: len(words) * 4 // 5 + 1]
            cluster.append(rng.choice([words, words, truncated, words + ["x"]]))
        texts += [rng.choice([str, str.upper])(" ".join(words)) for words in cluster]
    texts += [
        " ".join(generate_words(rng, rng.randrange(40), vocabulary=3))
        for _ in range(40)
    ]
    texts += [
        " ".join(generate_words(rng, 200)) for _ in range(20)
    ] + 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def assert_join_is_exact(spark, texts, threshold: float, width: int) -> None:
    sets = [shingles(text, width) for text in texts]
    canonical_ids = [
        sets.index(tokens) if tokens else doc for doc, tokens in enumerate(sets)
    ]
    similarity = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and sets[b]
    }
    links = [
        pair for pair, value in similarity.items() if value >= Fraction(str(threshold))
    ]
    component_ids = find_connected_components(range(len(sets)), links)

    join = JaccardJoin.of(
        documents(spark, enumerate(texts)), threshold, width, block_weight=3_000
    )
    groups = [
        (doc, len(sets[doc]), component_ids[doc], canonical_ids[doc])
        for doc in component_ids
    ]
    assert_same_rows(join.groups(), groups)
    canonical_links = [
        pair for pair in links if all(canonical_ids[node] == node for node in pair)
    ]
    assert_same_rows(
        join.links(), [(*pair, float(similarity[pair])) for pair in canonical_links]
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 3), (0.9, 1)])
def test_groups_and_links_match_brute_force(spark, rng, threshold, width):
    assert_join_is_exact(spark, generate_near_duplicate_texts(rng), threshold, width)


def test_link_counts_match_brute_force(spark, rng):
    texts = generate_near_duplicate_texts(rng)
    sets = [shingles(text, 5) for text in texts]
    counts = Counter()
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b):
            counts.update((a, b))
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    actual = JaccardJoin.of(
        with_conflicting_columns(docs), block_weight=3_000
    ).link_counts()
    canonical_ids = [
        sets.index(tokens) if tokens else doc for doc, tokens in enumerate(sets)
    ]
    assert_same_rows(
        actual,
        [
            (doc, canonical_id, counts[doc])
            for doc, canonical_id in enumerate(canonical_ids)
        ],
    )


def test_join_is_exact_without_broadcasts(spark, rng, as_if_large):
    assert_join_is_exact(
        spark,
        generate_near_duplicate_texts(rng) + generate_near_duplicate_texts(rng),
        0.75,
        5,
    )


def test_index_probes_find_all_similar_pairs_in_dense_cluster(spark, rng):
    common_words = [f"w{i}" for i in range(45)]
    sets = [
        {*rng.sample(common_words, rng.randrange(38, 46)), f"own{doc}"}
        for doc in range(400)
    ]
    docs = documents(spark, enumerate(map(" ".join, sets)), partitions=1)
    probes = defaultdict(set)
    entries = defaultdict(set)
    for plan in JaccardJoin.of(docs, 0.85, 1).plans.collect():
        probes[plan.doc].update(plan.probes)
        entries[plan.doc].update(plan.entries)
    for a, b in permutations(range(len(sets)), 2):
        assert probes[a] & entries[b] or 100 * len(sets[a] & sets[b]) < 85 * len(
            sets[a] | sets[b]
        )


def test_near_duplicate_clusters_use_their_centre_as_hub(spark, rng):
    centres = [generate_words(rng, 150) for _ in range(3)]
    texts = [" ".join(centre) for centre in centres]
    for doc in range(len(centres), 900):
        words = list(centres[doc % 3])
        for position in rng.sample(range(150), 3):
            words[position] = f"own{doc}"
        texts.append(" ".join(words))
    hubs = (
        JaccardJoin.of(documents(spark, enumerate(texts)))._visits_with_hubs().collect()
    )
    assert len({row.doc for row in hubs if row.hub == row.doc % 3}) > 0.98 * len(texts)


@pytest.mark.parametrize("partitions", [1, 4])
def test_sets_are_indexed_only_in_bands_with_candidate_matches(spark, rng, partitions):
    copied = generate_words(rng, 80)
    edited = generate_words(rng, 80)
    truncated = generate_words(rng, 72)
    texts = [*[copied] * 6, edited, edited, [*edited, "x"], truncated, truncated[:64]]
    join = JaccardJoin.of(documents(spark, enumerate(map(" ".join, texts)), partitions))
    assert_same_rows(join.sets.select("doc"), [(6,), (8,), (9,), (10,)])
    assert_same_rows(
        join.plans.select("doc", "band"), [(6, 7), (8, 7), (9, 6), (10, 6)]
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_finds_near_duplicate_regardless_of_exact_duplicate_count(
    spark, rng, partitions
):
    texts, expected = [], []
    for num_copies in (2, 253, 254, 255, 256, 1_100):
        words, first_id = generate_words(rng, 66), len(texts)
        texts += [
            *[words] * num_copies,
            words + generate_words(rng, 1 + 4 * (num_copies % 2)),
        ]
        expected += [(doc, first_id) for doc in range(first_id, len(texts))]
    groups = JaccardJoin.of(
        documents(spark, enumerate(map(" ".join, texts)), partitions)
    ).groups()
    assert_same_rows(groups.select("doc_id", "component_id"), expected)


def test_groups_handle_duplicate_ids_and_nulls(spark, rng):
    long = " ".join(generate_words(rng, 54))
    short = " ".join(generate_words(rng, 24))
    rows = [
        (1, long),
        (1, long),
        (1, long.upper()),
        (1, short),
        (1, None),
        (2, f"{long} x"),
    ]
    rows += [(3, short), (4, f"{short} x"), (5, None), (5, ""), (6, ""), (None, long)]
    expected = [(1, 50, 1, 1), (2, 51, 1, 2), (3, 20, 3, 3), (4, 21, 3, 4)]
    groups = JaccardJoin.of(documents(spark, rows)).groups()
    assert_same_rows(groups, [*expected, (5, 0, 5, 5), (6, 0, 6, 6)])


def test_verification_shuffles_probe_plans_once(spark, rng):
    words = generate_words(rng, 40)
    join = JaccardJoin.of(
        documents(spark, enumerate(map(" ".join, [words, words[1:]])))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput .*", physical_plan(join.links()), re.M
        )
    assert sum("probes" in exchange for exchange in exchanges) == 1


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200_004)]
    texts = [" ".join(words[:length]) for length in (200_004, 150_004, 112_503)]
    groups = JaccardJoin.of(documents(spark, enumerate(texts))).groups()
    assert_same_rows(
        groups, [(0, 200_000, 0, 0), (1, 150_000, 0, 1), (2, 112_499, 2, 2)]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
def test_compatible_set_sizes_share_band_with_sufficient_probe_budget(threshold):
    scheme = PigeonholeScheme(threshold)
    sizes = np.arange(1, 140)
    rows, bands = scheme.visits(sizes)
    budgets = dict(zip(zip(sizes[rows], bands), scheme.units(sizes[rows], bands)))
    assert (scheme.units(sizes[rows], bands) <= scheme.segments(bands)).all()
    for small in range(1, 140):
        for large in range(small, min(int(small / threshold) + 1, 140)):
            min_overlap = next(
                n for n in range(small + 1) if scheme.is_similar(n, small, large)
            )
            band = small.bit_length()
            assert small + large - 2 * min_overlap < min(
                budgets[small, band], budgets[large, band]
            )


def test_probe_budget_is_allocated_to_shortest_posting_lists():
    group_ids = np.array([0, 0, 0, 1, 1, 2])
    budgets = np.array([3, 2, -4])
    first_costs = np.array([50, 0, 2, 9, 5, 1])
    second_costs = np.array([0, 1, 90, 0, 30, 1])
    assert allocate_probe_budget(
        group_ids, first_costs, second_costs, budgets
    ).tolist() == [0, 2, 1, 2, 0, 0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = "one two three four five six"
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "a b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text), (None, text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual, [(2, text), (7, None), (8, ""), (9, "a b"), (None, text), (None, text)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [15, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, rng, links_per_task
):
    edges = [(n, n + 1) for n in range(100)] + [(n, 399) for n in range(200, 399)]
    edges += [tuple(rng.sample(range(-300, 0), 2)) for _ in range(150)]
    actual = connected_components(
        make_df(spark, "a long, b long", edges), links_per_task
    )
    assert_same_rows(
        actual,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
