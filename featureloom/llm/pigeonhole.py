"""Partition filter for exact Jaccard similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most ``h`` tokens, where ``h`` depends on their sizes. The token universe
is hash-partitioned into segments, which splits each set into subsets. If two sets have different
subsets in a segment, that segment contains at least one differing token, and at least two unless
deleting one token makes the subsets equal. Probing a segment for equal subsets counts as one
*unit*, and probing for subsets one deletion away counts as a second. By the pigeonhole principle,
a probe budget of ``h + 1`` units finds every similar set.

The number of segments depends on the *size band*. Each pair is matched in the band of its smaller
set, so a set is assigned to its own band and to every lower band that could contain a similar set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from featureloom.llm.arrays import (
    counts_to_offsets,
    ranges,
    counts_to_row_indices,
    run_offsets,
    mix64,
)

# Segments per budget unit of a band's largest set. The surplus lets it choose cheaper segments.
_SEGMENTS_PER_UNIT = 1.4
_EXTRA_SEGMENTS = 4


@dataclass(frozen=True)
class Subsets:
    """Sets partitioned into segments. An *assignment* (or *visit*) is one (set, band) pair.

    ``rows`` and ``bands`` describe the assignments, and ``offsets`` delimits the subsets of each.
    ``keys`` hashes each subset with its band and segment, and ``sizes`` holds its token count.
    ``deletion_keys`` holds the key of the subset at ``deleted_from`` with one token removed.
    """

    rows: np.ndarray
    bands: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    deleted_from: np.ndarray
    deletion_keys: np.ndarray


@dataclass(frozen=True)
class PigeonholeScheme:
    """Bands, segments and probe budgets for a threshold. Band ``b`` has sizes below ``2**b``."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_similar(self, overlap, size, other_size):
        """Check if Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of segments the token universe is partitioned into for each band."""
        max_units = self.units(_max_band_size(bands), bands)
        return (max_units * _SEGMENTS_PER_UNIT).astype(np.int64) + _EXTRA_SEGMENTS

    def units(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return probe budgets: the maximum token difference from a match in the band, plus one."""
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        sizes = sizes.astype(np.int64)
        band_max = _max_band_size(bands)
        max_match_size = np.where(sizes > band_max, band_max, sizes * denom // numer)
        return (sizes + max_match_size) * (denom - numer) // (denom + numer) + 1

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band of every assignment. Empty sets are not assigned a band."""
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band = size_band(min_match_size)
        max_band = size_band(sizes)
        counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return counts_to_row_indices(counts), ranges(min_band, counts)

    def divide(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        assignments: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> Subsets:
        """Partition concatenated sets of 64-bit token hashes for ``assignments`` (default: all)."""
        rows, bands = assignments or self.visits(sizes)
        segment_counts = self.segments(bands)
        lengths = sizes[rows]
        offsets = counts_to_offsets(segment_counts)
        tokens = tokens[ranges(counts_to_offsets(sizes)[rows], lengths)]
        segment_ids = (tokens >> 33).astype(np.int64) * np.repeat(
            segment_counts, lengths
        ) >> 31
        subset_ids = np.repeat(offsets[:-1], lengths) + segment_ids

        # Keys are sums of hashes, so a token can be deleted by subtracting its hash.
        hashes = mix64(tokens)
        keys = mix64(ranges(bands << 32, segment_counts))
        np.add.at(keys, subset_ids, hashes)
        counts = np.bincount(subset_ids, minlength=len(keys))
        return Subsets(
            rows, bands, offsets, keys, counts, subset_ids, keys[subset_ids] - hashes
        )


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band for each set size."""
    return np.frexp(sizes)[1]


def allocate_probe_budget(
    assignment_ids: np.ndarray,
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Allocate 0 to 2 probe units to each segment, favouring short posting lists.

    Segments must be sorted by assignment. The costs are the number of index entries that a
    segment's first and second unit would retrieve. ``budgets`` holds the units that each assignment
    must allocate. The cheapest units are selected; if a second unit costs less than the first,
    both are priced at their mean.
    """
    mean_cost = (first_cost + second_cost) / 2
    costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    ).ravel()
    assignment_ids = np.repeat(assignment_ids, 2)
    order = np.lexsort([costs, assignment_ids])
    is_selected = (
        ranges(0, np.diff(run_offsets(assignment_ids))) < budgets[assignment_ids]
    )
    return np.bincount(order[is_selected] // 2, minlength=len(first_cost))


def _max_band_size(bands: np.ndarray) -> np.ndarray:
    return (1 << bands.astype(np.int64)) - 1
