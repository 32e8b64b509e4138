"""Recompression (Jeż, 2015): parse word sequences so that equal passages get equal symbols.

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into
left and right symbols and replaces every adjacent left-right pair with a new symbol. A new symbol's
fingerprint is a 128-bit hash of what it replaces, and its side is a hash of its fingerprint and the
round number. Fingerprints are therefore consistent across tasks without a shared dictionary.

A symbol's *context* is the span of words that determined its creation. Wherever that span recurs,
the same symbol is created at the same offset within it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from featureloom.llm.arrays import GOLDEN_GAMMA, mix64
from featureloom.llm.words import Words

_RUN_SEED, _PAIR_SEED = 101, 102


@dataclass(frozen=True)
class Level:
    """The symbols of a batch of texts after one step, in text order. Positions are word offsets.

    Symbol ``i`` covers words ``bounds[i]`` to ``bounds[i + 1]``, and ``names[i]`` and ``checks[i]``
    are the 64-bit halves of its fingerprint. ``made`` holds the indices of the symbols the step
    created. A context that extends outside its text means the symbol depends on the text boundary.
    """

    names: np.ndarray
    checks: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray
    made: np.ndarray


def recompression_rounds(
    words: Words, hashes: np.ndarray
) -> Iterator[tuple[Level, Level]]:
    """Yield the levels after each round's run compression and pair compression, indefinitely.

    ``hashes`` must be ``words.hashes()``. A round shortens a text by a quarter on average, until it
    is a single symbol.
    """
    is_text_boundary = np.zeros(len(words) + 1, bool)
    is_text_boundary[words.offsets] = True
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    level = Level(
        hashes, words.hashes(seed=1), bounds, bounds[:-1], bounds[1:], bounds[:0]
    )
    for round_number in count():
        after_runs = _compress_runs(level, is_text_boundary)
        level = _compress_pairs(after_runs, is_text_boundary, round_number)
        yield after_runs, level


def _compress_runs(level: Level, is_text_boundary: np.ndarray) -> Level:
    is_boundary = is_text_boundary[level.bounds]
    is_boundary[1:-1] |= level.names[1:] != level.names[:-1]
    boundaries = np.flatnonzero(is_boundary)
    first = boundaries[:-1]
    lengths = np.diff(boundaries)
    created = np.flatnonzero(lengths > 1)

    hash_halves = [level.names[first], level.checks[first]]
    for half in hash_halves:
        half[created] = mix64(half[created] ^ mix64(lengths[created]), _RUN_SEED)
    # The context includes both neighbours, as they determine where a run ends, even at length one.
    starts, ends = _padded_contexts(level)
    return Level(
        *hash_halves,
        level.bounds[boundaries],
        starts[first],
        ends[boundaries[1:]],
        created
    )


def _compress_pairs(
    level: Level, is_text_boundary: np.ndarray, round_number: int
) -> Level:
    is_left = mix64(level.names, round_number).view(np.int64) < 0
    is_boundary = is_text_boundary[level.bounds]
    is_boundary[1:-1] |= ~is_left[:-1] | is_left[1:]
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    created = np.flatnonzero(last > first)

    hash_halves, right = [], last[created]
    for half in (level.names, level.checks):
        new_half = half[first]
        new_half[created] = mix64(
            new_half[created] * GOLDEN_GAMMA + half[right], _PAIR_SEED
        )
        hash_halves.append(new_half)
    # An unpaired left symbol depends on its right neighbour, and an unpaired right one on its left.
    starts, ends = _padded_contexts(level)
    contexts = starts[first + is_left[first]], ends[last + is_left[last]]
    return Level(*hash_halves, level.bounds[boundaries], *contexts, created)


def _padded_contexts(level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Return context starts with a leading sentinel and context ends with a trailing sentinel."""
    return (
        np.concatenate([level.bounds[:1] - 1, level.context_starts]),
        np.concatenate([level.context_ends, level.bounds[-1:] + 1]),
    )
