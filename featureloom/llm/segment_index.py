"""Distributed inverted index of segment subsets for the Jaccard similarity join.

Most documents have no near duplicate, and a first pass over the subsets alone prunes them: they
have enough segments whose subset no potential match shares. Exact duplicates of a set do not count
as matches, nor do two sets in a size band below both of their own. Only the remaining candidate
sets are stored, indexed with their one-deletion neighbourhoods in the unpruned bands, and assigned
the cheapest probes that are guaranteed to find all their matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm import buckets
from featureloom.llm.arrays import (
    duplicate_positions,
    from_lists,
    counts_to_offsets,
    ranges,
    duplicate_mask,
    row_sums,
    counts_to_row_indices,
    run_offsets,
    mix64,
    sequence_hashes,
    batch_slices,
    to_lists,
)
from featureloom.llm.frames import materialize_compacted, materialize_frame, total
from featureloom.llm.pigeonhole import (
    PigeonholeScheme,
    allocate_probe_budget,
    size_band,
)
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.words import Words, text_slices

# A 32-bit subset key is enough within a bucket: a collision only retains an extra candidate.
# `holders` counts the rows with a subset, and `depth` is the number of bands below the set's own.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u4"), ("doc", "i8"), ("holders", "u1"), ("depth", "u1")]
)
_SET_BAND_DTYPE = np.dtype([("doc", "i8"), ("holders", "u1"), ("depth", "u1")])

# Sentinel for `holders`: the rows may include a match, however many exact duplicates the set has.
_UNCOUNTED = 255

# An index entry, with the number of subsets and of deletions that share its key.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc", "i8"),
        ("size", "i4"),
        ("band", "u1"),
        ("is_deletion", "?"),
        ("is_estimate", "?"),
        ("subsets", "f4"),
        ("deletions", "f4"),
        ("tokens", "u1"),
        ("segment", "i4"),
    ]
)

# A key with at least this many entries in one task is a hot key, and is counted map-side.
_HOT_KEY_THRESHOLD = 16

# Posting list lengths within this ratio are comparable; a subset's weight is capped at this many tokens.
_LENGTH_RATIO = 3
_INFORMATIVE_TOKENS = 3

_TOKENS_PER_BATCH = 100_000
_TEXT_BYTES_PER_SUBSET = 8
_ENTRIES_PER_TOKEN = 2.5


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as one flat array, and the count per text.

    ASCII letters are lowercased. A text of fewer than ``width`` words is one shingle, or none if empty.
    """
    words = Words(texts, lower=True)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = ranges(words.offsets[:-1], counts)
    rows = counts_to_row_indices(counts)
    ends = np.minimum(starts + width, words.offsets[rows + 1])
    tokens = sequence_hashes(words.hashes(), starts, ends)
    for text_tokens in np.split(tokens, np.cumsum(counts)):
        text_tokens.sort()
    distinct = run_offsets(rows, tokens)[:-1]
    return tokens[distinct], np.bincount(rows[distinct], minlength=len(texts))


def fingerprint_sets(
    texts: DataFrame, holes: PigeonholeScheme, width: int
) -> DataFrame:
    """Compute the shingle set's ``size`` and 128-bit fingerprint for each (``doc``, ``text``) row.

    ``name`` and ``check`` hold the fingerprint. ``variant`` distinguishes texts with the same id,
    and ``bytes`` is the text length. ``spare`` lists, from the set's own band downwards, how many
    subsets it can share and still be pruned from each band.
    """
    prepare_executors()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _fingerprint_batch(batch[rows], holes, width)

    schema = "doc long, variant long, size long, name long, check long, bytes int, spare array<long>"
    return materialize_frame(
        _with_variants(texts).mapInArrow(fingerprint_batches, schema)
    )


def filter_candidate_sets(
    texts: DataFrame,
    representatives: DataFrame,
    text_bytes: int,
    holes: PigeonholeScheme,
    width: int,
) -> DataFrame:
    """Return ``doc``, ``size``, ``tokens`` and candidate ``bands`` for sets that may have a match.

    ``representatives`` describes the first document of each set, with its number of ``copies``,
    itself included. ``text_bytes`` is the total length of all texts.
    """
    n_buckets = buckets.bucket_count(
        texts.sparkSession, text_bytes / _TEXT_BYTES_PER_SUBSET
    )

    def emit(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _populated_subsets(batch[rows], holes, width)
            for rows in text_slices(batch["text"])
        )

    def combine(subsets: np.ndarray) -> pa.RecordBatch:
        occurrences = buckets.make_records(
            _OCCURRENCE_DTYPE,
            len(subsets),
            doc=subsets["doc"],
            holders=1,
            depth=subsets["depth"],
        )
        occurrences["key"], shuffle_keys = subsets["key"] >> 32, subsets["key"] >> 1
        group_keys = 2 * shuffle_keys + (subsets["depth"] > 0)
        shared_indices = np.flatnonzero(duplicate_mask(group_keys))
        occurrences["holders"][shared_indices] = _holders(
            group_keys[shared_indices], occurrences["holders"][shared_indices]
        )
        duplicates = duplicate_positions(shared_indices, group_keys)
        # Other tasks need only one own-band and one lower-band occurrence of each subset.
        # The rest are salted across buckets, so they never get a global count for their subset.
        occurrences["key"][duplicates], occurrences["holders"][duplicates] = (
            0,
            _UNCOUNTED,
        )
        shuffle_keys[duplicates] += mix64(duplicates)
        return buckets.pack(occurrences, shuffle_keys, n_buckets)

    def emit_shared(sightings: np.ndarray) -> pa.RecordBatch:
        set_bands = _shared_occurrences(sightings)
        return buckets.pack(set_bands, mix64(set_bands["doc"]), n_buckets)

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _sets_with_bands(batch[rows], width)

    by_key = buckets.map_and_combine(texts, ["doc", "text"], emit, combine)
    by_doc = buckets.apply_per_bucket(
        by_key, n_buckets, _OCCURRENCE_DTYPE, emit_shared, buckets.PACKED_SCHEMA
    )
    counts_schema = "doc long, depth int, holders int, shared long"
    shared_counts = buckets.apply_per_bucket(
        by_doc, n_buckets, _SET_BAND_DTYPE, _count_shared_subsets, counts_schema
    )
    candidates = materialize_compacted(
        _filter_candidate_bands(representatives, shared_counts)
    ).hint("shuffle_hash")
    # Group by the join key to merge bands and duplicate rows without another shuffle.
    rows = (
        _with_variants(texts)
        .join(candidates, ["doc", "variant"])
        .groupBy("doc", "variant")
    )
    depths = F.sequence(F.min("depth"), F.max("depth"))
    rows = rows.agg(F.first("text").alias("text"), depths.alias("depths"))
    return rows.mapInArrow(
        build_sets, "doc long, size long, tokens array<long>, bands array<long>"
    )


def build_probe_plans(sets: DataFrame, holes: PigeonholeScheme) -> DataFrame:
    """Build a probe plan for each (``doc``, ``band``) pair whose cheapest probes hit another set.

    ``entries`` are the keys the set is indexed under, and ``probes`` are the keys it looks up.
    Similar pairs are found in both directions. ``landmark`` is the entry most likely to list all of
    the set's near duplicates, and ``typicality`` measures how widely its subsets are shared.
    """
    expected_entries = _ENTRIES_PER_TOKEN * total(sets, F.col("size"))
    n_buckets = buckets.bucket_count(sets.sparkSession, expected_entries)

    def emit(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        offsets = counts_to_offsets(batch["size"].to_numpy())
        return (
            _entries(batch[rows], holes)
            for rows in batch_slices(offsets, _TOKENS_PER_BATCH)
        )

    def combine(entries: np.ndarray) -> pa.RecordBatch:
        _collapse_hot_keys(entries, scale=max(expected_entries / len(entries), 1))
        salts = mix64(np.arange(len(entries))) * entries["is_estimate"]
        return buckets.pack(entries, entries["key"] + salts, n_buckets)

    def count_postings(entries: np.ndarray) -> pa.RecordBatch:
        is_exact = ~entries["is_estimate"]
        _, key_indices = np.unique(entries["key"][is_exact], return_inverse=True)
        subset_counts = entries["subsets"]
        deletion_counts = entries["deletions"]
        for lengths in (subset_counts, deletion_counts):
            lengths[is_exact] = np.bincount(key_indices, lengths[is_exact])[key_indices]
        has_match = np.where(
            entries["is_deletion"],
            subset_counts > 0,
            subset_counts + deletion_counts > 1,
        )
        return buckets.pack(
            entries[has_match], mix64(entries["doc"][has_match]), n_buckets
        )

    by_key = buckets.map_and_combine(sets, ["doc"], emit, combine)
    by_doc = buckets.apply_per_bucket(
        by_key, n_buckets, _ENTRY_DTYPE, count_postings, buckets.PACKED_SCHEMA
    )
    schema = (
        "doc long, band long, size long, probes array<long>, entries array<long>, "
        "landmark long, typicality double"
    )
    return materialize_frame(
        buckets.apply_per_bucket(
            by_doc, n_buckets, _ENTRY_DTYPE, partial(_plan_probes, holes=holes), schema
        )
    )


def _with_variants(texts: DataFrame) -> DataFrame:
    return texts.withColumn("variant", F.xxhash64("text"))


def _fingerprint_batch(
    batch: pa.RecordBatch, holes: PigeonholeScheme, width: int
) -> pa.RecordBatch:
    tokens, sizes = shingle_sets(batch["text"], width)
    subsets = holes.divide(tokens, sizes)
    n_nonempty = row_sums(subsets.sizes > 0, subsets.offsets)
    max_shared = n_nonempty - holes.units(sizes[subsets.rows], subsets.bands)
    descending_band_order = np.lexsort([-subsets.bands, subsets.rows])
    band_counts = np.bincount(subsets.rows, minlength=len(sizes))
    offsets = counts_to_offsets(sizes)
    primary_hash, check_hash = (
        row_sums(terms, offsets).view(np.int64) for terms in (tokens, mix64(tokens))
    )
    columns = {
        "doc": batch["doc"],
        "variant": batch["variant"],
        "size": sizes,
        "name": primary_hash,
        "check": check_hash,
        "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
        "spare": to_lists(max_shared[descending_band_order], band_counts),
    }
    return pa.record_batch(columns)


def _populated_subsets(
    batch: pa.RecordBatch, holes: PigeonholeScheme, width: int
) -> np.ndarray:
    tokens, sizes = shingle_sets(batch["text"], width)
    subsets = holes.divide(tokens, sizes)
    is_nonempty = subsets.sizes > 0
    n_nonempty = row_sums(is_nonempty, subsets.offsets)
    return buckets.make_records(
        np.dtype([("key", "u8"), ("doc", "i8"), ("depth", "i8")]),
        n_nonempty.sum(),
        key=subsets.keys[is_nonempty],
        doc=np.repeat(batch["doc"].to_numpy()[subsets.rows], n_nonempty),
        depth=np.repeat(size_band(sizes[subsets.rows]) - subsets.bands, n_nonempty),
    )


def _holders(keys: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return the total row count for each occurrence's key, capped at ``_UNCOUNTED``."""
    _, key_indices = np.unique(keys, return_inverse=True)
    return np.minimum(np.bincount(key_indices, row_counts), _UNCOUNTED)[key_indices]


def _shared_occurrences(sightings: np.ndarray) -> np.ndarray:
    """Return a set-band record for each occurrence shared with an exact duplicate or potential match."""
    keys = sightings["key"].copy()
    row_counts = sightings["holders"]
    in_own_band = sightings["depth"] == 0
    shared_indices = np.flatnonzero(duplicate_mask(keys))
    # A set from a higher band can only match a set in its own band, which is never an exact duplicate.
    has_own_band_match = np.isin(
        keys[shared_indices], keys[shared_indices[in_own_band[shared_indices]]]
    )
    shared_indices = shared_indices[has_own_band_match]
    row_counts[shared_indices] = np.where(
        in_own_band[shared_indices],
        _holders(keys[shared_indices], row_counts[shared_indices]),
        _UNCOUNTED,
    )
    shared = sightings[np.where(in_own_band, row_counts > 1, row_counts == _UNCOUNTED)]
    return buckets.make_records(
        _SET_BAND_DTYPE,
        len(shared),
        **{name: shared[name] for name in _SET_BAND_DTYPE.names},
    )


def _count_shared_subsets(sightings: np.ndarray) -> pa.RecordBatch:
    """Count the ``shared`` subsets per (``doc``, ``depth``, ``holders``)."""
    order = np.lexsort([sightings[name] for name in ("holders", "depth", "doc")])
    doc, depth, row_counts = (
        sightings[name][order] for name in ("doc", "depth", "holders")
    )
    runs = run_offsets(doc, depth, row_counts)
    columns = {
        "doc": doc[runs[:-1]],
        "depth": depth[runs[:-1]].astype(np.int32),
        "holders": row_counts[runs[:-1]].astype(np.int32),
        "shared": np.diff(runs),
    }
    return pa.record_batch(columns)


def _filter_candidate_bands(
    representatives: DataFrame, shared_counts: DataFrame
) -> DataFrame:
    """Return the (``doc``, ``variant``, ``depth``) rows whose shared subset count exceeds ``spare``."""
    exploded_bands = F.posexplode("spare").alias("depth", "spare")
    shared_with_other_sets = F.col("holders") > F.least("copies", F.lit(_UNCOUNTED - 1))
    return (
        representatives.select("doc", "variant", "copies", exploded_bands)
        .join(shared_counts.hint("shuffle_hash"), ["doc", "depth"], "left")
        .groupBy("doc", "depth", "variant", "spare")
        .agg(
            F.sum(F.when(shared_with_other_sets, F.col("shared")).otherwise(0)).alias(
                "shared"
            )
        )
        .filter("shared > spare")
        .select("doc", "variant", "depth")
    )


def _sets_with_bands(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    tokens, sizes = shingle_sets(batch["text"], width)
    depths, band_counts = from_lists(batch["depths"])
    bands = np.repeat(size_band(sizes), band_counts) - depths.to_numpy().astype(
        np.int64
    )
    columns = [
        batch["doc"],
        sizes,
        to_lists(tokens.view(np.int64), sizes),
        to_lists(bands, band_counts),
    ]
    return pa.record_batch(columns, names=["doc", "size", "tokens", "bands"])


def _entries(batch: pa.RecordBatch, holes: PigeonholeScheme) -> np.ndarray:
    """Build index entries for each set and band: all subsets, including empty ones, then deletions."""
    tokens, sizes = from_lists(batch["tokens"])
    bands, band_counts = from_lists(batch["bands"])
    set_bands = counts_to_row_indices(band_counts), bands.to_numpy()
    subsets = holes.divide(tokens.to_numpy().view(np.uint64), sizes, set_bands)
    n_segments = np.diff(subsets.offsets)
    entries = buckets.make_records(
        _ENTRY_DTYPE,
        len(subsets.keys),
        key=subsets.keys,
        doc=np.repeat(batch["doc"].to_numpy()[subsets.rows], n_segments),
        size=np.repeat(sizes[subsets.rows], n_segments),
        band=np.repeat(subsets.bands, n_segments),
        tokens=np.minimum(subsets.sizes, 255),
        segment=ranges(0, n_segments),
    )
    deletions = entries.take(subsets.deleted_from)
    deletions["key"], deletions["is_deletion"] = subsets.deletion_keys, True
    entries["subsets"] = deletions["deletions"] = 1
    return np.concatenate([entries, deletions])


def _collapse_hot_keys(entries: np.ndarray, scale: float) -> None:
    """Aggregate each hot key's counts into one entry and estimate posting list lengths for the rest.

    Estimated entries need not be shuffled by key. They never receive the actual lengths, so their
    estimates must always treat a posting list as non-empty.
    """
    _, key_indices, key_counts = np.unique(
        entries["key"], return_inverse=True, return_counts=True
    )
    hot_indices = np.flatnonzero(key_counts[key_indices] >= _HOT_KEY_THRESHOLD)
    duplicates = duplicate_positions(hot_indices, key_indices)
    entries["is_estimate"][duplicates] = True
    for lengths in (entries["subsets"], entries["deletions"]):
        lengths[hot_indices] = np.bincount(key_indices, lengths)[
            key_indices[hot_indices]
        ]
        lengths[duplicates] = np.maximum(lengths[duplicates], 2) * scale


def _plan_probes(entries: np.ndarray, holes: PigeonholeScheme) -> pa.RecordBatch:
    """Allocate the probe budget for a batch of sets, given all their entries that match another."""
    entries = entries.take(
        np.lexsort([entries[name] for name in ("segment", "band", "doc")])
    )
    is_deletion = entries["is_deletion"]
    subset_counts = entries["subsets"].astype(float)
    set_band_offsets = run_offsets(entries["doc"], entries["band"])
    segment_offsets = run_offsets(entries["doc"], entries["band"], entries["segment"])
    set_bands = entries[set_band_offsets[:-1]]
    entry_to_set_band = counts_to_row_indices(np.diff(set_band_offsets))

    first_cost = np.where(is_deletion, 0, subset_counts - 1)
    second_cost = np.where(is_deletion, subset_counts, entries["deletions"])
    segment_to_set_band = entry_to_set_band[segment_offsets[:-1]]
    n_segments = holes.segments(set_bands["band"])
    free_units = 2 * (n_segments - np.bincount(segment_to_set_band))
    required_units = holes.units(set_bands["size"], set_bands["band"]) - free_units
    costs = row_sums(first_cost, segment_offsets), row_sums(
        second_cost, segment_offsets
    )
    units = np.repeat(
        allocate_probe_budget(segment_to_set_band, *costs, required_units),
        np.diff(segment_offsets),
    )

    # Index deletions under the bitwise complement of their key, as two deletions need not match.
    keys = entries["key"].astype(np.int64)
    probes = np.column_stack([keys, np.where(is_deletion, keys, ~keys)])
    hit_counts = np.column_stack(
        [first_cost * (units >= 1), second_cost * (units == 2)]
    )
    n_probes = row_sums(np.count_nonzero(hit_counts, axis=1), set_band_offsets)

    def max_per_set_band(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values.max(axis=1), set_band_offsets[:-1])[
            entry_to_set_band, None
        ]

    # Pick a landmark whose posting list is about as long as the longest probed, preferring subsets
    # of several tokens: tiny subsets have long posting lists of otherwise unrelated sets.
    lengths = np.column_stack([first_cost, hit_counts[:, 1]])
    max_length = max_per_set_band(hit_counts)
    is_comparable = (lengths <= _LENGTH_RATIO * max_length) & (
        max_length <= _LENGTH_RATIO * lengths
    )
    weights = np.minimum(entries["tokens"], _INFORMATIVE_TOKENS)[:, None] * [1, 0] + 0.5
    scores = is_comparable * np.log1p(lengths) * weights
    landmarks = np.where(
        scores == max_per_set_band(scores), probes, np.iinfo(np.int64).min
    )
    shared_tokens = np.log1p(first_cost) * entries["tokens"]
    plans = {
        "doc": set_bands["doc"].copy(),
        "band": set_bands["band"].astype(np.int64),
        "size": set_bands["size"].astype(np.int64),
        "probes": to_lists(probes[hit_counts > 0], n_probes),
        "entries": to_lists(
            np.where(is_deletion, ~keys, keys), np.diff(set_band_offsets)
        ),
        "landmark": np.maximum.reduceat(landmarks.max(axis=1), set_band_offsets[:-1]),
        "typicality": row_sums(shared_tokens, set_band_offsets) / set_bands["size"],
    }
    return pa.record_batch(plans).filter(n_probes > 0)
