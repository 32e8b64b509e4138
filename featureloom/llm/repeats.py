"""Exact substring deduplication across a corpus, using recompression.

A *window* is a fixed number of consecutive words. It is a duplicate if the same words also start
earlier: in a document with a smaller id, or earlier in the same document. Two Spark passes find all
duplicates while shuffling about one record for every four words:

1. Every text is parsed, and its symbols are compared across the corpus. A *long symbol* that has
   occurred earlier confirms all windows inside it as duplicates. Each window also has an *anchor*,
   the first symbol of a fixed level whose context lies within the window. Equal windows have equal
   anchors, so only windows with a shared anchor are candidate duplicates.
2. The unconfirmed candidates are fingerprinted individually and compared.

Matches are confirmed by 128-bit fingerprints. Each task resolves its local duplicates before the
shuffle, so even a passage that occurs in a third of all documents causes no skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm import buckets
from featureloom.llm.arrays import (
    coverage_mask,
    from_lists,
    counts_to_offsets,
    ranges,
    duplicate_mask,
    counts_to_row_indices,
    run_offsets,
    mix64,
    sequence_hashes,
    to_binary,
    to_lists,
)
from featureloom.llm.frames import (
    nest_row,
    materialize_compacted,
    id_column,
    text_column,
    total,
    unnest_row,
)
from featureloom.llm.recompression import Level, recompression_rounds
from featureloom.llm.words import Words, text_slices

# One occurrence of a fingerprint, and the windows it represents. Anchors have no ``check``.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("check", "u8"),
        ("shared", "?"),
        ("later", "?"),
        ("doc", "i8"),
        ("variant", "i4"),
        ("windows", "i4"),
        ("start", "i4"),
    ]
)

# Consecutive windows of a document that are confirmed or candidate duplicates.
_MATCH_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i4"),
        ("proven", "?"),
        ("windows", "i4"),
        ("start", "i4"),
    ]
)
_MATCHES_SCHEMA = "doc long, variant int, findings array<struct<start int, windows int, proven boolean>>"
_DOCUMENT_KEY = ["doc", "variant"]

_LONG_SYMBOL_WINDOWS = 3
_TEXT_BYTES_PER_OCCURRENCE = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    *,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a duplicate window, keeping first occurrences.

    Every row is returned with its text deduplicated. ``with_counts`` adds ``n_words`` (before
    removal) and ``n_removed``, replacing columns of those names. Whitespace between retained words
    is preserved, so a text without duplicates is unchanged. Null, empty and short texts have no
    windows. Rows with a null id are excluded from matching and returned unchanged. Rows with the
    same id and text count as one document and get the same result; different texts with the same id
    are ordered by hash.
    """
    duplicates = _find_duplicate_windows(docs, window, id_col, text_col)
    rows = nest_row(docs, **_document_key_columns(id_col, text_col))
    rows = rows.join(duplicates.hint("shuffle_hash"), _DOCUMENT_KEY, "left")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_matches(texts: pa.Array, findings: pa.Array) -> pa.Array:
        parts = [
            _remove_spans(texts[part], findings[part], window)
            for part in text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    rows = rows.select(
        "row",
        remove_matches(F.col("row")[text_col].cast("string"), "findings").alias("cut"),
    )
    counts = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed") if with_counts
    }
    return unnest_row(rows, {text_col: F.col("cut.text"), **counts})


def _document_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    return {"doc": id_column(id_col), "variant": F.hash(text_column(text_col))}


def _find_duplicate_windows(
    docs: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per document with duplicates, listing exactly those windows in ``findings``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = nest_row(
        docs, **_document_key_columns(id_col, text_col), text=text_column(text_col)
    ).drop("row")
    texts = texts.filter(F.col("doc").isNotNull())

    expected_records = total(texts, F.octet_length("text")) / _TEXT_BYTES_PER_OCCURRENCE
    symbol_matches = materialize_compacted(
        _match_occurrences(
            texts, partial(_symbol_occurrences, window=window), expected_records
        )
    )

    candidate_counts = F.filter("findings", lambda match: ~match["proven"])["windows"]
    n_candidates = F.aggregate(
        candidate_counts, F.lit(0), lambda acc, n_windows: acc + n_windows
    )
    candidates = texts.join(
        symbol_matches.filter(n_candidates > 0).hint("shuffle_hash"), _DOCUMENT_KEY
    )
    expected_records = total(symbol_matches, n_candidates)
    window_matches = materialize_compacted(
        _match_occurrences(
            candidates, partial(_window_occurrences, window=window), expected_records
        )
    )

    confirmed = F.filter(
        F.flatten(F.collect_list("findings")), lambda match: match["proven"]
    )
    return (
        symbol_matches.unionByName(window_matches)
        .groupBy(*_DOCUMENT_KEY)
        .agg(confirmed.alias("findings"))
    )


def _match_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    expected_records: float,
) -> DataFrame:
    """Shuffle occurrences by fingerprint and list each document's candidate and confirmed matches."""
    n_buckets = buckets.bucket_count(texts.sparkSession, expected_records)

    def emit(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (extract_occurrences(batch[rows]) for rows in text_slices(batch["text"]))

    def combine(occurrences: np.ndarray) -> pa.RecordBatch:
        _mark_duplicates(occurrences)
        # Only a task's first occurrence of a fingerprint must be compared across tasks; salt the rest.
        salted_keys = mix64(np.arange(len(occurrences)) // 64 + occurrences["doc"])
        return buckets.pack(
            occurrences,
            np.where(occurrences["later"], salted_keys, occurrences["name"]),
            n_buckets,
        )

    def emit_matches(occurrences: np.ndarray) -> pa.RecordBatch:
        matches = _to_match_records(occurrences)
        return buckets.pack(matches, mix64(matches["doc"]), n_buckets)

    by_fingerprint = buckets.map_and_combine(texts, _DOCUMENT_KEY, emit, combine)
    by_doc = buckets.apply_per_bucket(
        by_fingerprint,
        n_buckets,
        _OCCURRENCE_DTYPE,
        emit_matches,
        buckets.PACKED_SCHEMA,
    )
    return buckets.apply_per_bucket(
        by_doc, n_buckets, _MATCH_DTYPE, _merge_matches_by_document, _MATCHES_SCHEMA
    )


def _mark_duplicates(occurrences: np.ndarray) -> None:
    """Set ``shared`` where a fingerprint also occurs elsewhere, and ``later`` where it occurs earlier."""
    duplicate_indices = np.flatnonzero(
        duplicate_mask(np.ascontiguousarray(occurrences["name"]))
    )
    keys = [
        occurrences[field][duplicate_indices]
        for field in ("start", "variant", "doc", "check", "name")
    ]
    order = np.lexsort(keys)
    *position_keys, check_hash, primary_hash = (key[order] for key in keys)
    group_offsets = run_offsets(primary_hash, check_hash)
    sizes = np.diff(group_offsets)
    first = np.repeat(group_offsets[:-1], sizes)
    last = np.repeat(group_offsets[1:] - 1, sizes)
    is_later = np.logical_or.reduce([key != key[first] for key in position_keys])
    occurrences["later"][duplicate_indices[order]] |= is_later
    occurrences["shared"][duplicate_indices[order]] |= is_later[last]


def _to_match_records(occurrences: np.ndarray) -> np.ndarray:
    _mark_duplicates(occurrences)
    occurrences = occurrences[
        np.where(occurrences["check"] == 0, occurrences["shared"], occurrences["later"])
    ]
    fields = {
        name: occurrences[name] for name in ("doc", "variant", "start", "windows")
    }
    return buckets.make_records(
        _MATCH_DTYPE, len(occurrences), proven=occurrences["check"] != 0, **fields
    )


def _merge_matches_by_document(findings: np.ndarray) -> pa.RecordBatch:
    """Merge matches into disjoint ranges, one row per document. Confirmed matches take precedence."""
    doc, variant, is_confirmed = (
        np.tile(findings[name], 2) for name in ("doc", "variant", "proven")
    )
    position = np.concatenate(
        [findings["start"], findings["start"] + findings["windows"]]
    )
    order = np.lexsort([position, variant, doc])
    delta = np.repeat([1, -1], len(findings))[order]

    # Sweep-line state after the last event at each position: 0 = no match, 1 = candidate, 2 = confirmed.
    last = run_offsets(doc[order], variant[order], position[order])[1:] - 1
    state = (
        np.sign(np.cumsum(delta)) + np.sign(np.cumsum(delta * is_confirmed[order]))
    )[last]
    transitions = run_offsets(state)[:-1]
    state = state[transitions]
    events = order[last[transitions]]
    range_starts = np.flatnonzero(state)
    first = events[range_starts]
    end = events[range_starts + 1]
    fields = [
        position[first],
        position[end] - position[first],
        state[range_starts] == 2,
    ]
    merged = pa.StructArray.from_arrays(fields, ["start", "windows", "proven"])

    doc_offsets = run_offsets(doc[first], variant[first])
    key_columns = {
        "doc": doc[first[doc_offsets[:-1]]],
        "variant": variant[first[doc_offsets[:-1]]],
    }
    return pa.record_batch(
        key_columns | {"findings": to_lists(merged, np.diff(doc_offsets))}
    )


def _build_occurrences(
    batch: pa.RecordBatch, words: Words, first_word: np.ndarray, **fields
) -> np.ndarray:
    rows = words.rows[first_word]
    return buckets.make_records(
        _OCCURRENCE_DTYPE,
        len(rows),
        doc=batch["doc"].to_numpy()[rows],
        variant=batch["variant"].to_numpy()[rows],
        start=first_word - words.offsets[rows],
        **fields,
    )


def _symbol_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return occurrence records for the anchors and long symbols in a batch of texts."""
    words = Words(batch["text"])
    hashes = words.hashes()
    # Contexts nearly double in each early round; an anchor's should span about half a window.
    anchor_round = max(round(math.log2(window / 10)), 0)
    occurrences = []
    for round_number, levels in enumerate(recompression_rounds(words, hashes)):
        if round_number == anchor_round:
            first, n_windows, anchor_hashes = _select_anchors(
                words, hashes, levels[-1], window
            )
            occurrences.append(
                _build_occurrences(
                    batch, words, first, name=anchor_hashes, windows=n_windows
                )
            )
        for level in levels:
            lengths = level.bounds[level.made + 1] - level.bounds[level.made]
            is_long = lengths >= _LONG_SYMBOL_WINDOWS * window
            long_symbols = level.made[is_long]
            n_windows = lengths[is_long] - window + 1
            fingerprint = {
                "name": level.names[long_symbols],
                "check": level.checks[long_symbols] | 1,
            }
            occurrences.append(
                _build_occurrences(
                    batch,
                    words,
                    level.bounds[long_symbols],
                    windows=n_windows,
                    **fingerprint,
                )
            )
        if round_number >= anchor_round and len(levels[-1].names) == np.count_nonzero(
            words.counts
        ):
            return np.concatenate(occurrences)


def _select_anchors(words: Words, hashes: np.ndarray, level: Level, window: int):
    """Return the first window, length and anchor hash of each run of windows sharing an anchor.

    The hash covers the anchor's context, which makes false positives rare. A window that does not
    contain the context of any symbol created at this level is its own anchor.
    """
    starts = words.window_starts(window)
    sentinel = len(words) + 1
    context_starts = np.append(level.context_starts[level.made], sentinel)
    context_ends = np.append(level.context_ends[level.made], sentinel)
    next_symbol = np.cumsum(np.bincount(context_starts + 1))[starts]
    in_window = context_ends[next_symbol] <= starts + window
    anchor_starts = np.where(in_window, context_starts[next_symbol], starts)
    anchor_ends = np.where(in_window, context_ends[next_symbol], starts + window)
    runs = run_offsets(anchor_starts, anchor_ends)
    first = runs[:-1]
    return (
        starts[first],
        np.diff(runs),
        sequence_hashes(hashes, anchor_starts[first], anchor_ends[first]),
    )


def _window_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return occurrence records for windows with a shared anchor outside any duplicate long symbol."""
    words = Words(batch["text"])
    first, end, is_confirmed = _window_ranges(words, batch["findings"])
    starts = ranges(first, (end - first) * ~is_confirmed)
    primary_hash, check_hash = (
        sequence_hashes(words.hashes(seed), starts, starts + window) for seed in (0, 1)
    )
    return _build_occurrences(
        batch, words, starts, name=primary_hash, check=check_hash | 1, windows=1
    )


def _window_ranges(words: Words, findings: pa.Array):
    """Return each match's half-open range of window starts, and whether it is confirmed."""
    matches, counts = from_lists(findings)
    first = (
        words.offsets[counts_to_row_indices(counts)] + matches.field("start").to_numpy()
    )
    is_confirmed = matches.field("proven").to_numpy(zero_copy_only=False)
    return first, first + matches.field("windows").to_numpy(), is_confirmed


def _remove_spans(texts: pa.Array, findings: pa.Array, window: int) -> pa.StructArray:
    """Remove each matched span with its trailing whitespace, or leading whitespace at a text's end."""
    words = Words(texts)
    first, end, _ = _window_ranges(words, findings)
    removed = np.flatnonzero(coverage_mask(first, end + window - 1, len(words)))
    span_offsets = run_offsets(removed - np.arange(len(removed)), words.rows[removed])
    first = removed[span_offsets[:-1]]
    last = removed[span_offsets[1:] - 1]
    rows = words.rows[first]

    at_text_end = last + 1 == words.offsets[rows + 1]
    has_previous_word = first > words.offsets[rows]
    byte_starts = np.where(
        at_text_end & has_previous_word, words.ends[first - 1], words.starts[first]
    )
    byte_ends = np.where(
        at_text_end, words.ends[last], words.starts.take(last + 1, mode="clip")
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )

    deduplicated = to_binary(
        words.data[keep_mask], words.text_offsets - counts_to_offsets(removed_bytes)
    )
    deduplicated = pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None)
    n_removed = np.bincount(words.rows[removed], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [deduplicated, pa.array(words.counts), pa.array(n_removed)],
        ["text", "n_words", "n_removed"],
    )
