"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue of its documents in seeded random order. A sequence is one round of
deficit round-robin (Shreedhar and Varghese, 1995) over the queues. Each source in turn is credited
with its share of the remaining capacity, consumes a whole number of tokens, and carries the
remainder into the next round as a deficit. An exhausted queue's share is split among the others.

The number of tokens consumed from a source after any number of rounds has a closed form. Each task
can therefore compute the exact deficits for any sequence without waiting for earlier tasks, and the
result matches a sequential packer regardless of how the documents are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom.llm.arrays import (
    from_binary,
    counts_to_offsets,
    ranges,
    release_memory,
    counts_to_row_indices,
    batch_slices,
    to_binary,
)
from featureloom.llm.frames import id_column, materialize_frame, text_column
from featureloom.llm.queues import (
    Queues,
    by_code_point,
    random_sort_key,
    cumulative_size_before,
)
from featureloom.llm.shipping import prepare_executors
from featureloom.llm.tokenizing import Encoder, read_tokenizer
from featureloom.llm.words import text_slices
from featureloom.sources.datasets import create_local_df

PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

_SHARE_BITS = 31
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A packing schedule. Each round serves the sources in the order they will be exhausted."""

    sources: tuple[str | None, ...]
    totals: tuple[int, ...]
    shares: tuple[int, ...]
    """Each source's share of the capacity remaining at its turn, in ``2**-_SHARE_BITS`` units."""
    length: int

    @classmethod
    def of(
        cls,
        totals: Mapping[str | None, int],
        weights: Mapping[str | None, float],
        length: int,
    ) -> RoundRobinSchedule:
        """Build a schedule from queue sizes. Unweighted sources start once the others run out."""
        exact_weights = {source: Fraction(weights.get(source, 0)) for source in totals}
        if length < 1 or any(weight < 0 for weight in exact_weights.values()):
            raise ValueError(
                "the length must be positive, and weights must not be negative"
            )
        sources = sorted(
            totals, key=lambda s: (-exact_weights[s] / totals[s], by_code_point(s))
        )
        shares = []
        remaining_weight = sum(exact_weights.values())
        for source in sources:
            share = exact_weights[source] / remaining_weight if remaining_weight else 1
            shares.append(round(share * 2**_SHARE_BITS))
            remaining_weight -= exact_weights[source]
        return cls(
            tuple(sources), tuple(totals[s] for s in sources), tuple(shares), length
        )

    @property
    def sequences(self) -> int:
        """The number of sequences. Only the last can be partially filled."""
        return -(-sum(self.totals) // self.length)

    def taken(
        self, source_indices: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens consumed after ``rounds`` from each given source and from all before it."""
        remaining_tokens = sum(self.totals)
        packed_tokens = np.minimum(rounds * self.length, remaining_tokens)
        capacity = packed_tokens.copy()
        source_tokens = np.zeros_like(packed_tokens)
        for index in range(source_indices.max(initial=-1) + 1):
            share = self.shares[index]
            total = self.totals[index]
            high, low = np.divmod(capacity, 2**_SHARE_BITS)
            credit = high * share + (low * share >> _SHARE_BITS)
            remaining_tokens -= total
            consumed = np.clip(credit, capacity - remaining_tokens, total)
            source_tokens = np.where(source_indices == index, consumed, source_tokens)
            capacity -= consumed * (source_indices > index)
        return source_tokens, packed_tokens - capacity

    def sequence_of(
        self, source_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the sequence id of the token at each position in the given source's queue."""
        seq_ids = np.zeros_like(positions)
        for bit in reversed(range(self.sequences.bit_length())):
            seq_ids += (
                self.taken(source_indices, seq_ids + 2**bit)[0] <= positions
            ) * 2**bit
        return seq_ids

    def cut(
        self, source_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Split documents into pieces, in order, given their sources, queue offsets and sizes."""
        first, last = (
            self.sequence_of(source_indices, end)
            for end in (starts, starts + sizes - 1)
        )
        rows = counts_to_row_indices(last - first + 1)
        seq_ids = ranges(first, last - first + 1)
        low, preceding_low = self.taken(source_indices[rows], seq_ids)
        high, preceding_high = self.taken(source_indices[rows], seq_ids + 1)
        begin = np.maximum(low, starts[rows])
        end = np.minimum(high, (starts + sizes)[rows])
        pieces = {
            "row": rows,
            "start": begin - starts[rows],
            "length": end - begin,
            "sequence_id": seq_ids,
            "offset": preceding_high - preceding_low + begin - low,
        }
        return {name: values[end > begin] for name, values in pieces.items()}


def pack(
    docs: DataFrame,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    seed: int = 0,
    max_sources: int = 10_000,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    The result follows ``PIECES_SCHEMA``. Each document is encoded as its token ids followed by
    ``end_id``; null text yields only ``end_id``. ``start`` is a piece's position in its document,
    ``offset`` is its position in its sequence, and ``ids`` are little-endian 32-bit integers. Only
    the last sequence can be short. Without ``weights``, every sequence has the source proportions
    of the whole corpus, so no source is exhausted early.

    Every row is packed, even if its id is null or duplicated; other columns are dropped. Null is
    treated as a regular source. Every source in ``weights`` gets a dedicated queue, as do the
    ``max_sources`` largest others. The rest share one queue, so only their combined proportion is
    preserved.
    """
    prepare_executors()
    tokenizer_def = read_tokenizer(tokenizer_file)
    text = text_column(text_col)
    dtype = Encoder(tokenizer_def).dtype

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_def)
        for texts in batches:
            chunks = text_slices(texts, _TEXT_BYTES_PER_BATCH)
            yield pa.concat_arrays(
                [to_binary(*encoder.encode(texts[chunk])) for chunk in chunks]
            )
            release_memory()
        del encoder
        release_memory()

    df = docs.select(
        id_column(id_col).alias("doc_id"),
        F.array(text_column(source_col)).alias("queue"),
        random_sort_key(id_column(id_col), text, seed).alias("draw"),
        tokenize(text).alias("ids"),
    )
    size = (F.length("ids") / dtype.itemsize).cast("long") + 1
    df = materialize_frame(df.withColumn("size", size)).withColumn(
        "source", F.col("queue")[0]
    )
    df, queues, totals = _assign_queues(df, set(weights or ()), max_sources)
    schedule = RoundRobinSchedule.of(
        totals, totals if weights is None else weights, length
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                counts_to_offsets(batch["size"].to_numpy()), _TOKENS_PER_BATCH
            ):
                yield _split_into_pieces(batch[chunk], schedule, dtype, end_id)
        release_memory()

    queue_offset = cumulative_size_before(F.xxhash64("ids")).alias("before")
    queued_df = queues.with_stretches(df).select(
        "doc_id", "source", "queue", "size", queue_offset, "ids"
    )
    queued_df = queued_df.withColumn("queue", F.col("queue")[0])
    return queued_df.mapInArrow(split_documents, PIECES_SCHEMA)


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``ids``, ``n_tokens``, ``doc_ids``, ``offsets``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    grouped_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _assign_queues(
    df: DataFrame, weighted_sources: set[str | None], max_sources: int
) -> tuple[DataFrame, Queues, dict[str | None, int]]:
    """Assign rows to a bounded number of queues. Return the rows, queues and totals by queue name.

    The shared queue is named after its largest source, which avoids a name collision.
    """
    queues = Queues.measure(df)
    totals = (
        queues.totals()
        .orderBy(F.desc("size"), "queue")
        .take(len(weighted_sources) + max_sources + 1)
    )
    unweighted = [queue[0] for queue, _ in totals if queue[0] not in weighted_sources]
    if len(unweighted) > max_sources:
        dedicated = [
            ([source], True)
            for source in (*weighted_sources, *unweighted[:max_sources])
        ]
        schema = StructType.fromDDL("queue array<string>, is_own boolean")
        df = df.join(
            F.broadcast(create_local_df(df.sparkSession, dedicated, schema)),
            "queue",
            "left",
        )
        shared_queue = F.array(F.lit(unweighted[max_sources]).cast("string"))
        queue = F.when(F.col("is_own"), F.col("queue")).otherwise(shared_queue)
        df = df.withColumn("queue", queue).drop("is_own")
        queues = Queues.measure(df)
        totals = queues.totals().collect()
    return df, queues, {queue[0]: size for queue, size in totals}


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: RoundRobinSchedule, dtype: np.dtype, end_id: int
) -> pa.RecordBatch:
    source_indices = _lookup_indices(batch["queue"].to_pylist(), schedule.sources)
    pieces = schedule.cut(
        source_indices, batch["before"].to_numpy(), batch["size"].to_numpy()
    )
    ids, offsets = from_binary(batch["ids"], dtype)
    ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
    docs = batch.drop_columns("ids").take(pieces["row"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "source": docs["source"],
            "start": pieces["start"],
            "length": pieces["length"],
            "doc_tokens": docs["size"],
            "sequence_id": pieces["sequence_id"],
            "offset": pieces["offset"],
            "ids": to_binary(ids, counts_to_offsets(pieces["length"])),
        }
    )


def _lookup_indices(values: Sequence, reference: Sequence) -> np.ndarray:
    index_by_value = {value: index for index, value in enumerate(reference)}
    return np.array([index_by_value[value] for value in values], np.int64)
