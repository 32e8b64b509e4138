"""An exact Jaccard join on word shingles, and the groups of near duplicates that it implies.

Documents with the same set form a class, and only its first member takes part in the join. The
segment index yields candidates, which are verified on the sets themselves. A large group of near
copies has quadratically many links, but few are needed to connect it: every set is first compared
with one *hub*, the most typical set of a long list that it probes. The remaining candidates
are verified between bounded blocks of sets, and blocks that are already connected are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from featureloom.llm.arrays import from_lists, counts_to_offsets, ranges, row_sums
from featureloom.llm.components import connected_components
from featureloom.llm.frames import (
    nest_row,
    materialize_compacted,
    materialize_with_cleanup,
    id_column,
    materialize_frame,
    text_column,
    total,
    unnest_row,
)
from featureloom.llm.pigeonhole import PigeonholeScheme, size_band
from featureloom.llm.segment_index import (
    fingerprint_sets,
    build_probe_plans,
    filter_candidate_sets,
)
from featureloom.operators.lookup import look_up
from featureloom.sources.workspace import create_scratch_folder, scratch_scope

# A block's weight is its token count plus a fixed per-set overhead that bounds the number of sets.
BLOCK_WEIGHT = 60_000
_SET_WEIGHT = 100
_CLASS_KEY = ["name", "check"]
_EDGES_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for a similarity self-join. Create an instance with ``of``.

    A document's set holds the 64-bit hashes of its distinct shingles after ASCII lowercasing. A
    text shorter than the shingle size forms one shingle; a null or wordless text has an empty set,
    which matches nothing. Rows with a null id are ignored. Each id identifies one document: if
    rows share an id but differ in text, the row with the largest set is used.
    """

    holes: PigeonholeScheme
    members: DataFrame
    """Columns ``doc``, ``size`` (set size) and ``first`` (minimum id with an identical set)."""
    sets: DataFrame
    plans: DataFrame
    block_weight: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_weight: int = BLOCK_WEIGHT,
    ) -> "JaccardJoin":
        """Index the documents to find pairs with Jaccard similarity of at least ``threshold``."""
        scheme = PigeonholeScheme(Fraction(threshold).limit_denominator(10_000))
        texts = docs.select(
            id_column(id_col).alias("doc"), text_column(text_col).alias("text")
        )
        texts = texts.filter(F.col("doc").isNotNull())
        members_dir = create_scratch_folder(docs.sparkSession)
        sets_dir = create_scratch_folder(docs.sparkSession)
        with scratch_scope():
            fingerprints = fingerprint_sets(texts, scheme, shingle_words)
            members = materialize_frame(_class_members(fingerprints), members_dir)
            representatives = members.filter("doc = first")
            text_bytes = total(fingerprints, F.col("bytes"))
            sets = materialize_frame(
                filter_candidate_sets(
                    texts, representatives, text_bytes, scheme, shingle_words
                ),
                sets_dir,
            )
        members = members.drop("variant", "spare", "copies")
        return cls(scheme, members, sets, build_probe_plans(sets, scheme), block_weight)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        The component and class ids are the minimum document ids in the connected component and
        the equivalence class, respectively.
        """
        doc_bands = self._visits_with_hubs()
        hub_components = connected_components(self._verified_spokes(doc_bands))
        doc_bands = doc_bands.join(
            hub_components.toDF("doc", "component"), "doc", "left"
        )
        connecting_edges = self._verified_blocks(doc_bands, connect_only=True).select(
            "a", "b"
        )
        components = connected_components(connecting_edges.union(hub_components)).toDF(
            "first", "component"
        )
        return look_up(self.members, components, ["first"], "left").select(
            F.col("doc").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "first").alias("component_id"),
            F.col("first").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return all edges between classes: ``class_id`` < ``other_class_id`` and ``similarity``.

        Near duplicates of one text produce quadratically many edges. ``groups`` avoids this cost.
        """
        edges = self._verified_blocks(self._unconnected_visits(), connect_only=False)
        return edges.toDF("class_id", "other_class_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` (other documents matched) per document.

        Duplicates are counted individually, and an empty set has no matches. Every edge is
        verified, but tasks emit only per-class counts, so pairs are never materialized as rows.
        """
        classes = self.members.groupBy(F.col("first").alias("doc"))
        classes = materialize_frame(classes.agg(F.count("*").alias("copies")))
        scheme = self.holes

        def count_matches(task: pa.Table) -> pa.Table:
            return _count_linked_duplicates(task, scheme)

        tasks = self._verification_tasks(
            self._unconnected_visits(), self.sets.join(classes, "doc")
        )
        partial_counts = classes.union(
            tasks.applyInArrow(count_matches, classes.schema)
        ).groupBy("doc")
        counts = materialize_frame(
            partial_counts.agg(F.sum("copies") - 1).toDF("class_id", "n_links")
        )
        members = self.members.select("doc", "first").toDF("doc_id", "class_id")
        return look_up(members, counts, ["class_id"]).select(
            "doc_id", "class_id", "n_links"
        )

    def _unconnected_visits(self) -> DataFrame:
        return self._visits_with_hubs().withColumn(
            "component", F.lit(None).cast("long")
        )

    def _visits_with_hubs(self) -> DataFrame:
        postings = self.plans.select(
            F.explode("entries").alias("landmark"), "typicality", "doc"
        )
        hub_keys = materialize_frame(self.plans.select("landmark").distinct())
        postings = look_up(postings, hub_keys, ["landmark"], "left_semi")
        most_typical = F.max(F.struct("typicality", "doc"))["doc"]
        hubs = postings.groupBy("landmark").agg(most_typical.alias("hub"))
        doc_bands = self.plans.select("doc", "band", "size", "landmark")
        return materialize_compacted(
            look_up(doc_bands, materialize_frame(hubs), ["landmark"], "left").drop(
                "landmark"
            )
        )

    def _verified_spokes(self, doc_bands: DataFrame) -> DataFrame:
        """Return the verified edges (``a``, ``b``) from sets to their hubs."""
        hub_candidates = doc_bands.filter("doc != hub").select("doc", "hub")
        hubs = self.sets.drop("bands").toDF("hub", "hub_size", "hub_tokens")
        pairs = look_up(
            self.sets.join(hub_candidates.hint("shuffle_hash"), "doc"), hubs, ["hub"]
        )
        overlap = F.size(F.array_intersect("tokens", "hub_tokens")).cast("long")
        pairs = pairs.filter(
            self.holes.is_similar(overlap, F.col("size"), F.col("hub_size"))
        )
        return pairs.select(F.col("doc").alias("a"), F.col("hub").alias("b"))

    def _verified_blocks(self, doc_bands: DataFrame, connect_only: bool) -> DataFrame:
        """Return verified edges, skipping candidate pairs known to share a ``component``."""
        scheme = self.holes

        def verify(task: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                list(_verify_candidates(task, scheme, connect_only)), _EDGES_SCHEMA
            )

        schema = "a long, b long, similarity double"
        return self._verification_tasks(doc_bands, self.sets).applyInArrow(
            verify, schema
        )

    def _verification_tasks(self, doc_bands: DataFrame, sets: DataFrame) -> GroupedData:
        """Group ``sets`` into bounded tasks so each candidate pair is co-located once per band.

        Within a band, rows are clustered by component, falling back to hub. Each cluster
        (``place``) is split into blocks. A task gets one build-side block (``host``) and a bounded
        batch of probe-side blocks.
        """
        hub = F.when(F.isnull("component"), F.coalesce("hub", "doc"))
        doc_bands = doc_bands.withColumn(
            "place", F.xxhash64("band", F.isnull(hub), "component", hub)
        )
        weight = F.sum(F.col("size") + _SET_WEIGHT)
        clusters = doc_bands.groupBy("place").agg(
            weight.alias("weight"),
            F.ceil(weight / self.block_weight).alias("blocks"),
            F.bool_or(F.isnotnull("component")).alias("is_connected"),
        )
        clusters = materialize_frame(clusters)
        block = F.xxhash64("place", F.pmod(F.xxhash64("doc"), "blocks")).alias("block")
        assignments = look_up(doc_bands, clusters, ["place"])
        assignments = materialize_frame(
            assignments.select("doc", "band", "component", "place", block)
        )
        probe_plans = self.plans.drop("size").join(
            assignments.hint("shuffle_hash"), ["doc", "band"]
        )

        tasks = materialize_frame(
            _assign_tasks(
                _candidate_block_pairs(probe_plans), clusters, self.block_weight
            )
        )
        # Explode to one row per (doc, band) so the join key matches the plans' partitioning.
        sets = sets.withColumn("band", F.explode("bands")).drop("bands")
        task_rows = look_up(
            probe_plans.join(sets, ["doc", "band"]), tasks, ["block"]
        ).select(
            *("host", "batch", "block", "is_host", *sets.columns),
            F.when(F.col("is_host"), F.col("entries"))
            .otherwise(F.col("probes"))
            .alias("keys"),
            F.coalesce("component", "doc").alias("component"),
        )
        return task_rows.groupBy("host", "batch")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each near-duplicate group.

    Rows with no words or a null id are retained. For duplicate ids, the longest text is kept.
    """

    def find_duplicate_ids() -> DataFrame:
        join = JaccardJoin.of(
            docs, threshold, shingle_words, id_col=id_col, text_col=text_col
        )
        return join.groups().filter("doc_id != component_id").select("doc_id")

    duplicate_ids = materialize_with_cleanup(docs.sparkSession, find_duplicate_ids)
    rows = nest_row(docs, doc_id=id_column(id_col))
    text = F.col("row")[text_col]
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc(F.octet_length(text)), F.hash(text)
    )
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn("rank", F.row_number().over(longest_first))
        .filter("rank = 1")
        .join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
    )
    return unnest_row(deduplicated).union(unnest_row(rows.filter("doc_id IS NULL")))


def _class_members(fingerprints: DataFrame) -> DataFrame:
    """Return each document's largest set, with its class's ``first`` id and ``copies`` count."""
    largest_set = F.max(F.struct("size", *_CLASS_KEY, "variant", "spare")).alias("set")
    doc_fingerprints = (
        fingerprints.groupBy("doc").agg(largest_set).select("doc", "set.*")
    )
    classes = doc_fingerprints.filter("size > 0").groupBy(*_CLASS_KEY)
    classes = classes.agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    members = look_up(
        doc_fingerprints,
        materialize_frame(classes.filter("copies > 1")),
        _CLASS_KEY,
        "left",
    )
    return members.withColumn("first", F.coalesce("first", "doc")).fillna({"copies": 1})


def _candidate_block_pairs(probe_plans: DataFrame) -> DataFrame:
    """Return cluster pairs (``one`` <= ``other``) whose probes match each other's index entries."""
    probes = probe_plans.select(
        F.explode("probes").alias("key"), F.col("place").alias("seeker")
    )
    entries = probe_plans.select(
        F.explode("entries").alias("key"), F.col("place").alias("holder")
    )
    pair_cols = F.least("seeker", "holder").alias("one"), F.greatest(
        "seeker", "holder"
    ).alias("other")
    matches = (
        probes.distinct().join(entries.distinct(), "key").select(*pair_cols, "seeker")
    )
    is_mutual = (F.min("seeker") == F.col("one")) & (F.max("seeker") == F.col("other"))
    return (
        matches.groupBy("one", "other")
        .agg(is_mutual.alias("is_mutual"))
        .filter("is_mutual")
    )


def _assign_tasks(
    cluster_pairs: DataFrame, clusters: DataFrame, block_weight: int
) -> DataFrame:
    """Assign blocks to (``host``, ``batch``) tasks. The lower-weight cluster is the probe side."""
    metadata = F.struct("weight", "place", "blocks", "is_connected")
    for side in ("one", "other"):
        side_metadata = clusters.select(
            F.col("place").alias(side), metadata.alias("it")
        )
        cluster_pairs = (
            cluster_pairs.join(side_metadata, side)
            .withColumn(side, F.col("it"))
            .drop("it")
        )
    cluster_pairs = cluster_pairs.filter(
        "one.place != other.place OR NOT one.is_connected"
    )
    probe_side = F.least("one", "other")
    build_side = F.greatest("one", "other")

    def explode_blocks(cluster: Column) -> Column:
        indices = F.sequence(F.lit(0), cluster["blocks"] - 1)
        return F.explode(
            F.transform(indices, lambda index: F.xxhash64(cluster["place"], index))
        )

    pairs = cluster_pairs.withColumn("host", explode_blocks(build_side)).withColumn(
        "block", explode_blocks(probe_side)
    )
    pairs = pairs.filter("one.place != other.place OR block <= host")
    batch_window = Window.partitionBy("host").orderBy("block")
    batch = F.floor(
        F.sum(probe_side["weight"] / probe_side["blocks"]).over(batch_window)
        / block_weight
    )
    probe_blocks = pairs.select(
        "host", batch.alias("batch"), "block", F.lit(False).alias("is_host")
    )
    build_blocks = probe_blocks.withColumns(
        {"block": F.col("host"), "is_host": F.lit(True)}
    ).distinct()
    return probe_blocks.union(build_blocks)


def _verify_candidates(
    task: pa.Table, holes: PigeonholeScheme, connect_only: bool
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs found by probing the build side's index entries.

    A pair is verified only in the size band of its smaller set. With ``connect_only``, one edge is
    emitted for each pair of merged components.
    """
    doc, size, band, block, component, is_build_side = (
        task[name].to_numpy()
        for name in ("doc", "size", "band", "block", "component", "is_host")
    )
    key_counter = _OverlapCounter(task["keys"])
    token_counter = _OverlapCounter(task["tokens"])
    in_own_band = size_band(size) == band
    for probe_idx in np.flatnonzero(~is_build_side):
        is_new_pair = ((block != block[probe_idx]) | (doc > doc[probe_idx])) & (
            in_own_band | in_own_band[probe_idx]
        )
        candidates = np.flatnonzero(
            is_build_side & is_new_pair & (component != component[probe_idx])
        )
        candidates = candidates[key_counter.between(probe_idx, candidates) > 0]
        overlap = token_counter.between(probe_idx, candidates)
        matches = np.flatnonzero(
            holes.is_similar(overlap, size[probe_idx], size[candidates])
        )
        if connect_only:
            merged_components, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component = np.where(
                np.isin(component, merged_components), component[probe_idx], component
            )
            matches = matches[first_indices]
        if len(matches):
            candidates = candidates[matches]
            overlap = overlap[matches]
            endpoints = np.minimum(doc[probe_idx], doc[candidates]), np.maximum(
                doc[probe_idx], doc[candidates]
            )
            yield pa.record_batch(
                [*endpoints, overlap / (size[probe_idx] + size[candidates] - overlap)],
                _EDGES_SCHEMA,
            )


def _count_linked_duplicates(task: pa.Table, holes: PigeonholeScheme) -> pa.Table:
    """Sum the ``copies`` of adjacent classes for each class with edges in the task."""
    doc, first_indices = np.unique(task["doc"].to_numpy(), return_index=True)
    copies = task["copies"].to_numpy()[first_indices]
    match_counts = np.zeros(len(doc), np.int64)
    for edges in _verify_candidates(task, holes, connect_only=False):
        endpoints = np.searchsorted(doc, [edges["a"].to_numpy(), edges["b"].to_numpy()])
        np.add.at(match_counts, endpoints, copies[endpoints[::-1]])
    return pa.table({"doc": doc, "copies": match_counts}).filter(match_counts > 0)


class _OverlapCounter:
    """Computes intersection sizes between rows of a list column."""

    def __init__(self, lists: pa.ChunkedArray):
        values, self._counts = from_lists(lists)
        encoded = values.dictionary_encode()
        self._values, self._offsets = encoded.indices.to_numpy(), counts_to_offsets(
            self._counts
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the values in each of ``other_rows`` that also appear in ``row``."""
        row_values = self._values[self._offsets[row] : self._offsets[row + 1]]
        counts = self._counts[other_rows]
        self._marks[row_values] = True
        hits = self._marks[self._values[ranges(self._offsets[other_rows], counts)]]
        self._marks[row_values] = False
        return row_sums(hits, counts_to_offsets(counts))
