"""Mix overlapping sources to target weights using minimum-cost flow.

A document may belong to several sources, but each sampled copy counts towards only one of them.
Documents are therefore aggregated by *pattern*, the set of their sources, and words are routed from
patterns to the quotas of their member sources. A pattern's marginal cost increases with use, so the
minimum-cost flow repeats text as little and as evenly as possible. Whole documents are then sampled
in a seeded order until each pattern has supplied its allocated word count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from featureloom.functions.columns import quoted_col
from featureloom.llm.frames import nest_row, id_column, text_column, unnest_row
from featureloom.llm.queues import (
    Queues,
    by_code_point,
    random_sort_key,
    cumulative_size_before,
)
from featureloom.llm.words import word_count
from featureloom.sources.datasets import collect_bounded, create_local_df

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Number of linear segments per epoch in a pattern's convex, piecewise-linear cost function.
_COST_STEPS = 8

_ROUTES_SCHEMA = (
    "queue array<string>, pattern_size long, credited array<string>, bounds array<long>"
)
_QUOTAS_SCHEMA = "source string, source_size long, target double, routed long"


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes), key=lambda s: sizes[s] / exact_weights[s]
    ):
        targets[source] = min(
            budget * exact_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Allocate words from patterns to sources using minimum-cost maximum flow.

    Uses the successive shortest path algorithm. Only arcs into patterns have a cost, so a shortest
    path starts at the cheapest step of any pattern that can still reach an unfilled quota,
    rerouting other patterns' flow to other sources if necessary.
    """
    flow: dict[Source, dict[Pattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    demand, saturated = dict(quotas), set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source]]:
        paths = {
            source: [(start, source)] for source in start if source not in saturated
        }
        queue = sorted(paths, key=lambda source: -demand[source])
        for source in queue:
            if demand[source]:
                return paths[source]
            for pattern in (
                pattern for pattern, amount in flow[source].items() if amount
            ):
                for neighbour in pattern:
                    if neighbour not in paths and neighbour not in saturated:
                        paths[neighbour] = [*paths[source], (pattern, neighbour)]
                        queue.append(neighbour)
        saturated.update(paths)
        return []

    for step in range(max_epochs * _COST_STEPS):
        for pattern, size in sizes.items():
            supply = size * (step + 1) // _COST_STEPS - size * step // _COST_STEPS
            while supply and (path := find_augmenting_path(pattern)):
                reverse_arcs = [
                    (rerouted, prev_source)
                    for (_, prev_source), (rerouted, _) in zip(path, path[1:])
                ]
                amount = min(
                    supply, demand[path[-1][1]], *(flow[s][p] for p, s in reverse_arcs)
                )
                for sign, arcs in ((1, path), (-1, reverse_arcs)):
                    for arc_pattern, source in arcs:
                        flow[source][arc_pattern] += sign * amount
                supply -= amount
                demand[path[-1][1]] -= amount
    return {
        source: {p: n for p, n in inflow.items() if n}
        for source, inflow in flow.items()
    }


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing document sources. Create an instance with ``plan``.

    A document's size is its word count; null and empty texts have size zero and are never sampled.
    Null is a valid source and is also used for an empty source list. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """

    sizes: dict[Pattern, int]
    targets: dict[Source, Fraction]
    flow: dict[Source, dict[Pattern, int]]
    rows: DataFrame
    queues: Queues

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        *,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        max_patterns: int = 100_000,
        source_col: str = "source",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> MixPlan:
        """Allocate ``budget_share`` of all words, using each document at most ``max_epochs`` times.

        ``source_col`` holds one source or an array of sources. ``weights`` may be a function of the
        sorted sources; missing weights default to zero. Only one total per pattern is collected to
        the driver, and exceeding ``max_patterns`` raises an error.
        """
        text = text_column(text_col)
        sort_key = random_sort_key(id_column(id_col), text, seed)
        rows = nest_row(
            docs, queue=_source_pattern(docs, source_col), draw=sort_key, text=text
        )
        queues = Queues.measure(_with_sizes(rows))
        totals = collect_bounded(
            queues.totals(), max_patterns, "patterns; raise max_patterns"
        )
        totals.sort(key=lambda row: [by_code_point(source) for source in row.queue])
        sizes = {tuple(pattern): size for pattern, size in totals}

        source_sizes = _source_sizes(sizes)
        weights = weights(list(source_sizes)) if callable(weights) else weights
        budget = Fraction(budget_share) * sum(sizes.values())
        targets = capped_targets(source_sizes, weights, budget, max_epochs)
        quotas = {source: round(target) for source, target in targets.items()}
        return cls(
            sizes, targets, min_cost_max_flow(sizes, quotas, max_epochs), rows, queues
        )

    def quotas(self) -> DataFrame:
        """Return the ``source_size``, ``target`` and ``routed`` word counts for each ``source``.

        A source falls short of its target only when sources compete for too few shared documents.
        """
        rows = [
            (source, size, float(self.targets[source]), sum(self.flow[source].values()))
            for source, size in _source_sizes(self.sizes).items()
        ]
        return create_local_df(
            self.rows.sparkSession, rows, StructType.fromDDL(_QUOTAS_SCHEMA)
        )

    def allotments(self) -> DataFrame:
        """Return every row with ``size``, ``credited`` (one source per sampled copy) and ``taken``.

        Existing columns with these names are overwritten. The words a source receives from a
        pattern match its allocation to within one document.
        """
        sampled_words = F.col("size") * F.size("credited")
        output_cols = {
            "size": F.col("size"),
            "credited": F.col("credited"),
            "taken": sampled_words,
        }
        return unnest_row(self._credited(), output_cols)

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of each input row."""
        return unnest_row(self._credited().select("row", F.explode("credited")))

    def _credited(self) -> DataFrame:
        """Assign documents to sources by cumulative word offset within each pattern's queue.

        A document is assigned by its midpoint. In most buckets (stretches) all documents get the
        same assignment, so only the few that contain a source boundary are shuffled and sorted.
        """
        rows = self.queues.with_stretches(self.rows).join(
            F.broadcast(self._routes()), "queue"
        )
        epoch_size = F.greatest("pattern_size", F.lit(1))

        def is_inside_bucket(bound: Column) -> Column:
            return (bound % epoch_size > F.col("stretch_start")) & (
                bound % epoch_size < F.col("stretch_end")
            )

        def get_source_at(position: Column) -> Column:
            return F.get(
                "credited", F.size(F.filter("bounds", lambda bound: bound <= position))
            )

        has_boundary = F.exists("bounds", is_inside_bucket)
        midpoint = F.col("middle")
        exact_midpoint = cumulative_size_before(F.hash("text")) + F.shiftright(
            "size", 1
        )
        boundary_rows = _with_sizes(rows.filter(has_boundary)).withColumn(
            "middle", exact_midpoint
        )
        interior_rows = _with_sizes(rows.filter(~has_boundary)).withColumn(
            "middle", F.col("stretch_start")
        )
        rows = boundary_rows.union(interior_rows)
        end_offset = F.array_max("bounds")
        epoch_sources = F.transform(
            F.sequence(midpoint, end_offset - 1, epoch_size), get_source_at
        )
        is_sampled = (F.col("size") > 0) & (midpoint < end_offset)
        assigned_sources = F.when(is_sampled, epoch_sources).otherwise(F.array())
        return rows.select("row", "size", assigned_sources.alias("credited"))

    def _routes(self) -> DataFrame:
        rows = []
        for pattern, size in self.sizes.items():
            sources = [source for source in pattern if pattern in self.flow[source]]
            bounds = accumulate(self.flow[source][pattern] for source in sources)
            rows.append((list(pattern), size, sources, list(bounds)))
        return create_local_df(
            self.rows.sparkSession, rows, StructType.fromDDL(_ROUTES_SCHEMA)
        )


def _source_pattern(docs: DataFrame, source_col: str) -> Column:
    sources = quoted_col(source_col)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        return F.array(sources.cast("string"))
    distinct_sources = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.when(F.size(sources) > 0, distinct_sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _with_sizes(df: DataFrame) -> DataFrame:
    return df.withColumn("size", word_count(F.col("text")))


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    totals: dict[Source, int] = defaultdict(int)
    for pattern, size in pattern_sizes.items():
        for source in pattern:
            totals[source] += size
    return {source: totals[source] for source in sorted(totals, key=by_code_point)}
