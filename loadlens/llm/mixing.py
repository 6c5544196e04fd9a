"""Mix data sources to target weights when a document may belong to multiple sources.

Documents with the same set of sources share a membership pattern. Allocation is a min-cost max-flow problem in which
words flow from patterns to source quotas. Each additional epoch over a pattern costs more than the previous one, so
the solution minimizes repetition and spreads it evenly. Each pattern's allocation is then filled with whole documents
in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.distributed.components import label_connected_components
from loadlens.distributed.ranking import with_rank
from loadlens.llm.rows import replicate_rows
from loadlens.llm.running import with_running_totals
from loadlens.storage.scratch import keeps_only_result, materialize

# Number of times the per-word cost increases during one epoch over a pattern.
COST_STEPS = 8
# Number of documents on each side of a pattern's cutoff to consider when filling its remaining capacity.
MAX_FILL_CANDIDATES = 256

type Weigher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        sources: One row per source, with ``source``, ``source_size``, ``weight`` and ``target``.
        flows: The ``words`` allocated from each membership pattern (``sources``) to each ``source``.
        choices: One row per input row, with ``doc_id``, ``text_hash``, ``sources``, ``size`` and ``copies``.
    """

    sources: DataFrame
    flows: DataFrame
    choices: DataFrame


def fixed_weights(weights: dict[str | None, float]) -> Weigher:
    """Return a weigher that looks up weights by source name. Unlisted sources are treated as having zero weight."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Return a weigher that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("rank") - 1) % len(weights)).cast("int")
        ]
        return with_rank(sources, [F.asc_nulls_last("source")]).withColumn(
            "weight", weight
        )

    return assign_weights


def _with_targets(
    sources: DataFrame, total_words: float, max_repeats: int
) -> DataFrame:
    """Allocate words by weight, redistributing the excess from capped sources until no target exceeds its cap."""
    size = F.col("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > size * max_repeats
        aggs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = sources.agg(*aggs).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, size * max_repeats)
            return sources.select(
                "source", size, weight.alias("weight"), target.alias("target")
            )
        words_per_weight = (total_words - max_repeats * capped_size) / uncapped_weight
        prev_num_capped = num_capped


def min_cost_max_flow[P, S](
    sizes: dict[P, int],
    pattern_sources: dict[P, list[S]],
    quotas: dict[S, int],
    max_repeats: int,
) -> dict[tuple[P, S], int]:
    """Return the words allocated to each (pattern, source) edge in a min-cost max-flow solution.

    Only drawing words from a pattern has a cost, so successive shortest paths reduces to exhausting the augmenting
    paths of each cost step in order. A path may reassign a pattern's existing flow to another of its sources.
    """
    demand = dict(quotas)
    outflow = dict.fromkeys(sizes, 0)
    inflow: dict[S, dict[P, int]] = {source: {} for source in quotas}

    def find_path(start: P, saturated: set[S]) -> list[tuple[P, S]]:
        paths = {
            source: [(start, source)]
            for source in pattern_sources[start]
            if source not in saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if demand[source]:
                return paths[source]
            for supplier in (
                supplier for supplier, words in inflow[source].items() if words
            ):
                for neighbour in pattern_sources[supplier]:
                    if neighbour not in paths and neighbour not in saturated:
                        paths[neighbour] = [*paths[source], (supplier, neighbour)]
                        queue.append(neighbour)
        saturated.update(paths)
        return []

    saturated: set[S] = set()
    for step in range(1, max_repeats * COST_STEPS + 1):
        for pattern, size in sizes.items():
            while (residual := size * step // COST_STEPS - outflow[pattern]) and (
                path := find_path(pattern, saturated)
            ):
                back_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                words = min(
                    residual,
                    demand[path[-1][1]],
                    *(inflow[source][supplier] for supplier, source in back_edges),
                )
                for supplier, source in back_edges:
                    inflow[source][supplier] -= words
                for supplier, source in path:
                    inflow[source][supplier] = inflow[source].get(supplier, 0) + words
                outflow[pattern] += words
                demand[path[-1][1]] -= words
    return {
        (pattern, source): words
        for source, suppliers in inflow.items()
        for pattern, words in suppliers.items()
    }


@keeps_only_result
def _solve_flows(
    patterns: DataFrame, sources: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve the flow problem per connected component, since sources not linked by shared documents are independent."""
    edges = patterns.withColumn("source", F.explode("sources")).withColumn(
        "node", F.xxhash64("source")
    )
    overlaps = edges.select(
        "node", F.xxhash64(F.col("sources")[0]).alias("first")
    ).filter("node != first")
    quotas = sources.select(
        F.col("source").alias("name"), F.round("target").cast("long").alias("quota")
    )
    edges = label_connected_components(edges, "node", overlaps).join(
        quotas, F.col("source").eqNullSafe(F.col("name"))
    )

    def solve_component(network: pa.Table) -> pa.Table:
        network = network.sort_by([("pattern", "ascending"), ("source", "ascending")])
        pattern, source, size, quota = (
            network[name].to_pylist() for name in ("pattern", "source", "size", "quota")
        )
        pattern_sources = dict(zip(pattern, network["sources"].to_pylist()))
        flow = min_cost_max_flow(
            dict(zip(pattern, size)),
            pattern_sources,
            dict(zip(source, quota)),
            max_repeats,
        )
        words = pa.array(
            [flow.get(edge, 0) for edge in zip(pattern, source)], pa.int64()
        )
        return network.select(["pattern", "sources", "size", "source"]).append_column(
            "words", words
        )

    schema = (
        "pattern string, sources array<string>, size long, source string, words long"
    )
    return edges.groupBy("component").applyInArrow(solve_component, schema)


def _greedy_fill(candidates: Column, capacity: Column, cutoff: Column) -> Column:
    """Greedily select the candidates that fit within ``capacity``, in order, and return their positions.

    The document at ``cutoff`` is the first that does not fit. It is moved to the front if that wastes less capacity.
    """

    def make_state(remaining: Column, positions: Column) -> Column:
        return F.struct(remaining.alias("left"), positions.alias("places"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = make_state(
            acc["left"] - doc["size"], F.array_append(acc["places"], doc["place"])
        )
        return F.when(doc["size"] <= acc["left"], updated).otherwise(acc)

    boundary = F.filter(candidates, lambda doc: doc["place"] == cutoff)
    others = F.filter(candidates, lambda doc: doc["place"] != cutoff)
    initial = make_state(capacity, F.array().cast("array<long>"))
    in_order, reordered = (
        F.aggregate(docs, initial, add_if_fits)
        for docs in (candidates, F.concat(boundary, others))
    )
    return F.when(reordered["left"] < in_order["left"], reordered["places"]).otherwise(
        in_order["places"]
    )


@keeps_only_result
def _allocate_copies(rows: DataFrame, flows: DataFrame, seed: int) -> DataFrame:
    """Assign each document one copy per full epoch of its pattern, then fill the remainder in seeded random order."""
    hashed = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    ordered = materialize(
        with_running_totals(hashed, ["pattern", "draw", "doc_id", "size"], "size")
    )
    allocations = materialize(
        flows.groupBy("pattern", "size")
        .agg(F.sum("words").alias("words"))
        .filter("size > 0")
        .join(ordered.groupBy("pattern").agg(F.min("before").alias("start")), "pattern")
        .select(
            "pattern",
            F.expr("words div size").alias("passes"),
            F.expr("start + words % size").alias("end"),
        )
    )
    allocated = ordered.join(allocations, "pattern", "left")
    fits = F.col("before") + F.col("size") <= F.col("end")

    cutoffs = materialize(
        allocated.filter(~fits).groupBy("pattern").agg(F.min("place").alias("cut"))
    )
    allocated = allocated.join(cutoffs, "pattern", "left")
    near_cutoff = F.abs(F.col("place") - F.col("cut")) <= MAX_FILL_CANDIDATES
    selected_positions = _greedy_fill(F.col("candidates"), F.col("room"), F.col("cut"))
    fill_docs = materialize(
        allocated.filter(near_cutoff)
        .groupBy("pattern", "cut")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "size"))),
            F.max(F.col("end") - F.col("before")),
        )
        .toDF("pattern", "cut", "candidates", "room")
        .select(
            F.explode(selected_positions).alias("place"), F.lit(True).alias("fills")
        )
    )
    copies = F.col("passes") + F.when(
        near_cutoff, F.col("fills").isNotNull()
    ).otherwise(fits).cast("long")
    return allocated.join(fill_docs, "place", "left").select(
        "doc_id",
        "text_hash",
        "sources",
        "size",
        F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
    )


def _source_membership(sources: Column) -> Column:
    names = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.when(F.size(sources) > 0, names).otherwise(F.array(F.lit(None)))


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weigher: Weigher,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Compute the number of copies of each document for a mix of ``volume`` times the corpus size.

    ``sources`` is the array of a document's source names, and ``size`` is its word or token count. A document is
    sampled at most ``max_repeats`` times, so each target is capped at that multiple of its source's size. Each word
    counts towards only one source; if overlapping sources cannot all reach their targets, ``flows`` shows each
    shortfall. Documents are never split, and a pattern's sampled size differs from its flow by less than one document.
    The result is deterministic for the same rows and seed. A single task loads all patterns of a group of overlapping
    sources, but never their documents.

    Null is a valid source and is also assigned to documents with no source. Null or negative sizes are treated as 0,
    and those documents are not sampled. Duplicate rows and rows with null IDs are treated as separate documents.
    """
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _source_membership(sources).alias("sources"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    rows = materialize(rows.withColumn("pattern", F.to_json("sources")))
    patterns = materialize(
        rows.groupBy("pattern", "sources").agg(F.sum("size").alias("size"))
    )
    by_source = patterns.withColumn("source", F.explode("sources")).groupBy("source")
    source_sizes = by_source.agg(F.sum("size").alias("source_size"))
    corpus_size = patterns.agg(F.sum("size")).first()[0] or 0
    targets = _with_targets(
        materialize(weigher(source_sizes)), volume * corpus_size, max_repeats
    )
    flows = _solve_flows(patterns, targets, max_repeats)
    return MixPlan(
        targets,
        flows.select("sources", "source", "words"),
        _allocate_copies(rows, flows, seed),
    )


def apply_mix(docs: DataFrame, sources: Column, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus by replicating each row of ``docs`` according to ``plan``, keeping the same columns.

    The plan cannot distinguish rows with the same ID, text and sources, so one of them is used for all their copies.
    """
    by_key = plan.choices.groupBy(
        F.struct("doc_id", "text_hash", "sources").alias("identity")
    )
    copy_counts = by_key.agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return replicate_rows(
        docs,
        F.struct("doc_id", F.xxhash64("text"), _source_membership(sources)),
        copy_counts,
    )
