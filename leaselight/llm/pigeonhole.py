"""Hamming-distance similarity self-join over 64-bit fingerprints.

This follows Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m
partitions and assign each a threshold of at least -1. By the pigeonhole principle, if the
thresholds sum to radius - m + 1, any two fingerprints within the radius are within the threshold in
some partition. Thresholds are chosen per fingerprint to minimize the expected candidate count:
partitions where its value is common are skipped, and the others get higher thresholds. Estimates
affect only the cost; the result is always exact. Probes are batched to reduce the shuffle size; see
``probe_routes``.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from leaselight.llm.arrays import (
    HashSet,
    unpack_bits,
    group_by_key,
    batch_by_pair_count,
    iter_range_batches,
)
from leaselight.llm.groups import UnionFind
from leaselight.llm.probe_routes import (
    ADDRESS_ROWS,
    ProbeRoute,
    Routes,
    hamming_ball_size,
    bit_mask,
    errands,
)
from leaselight.llm.words import mixed
from leaselight.llm.workers import aggregate_counts
from leaselight.operators.skew import skew_join

# Approximate sample size for choosing the bit partitions. Candidate estimates use all fingerprints.
FIT_SAMPLE_SIZE = 50_000

# Approximate cost of shuffling a row and probing a bucket in memory, relative to one candidate.
ROW_COST = 100
PROBE_COST = 2

# An address is sliced if its row count exceeds both this and twice the count expected without skew.
SLICE_ROWS = 500

# Approximate number of rows a task processes at a time.
CELL_ROWS = 200_000

_HISTOGRAM_BITS = 13


def correlated_partitions(bits: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Split the 64 bits into evenly sized partitions, greedily grouping the most correlated bits.

    This confines skew to a few partitions, which a fingerprint's search can then skip.
    """
    centred = bits.astype(np.float32) - bits.mean(axis=0, dtype=np.float32)
    covariance = centred.T @ centred
    scale = np.sqrt(covariance.diagonal()) + 1e-6
    abs_corr = np.abs(covariance) / np.outer(scale, scale)
    unassigned, partitions = list(range(64)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        selected = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _distance_distribution(counts: np.ndarray, width: int, radius: int) -> np.ndarray:
    """Return ``probs[d, v]``, the fraction of counted values at Hamming distance ``d`` of ``v``."""
    probs = np.zeros((radius + 1, 1 << width), np.float32)
    probs[0] = counts[: 1 << width] / counts.sum()
    for bit in range(width):
        probs[1:] += probs[:-1, np.arange(1 << width) ^ (1 << bit)]
    return probs


def _convolve_distributions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the distribution of the sum of two independent distances."""
    return np.stack(
        [(left[: d + 1] * right[d::-1]).sum(axis=0) for d in range(len(left))]
    )


def find_optimal_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each fingerprint's optimal partition thresholds and their cost by dynamic programming.

    ``costs[p, u, f]`` is the cost of threshold ``u - 1`` in partition ``p`` for fingerprint ``f``.
    A fingerprint's ``u`` values must sum to the maximum ``u``, which is the radius plus 1.
    """
    min_costs, backpointers, indices = costs[0], [], np.arange(costs.shape[2])
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(len(cost))
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(indices), len(min_costs) - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1, min_costs[-1]


class SearchPlan:
    """A bit partitioning with histograms for estimating candidate counts. About 1 MB.

    Wide partitions are estimated from narrow sub-partitions, which are assumed to be independent.
    """

    def __init__(
        self, sample: np.ndarray, population: int, radius: int, n_partitions: int
    ):
        bits = unpack_bits(sample)
        self.radius, self.population = radius, population
        self.partitions = correlated_partitions(bits, n_partitions)
        self.parts = [
            np.array_split(p, ceil(len(p) / _HISTOGRAM_BITS)) for p in self.partitions
        ]
        self.estimate_from(self.histograms(sample))
        typical_threshold = radius // n_partitions
        self.routes = [
            Routes.cheapest(p, population, typical_threshold) for p in self.partitions
        ]
        threshold_range = range(-1, radius + 1)
        n_rows = np.array(
            [[routes.n_rows(t) for t in threshold_range] for routes in self.routes],
            float,
        )
        n_probes = np.array(
            [
                [hamming_ball_size(len(p), t) for t in threshold_range]
                for p in self.partitions
            ]
        )
        self._overheads = ROW_COST * n_rows + PROBE_COST * n_probes
        thresholds, cost = find_optimal_thresholds(self._costs(bits))
        self.mean_cost = cost.mean()
        self.mean_rows = (
            np.take_along_axis(n_rows, thresholds + 1, axis=1).sum(axis=0).mean()
        )
        rows_per_address = population >> min(routes.width for routes in self.routes)
        self.slice_rows = max(SLICE_ROWS, 2 * min(rows_per_address, ADDRESS_ROWS))

    @classmethod
    def cheapest(cls, sample: np.ndarray, population: int, radius: int) -> "SearchPlan":
        """Return the plan whose partition count minimizes estimated cost for this corpus size."""
        plans = (
            cls(sample, population, radius, count)
            for count in range(2, min(radius, 7) + 2)
        )
        return min(plans, key=lambda plan: plan.mean_cost)

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a histogram of the fingerprints' values in each sub-partition."""
        bits = unpack_bits(fingerprints)
        projections = (
            _project_bits(bits, part) for parts in self.parts for part in parts
        )
        return np.stack(
            [
                np.bincount(values, minlength=1 << _HISTOGRAM_BITS)
                for values in projections
            ]
        )

    def estimate_from(self, histograms: np.ndarray) -> None:
        counts = iter(histograms)
        self.shares = [
            [
                (part, _distance_distribution(next(counts), len(part), self.radius))
                for part in parts
            ]
            for parts in self.parts
        ]

    def _costs(self, bits: np.ndarray) -> np.ndarray:
        costs = np.repeat(self._overheads[:, :, None], len(bits), axis=2)
        for cost, parts in zip(costs, self.shares):
            probs = reduce(
                _convolve_distributions,
                (table[:, _project_bits(bits, part)] for part, table in parts),
            )
            cost[1:] += self.population * probs.cumsum(axis=0)
        return costs

    def rows(self, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per fingerprint and probe route, keyed by ``address``."""
        thresholds, _ = find_optimal_thresholds(self._costs(unpack_bits(nodes)))
        for partition, routes in enumerate(self.routes):
            for threshold, group_nodes in group_by_key(thresholds[partition], nodes):
                route_keys = [
                    (probe.route, probe.detour) for probe in errands(routes, threshold)
                ]
                masks, detours = np.array(route_keys, np.uint64).T
                codes = (
                    np.arange(len(route_keys)) << 16 | (threshold + 1) << 8 | partition
                )
                for batch in batch_by_pair_count(group_nodes, len(route_keys)):
                    addresses = (
                        mixed((batch.view(np.uint64)[:, None] & masks) ^ detours)
                        + masks
                    )
                    yield pa.record_batch(
                        {
                            "address": addresses.ravel().view(np.int64),
                            "node": batch.repeat(len(route_keys)),
                            "errand": np.tile(codes, len(batch)),
                        }
                    )

    def errand(self, code: int) -> tuple[np.uint64, ProbeRoute]:
        """Decode a row's ``errand`` code into its partition bit mask and probe route."""
        routes = self.routes[code & 0xFF]
        threshold = (code >> 8 & 0xFF) - 1
        return np.uint64(bit_mask(routes.bits)), errands(routes, threshold)[code >> 16]


def _tile_skewed_buckets(probes: DataFrame, slice_rows: int) -> DataFrame:
    """Split skewed addresses into slices and assign a ``tile`` to each slice pair of an address.

    The two slices have ``side`` 1 and -1. Self-paired slices and unsplit addresses have 0.
    """
    slice_counts = probes.groupBy("address").agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    sliced = skew_join(
        probes, slice_counts.filter("n_slices > 1"), ["address"], "node", how="left"
    )
    return sliced.selectExpr(
        "*",
        "pmod(hash(node), nvl(n_slices, 1)) AS own",
        "explode(sequence(0, nvl(n_slices, 1) - 1)) AS other",
    ).selectExpr(
        "xxhash64(address, least(own, other), greatest(own, other)) AS tile",
        "tinyint(sign(own - other)) AS side",
        "node",
        "errand",
    )


def _candidates(
    cell: pa.Table, plan: SearchPlan
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices pairing probes with matching index entries on the tile's opposite side."""
    tiles, sides, nodes, codes = (
        cell[n].to_numpy() for n in ("tile", "side", "node", "errand")
    )
    probe_groups = [
        (*plan.errand(code), rows)
        for code, rows in group_by_key(codes, np.arange(len(cell)))
    ]
    buckets = nodes.astype(np.uint64)
    is_entry = np.zeros(len(cell), bool)
    for partition_mask, probe, rows in probe_groups:
        buckets[rows] &= partition_mask
        is_entry[rows] = not probe.detour
    build_keys, probe_keys = (
        mixed((tiles + side).view(np.uint64)) ^ buckets for side in (sides, -sides)
    )

    keys = mixed(build_keys[is_entry])
    sort_order = np.argsort(keys)
    key_set = HashSet(keys)
    entries = np.flatnonzero(is_entry)[sort_order]
    bounds = np.append(np.searchsorted(keys[sort_order], key_set.values), len(keys))
    for _, probe, rows in probe_groups:
        for batch in batch_by_pair_count(rows, len(probe.flips)):
            hits, bucket_ids = key_set.find(
                mixed(probe_keys[batch, None] ^ probe.flips).ravel()
            )
            probe_rows = batch[hits // len(probe.flips)]
            for hit, entry in iter_range_batches(
                bounds[bucket_ids], bounds[bucket_ids + 1]
            ):
                yield probe_rows[hit], entries[entry]


def _verify_candidates(cell: pa.Table, plan: SearchPlan) -> pa.Table:
    """Filter candidates by Hamming distance and link each node to its connected component root."""
    fingerprints = cell["node"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    union_find = UnionFind(len(nodes))
    for left, right in _candidates(cell, plan):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= plan.radius
        )
        union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
    has_parent = union_find.root != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[has_parent], "neighbour": nodes[union_find.root[has_parent]]}
    )


def hamming_links(
    fingerprints: DataFrame,
    radius: int,
    n_partitions: int | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges connecting fingerprints within ``radius``.

    The edges form the same connected components as the full set of matching pairs.

    Args:
        fingerprints: Distinct fingerprints in the ``node`` column. Should be cheap to rescan.
        n_partitions: Number of bit partitions, at least 2. Defaults to the cheapest for the corpus.
        slice_rows: Row count above which an address is split across tasks. Defaults to the plan's.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("node")
    population = fingerprints.count()
    if population < 2 or radius == 0:
        return fingerprints.selectExpr("node", "node AS neighbour").limit(0)
    fraction = min(1.0, FIT_SAMPLE_SIZE / population)
    sample = fingerprints.sample(fraction, seed=0).toArrow()["node"].to_numpy()
    if n_partitions:
        plan = SearchPlan(sample, population, radius, n_partitions)
    else:
        plan = SearchPlan.cheapest(sample, population, radius)
    shape = plan.histograms(sample).shape
    plan.estimate_from(
        aggregate_counts(
            fingerprints, lambda batch: plan.histograms(batch["node"].to_numpy()), shape
        )
    )
    broadcast_plan = spark.sparkContext.broadcast(plan)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_plan.value.rows(batch["node"].to_numpy())

    probes = fingerprints.mapInArrow(
        generate_probes, "address long, node long, errand long"
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cells = max(8 * shuffle_partitions, ceil(population * plan.mean_rows / CELL_ROWS))
    return (
        _tile_skewed_buckets(probes, slice_rows or plan.slice_rows)
        .groupBy(pmod("tile", lit(n_cells)))
        .applyInArrow(
            lambda cell: _verify_candidates(cell, broadcast_plan.value),
            "node long, neighbour long",
        )
    )
