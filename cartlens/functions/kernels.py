"""Numeric kernels with no built-in Spark equivalent. Each runs inside a task on Arrow data.

Inputs are pre-aggregated by Spark. This module is pickled by value and shipped with the tasks, so
the package need not be installed on executors. It must not import the rest of the package.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORIGINAL_SAMPLE = 0
# Sentinel column index that marks gradient entries in the output of :func:`logit_derivatives`.
GRADIENT = -1

# States whose fill-in cost (in-degree x out-degree) exceeds this are left to the dense solver.
_MAX_SPARSE_FILL = 400
_OUTCOMES_PER_BATCH = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node in its connected component, using union-find on edges (``a``, ``b``)."""
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def _eliminate_sparse_states(
    graph: dict[object, dict[object, float]],
) -> list[tuple[object, dict[object, float]]]:
    """Eliminate Markov chain states in place, lowest fill-in first, rerouting incoming transitions to their successors.

    Returns the states in elimination order, each with its transition probabilities to the states
    remaining at that point. Self-loops are dropped because they only delay absorption. No
    subtraction is used, so cycles with tiny exit probabilities lose no precision.
    """
    predecessors = defaultdict(set)
    for state, targets in graph.items():
        targets.pop(state, None)
        for target in targets:
            predecessors[target].add(state)

    def estimate_fill_in(state: object) -> int:
        return len(predecessors[state]) * len(graph[state])

    heap = sorted((estimate_fill_in(state), state) for state in graph)
    eliminated = []
    while heap and heap[0][0] <= _MAX_SPARSE_FILL:
        cost, state = heapq.heappop(heap)
        if state not in graph or cost != estimate_fill_in(state):
            continue
        total_weight = sum(graph[state].values())
        transition_probs = {
            target: weight / total_weight for target, weight in graph.pop(state).items()
        }
        eliminated.append((state, transition_probs))
        for source in sorted(predecessors[state]):
            weight = graph[source].pop(state)
            for target, prob in transition_probs.items():
                if target != source:
                    graph[source][target] = (
                        graph[source].get(target, 0.0) + weight * prob
                    )
                    predecessors[target].add(source)
        for neighbor in {*transition_probs, *predecessors.pop(state)}:
            predecessors[neighbor].discard(state)
            if neighbor in graph:
                heapq.heappush(heap, (estimate_fill_in(neighbor), neighbor))
    return eliminated


def absorption_probabilities(transitions: pa.Table, goal_event: str) -> pa.Table:
    """Compute the probability of reaching ``goal_event`` from each event, given one month's transition counts.

    Uses Gaussian elimination, so the cost is independent of path length. Sparsely connected states
    are eliminated one at a time, and the rest are solved as a dense linear system.
    Events that cannot reach the goal are treated as exits and get exactly 0.
    """
    rows = sorted(
        zip(
            *(
                transitions[name].to_pylist()
                for name in ("event_name", "next_name", "moves")
            )
        ),
        key=str,
    )
    predecessors = defaultdict(list)
    for name, next_name, _count in rows:
        predecessors[next_name].append(name)
    queue, graph = [goal_event], {}
    for next_name in queue:
        new_states = {name: {} for name in predecessors[next_name] if name not in graph}
        graph |= new_states
        queue += new_states
    for name, next_name, count in rows:
        if name in graph:
            target = (
                next_name if next_name == goal_event or next_name in graph else None
            )
            graph[name][target] = graph[name].get(target, 0.0) + count

    eliminated = _eliminate_sparse_states(graph)
    state_index = {
        name: position for position, name in enumerate([*graph, goal_event, None])
    }
    weights = np.zeros((len(graph), len(state_index)))
    for row, targets in zip(weights, graph.values()):
        row[[state_index[target] for target in targets]] = list(targets.values())
    solution = np.linalg.solve(
        np.diag(weights.sum(axis=1)) - weights[:, :-2], weights[:, -2]
    )

    absorption_probs = {
        **dict(zip(graph, solution.tolist())),
        goal_event: 1.0,
        None: 0.0,
    }
    for name, transition_probs in reversed(eliminated):
        absorption_probs[name] = sum(
            prob * absorption_probs[target] for target, prob in transition_probs.items()
        )
    event_names = list(dict.fromkeys(row[0] for row in rows))
    probs = np.clip([absorption_probs.get(name, 0.0) for name in event_names], 0, 1)
    return pa.table(
        {
            "month": pa.repeat(transitions["month"][0], len(event_names)),
            "event_name": event_names,
            "purchase_chance": probs,
        }
    )


def _sample_uniform(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of ``count`` uniform samples in [0, 1) per seed. Each row depends only on its seed."""
    hashes = (
        seeds.view(np.uint64)[:, None]
        + np.arange(count, dtype=np.uint64) * _HASH_MULTIPLIER
    )
    for shift in (30, 27):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= _HASH_MULTIPLIER
    return (hashes >> np.uint64(11)) * 2.0**-53


def _poisson_cdf_table(mean: int) -> tuple[int, np.ndarray]:
    """Return the smallest count with non-negligible probability and the truncated Poisson CDF starting there."""
    half_width = 9 * math.isqrt(mean) + 20
    min_count = max(mean - half_width, 0)
    log_weights = np.cumsum(
        np.log(mean / np.arange(min_count, mean + half_width).clip(1))
    )
    cdf = np.exp(log_weights - log_weights.max()).cumsum()
    return min_count, cdf / cdf[-1]


def poisson_totals(
    batches: Iterable[pa.RecordBatch],
    group: str,
    count: str,
    totals: Sequence[str],
    draws: int,
) -> Iterator[pa.RecordBatch]:
    """Yield this task's partial sums of ``totals`` per ``group`` for the original sample and each Poisson bootstrap draw.

    Each row represents ``count`` identical units and has its own random ``seed``. Sampling is
    vectorized across rows with the same group and count.
    """
    partial_sums: dict[object, np.ndarray] = defaultdict(
        lambda: np.zeros((len(totals), draws + 1))
    )
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by([group, count])
            .aggregate([(name, "list") for name in ("seed", *totals)])
        )
        for key, num_units, seeds, *values in zip(*grouped.columns):
            min_count, cdf = _poisson_cdf_table(num_units.as_py())
            unit_values = (
                np.array([column.values.to_numpy() for column in values])
                / num_units.as_py()
            )
            for start in range(0, len(seeds), _OUTCOMES_PER_BATCH):
                row_slice = slice(start, start + _OUTCOMES_PER_BATCH)
                sampled_counts = min_count + np.searchsorted(
                    cdf, _sample_uniform(seeds.values[row_slice].to_numpy(), draws + 1)
                )
                sampled_counts[:, ORIGINAL_SAMPLE] = num_units.as_py()
                partial_sums[key.as_py()] += unit_values[:, row_slice] @ sampled_counts
    for key, values in partial_sums.items():
        yield pa.record_batch(
            {
                group: [key] * (draws + 1),
                "draw": np.arange(draws + 1),
                **dict(zip(totals, values)),
            }
        )


def logit_derivatives(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's contribution to the gradient and Hessian of the negative log-likelihood.

    Input rows have ``trials``, ``successes`` and ``terms`` (the intercept key, then one key per factor).
    ``model`` holds the sorted keys and their coefficients. Symmetric Hessian entries are emitted only once.
    """
    keys, coefficients = model.value
    for batch in batches:
        term_indices = (
            np.searchsorted(keys, batch["terms"].flatten().to_numpy())
            .reshape(batch.num_rows, -1)
            .T
        )
        trials, successes = (
            batch[name].to_numpy().astype(float) for name in ("trials", "successes")
        )
        log_odds = coefficients[term_indices].sum(axis=0)
        p_success, p_failure = np.exp(-np.logaddexp(0, [-log_odds, log_odds]))
        residuals, weights = (
            trials - successes
        ) * p_success - successes * p_failure, trials * p_success * p_failure
        gradient_entries = [
            (indices, np.full_like(indices, GRADIENT), residuals)
            for indices in term_indices
        ]
        hessian_entries = [
            (*pair, weights) for pair in combinations_with_replacement(term_indices, 2)
        ]
        entries = pa.table(
            list(map(np.concatenate, zip(*gradient_entries, *hessian_entries))),
            ["row", "column", "value"],
        )
        partial_sums = entries.group_by(["row", "column"], use_threads=False).aggregate(
            [("value", "sum")]
        )
        yield from partial_sums.rename_columns(entries.column_names).to_batches()
