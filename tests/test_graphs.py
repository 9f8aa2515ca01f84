"""Tests for connected components and purchase probabilities against brute-force results."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from cartlens.operators.components import connected_components
from cartlens.operators.journeys import purchase_probabilities
from cartlens.queries.visitors import purchase_chance_by_event
from cartlens.sources.files import ScratchDir
from tests.compare import assert_same_rows
from tests.shop import make_event, create_flat_events_df, create_df, get_sql_rows


@pytest.mark.parametrize("max_task_edges", [0, 40, 1_000])
def test_connected_components_of_chain_star_ring_and_pair(spark, max_task_edges):
    chain, leaves, ring = (
        [f"{prefix}{n:03d}" for n in range(size)]
        for prefix, size in (("c", 40), ("s", 300), ("r", 9))
    )
    edges = [
        *pairwise(chain),
        *[(leaf, "") for leaf in leaves],
        *pairwise([*ring, ring[0]]),
        ("x", "y"),
        ("y", "x"),
    ]
    Random(0).shuffle(edges)

    with ScratchDir(spark, "test") as scratch:
        labels = connected_components(
            create_df(spark, edges, "a string, b string"), scratch, max_task_edges
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in sorted(labels):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        [chain, ["", *leaves], ring, ["x", "y"]]
    )


def compute_reference_probabilities(data_dir: str) -> list[tuple]:
    """Count event transitions within sessions and compute purchase probabilities by fixed-point iteration."""
    sessions = get_sql_rows(
        data_dir,
        "season_events",
        """
        SELECT month, list(event_name ORDER BY event_timestamp, event_name) FROM result
        WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
        GROUP BY month, session_id
        """,
    )
    transitions = defaultdict(Counter)
    for month, names in sessions:
        for name, next_name in pairwise([*names, None]):
            if name == "purchase":
                break
            transitions[month, name][next_name] += 1

    probabilities = defaultdict(
        float, {(month, "purchase"): 1.0 for month, _ in transitions}
    )
    for _ in range(1_000):
        for (month, name), counts in transitions.items():
            probabilities[month, name] = (
                sum(
                    count * probabilities[month, target]
                    for target, count in counts.items()
                )
                / counts.total()
            )
    return [
        (*state, counts.total(), counts[None], probabilities[state])
        for state, counts in transitions.items()
    ]


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_purchase_probabilities_match_iterative_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        purchase_chance_by_event(spark, data_dir).collect(),
        compute_reference_probabilities(data_dir),
    )


def test_handles_self_loops_exits_and_post_purchase_events(spark):
    journeys = {
        "A": ["home", "home", "item", "purchase", "help", "purchase"],
        "B": ["home", "help"],
        "C": ["item"],
    }
    rows = [
        make_event("20201201", name, user, clock=f"{10 + hour}:00")
        for user, names in journeys.items()
        for hour, name in enumerate(names)
    ]
    actual = (
        purchase_probabilities(create_flat_events_df(spark, rows))
        .drop("month")
        .collect()
    )
    assert_same_rows(
        actual, [("home", 3, 0, 0.25), ("item", 2, 1, 0.5), ("help", 1, 1, 0.0)]
    )
    assert min(row.purchase_chance for row in actual) == 0.0


def test_solves_thousands_of_states_and_long_loops_within_time_limit(spark):
    rng = Random(1)
    names = [f"name{i}" for i in range(2_500)]
    journeys = [rng.choices(names, k=30) + ["purchase"] * (i % 2) for i in range(400)]
    journeys += [
        ["ping", "pong"] * 200 + names[:1],
        [f"step{i}" for i in range(3_000)] + ["purchase"],
    ]
    rows = [
        make_event("20201201", name, session=session_id, event_timestamp=position)
        for session_id, journey in enumerate(journeys)
        for position, name in enumerate(journey)
    ]
    start_time = time.monotonic()
    probabilities = {
        row.event_name: row.purchase_chance
        for row in purchase_probabilities(create_flat_events_df(spark, rows)).collect()
    }
    assert time.monotonic() - start_time < 60

    state_probabilities = {**probabilities, "purchase": 1.0, None: 0.0}
    successor_probabilities = defaultdict(list)
    for name, next_name in (
        transition for journey in journeys for transition in pairwise([*journey, None])
    ):
        successor_probabilities[name].append(state_probabilities[next_name])
    assert probabilities == pytest.approx(
        {
            name: sum(successor_probabilities[name])
            / len(successor_probabilities[name])
            for name in probabilities
        },
        abs=1e-12,
    )
    assert (
        probabilities["ping"] == pytest.approx(probabilities["name0"])
        and probabilities["step0"] == 1.0
    )
