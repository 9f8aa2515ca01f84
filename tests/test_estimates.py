"""Tests for sketches, quantiles and bootstrap intervals against exact or brute-force results."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartlens.operators import intervals
from cartlens.queries import inputs
from cartlens.queries.diagnosis import (
    approx_order_value_quantiles,
    kpi_change_intervals,
)
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.queries.monitoring import approx_period_distincts
from cartlens.queries.visitors import approx_channel_overlap
from tests.shop import make_event, create_flat_events_df, get_sql_rows


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_merged_sketches_are_within_five_percent(spark, data_dir):
    exact_rows = get_sql_rows(
        data_dir,
        "season_events",
        """
        SELECT
            grain, period_start, coalesce(channel_group, 'All'), count(*),
            count(DISTINCT session_id), count(DISTINCT user_pseudo_id),
            count(DISTINCT user_pseudo_id) FILTER (is_purchase), count(DISTINCT session_id) FILTER (is_purchase)
        FROM (
            SELECT
                *, unnest(['weekly', 'monthly', 'total']) AS grain,
                unnest([date_trunc('week', event_dt)::DATE, month, DATE '2020-11-01']) AS period_start
            FROM result
        )
        GROUP BY grain, period_start, ROLLUP (channel_group)
        """,
    )
    estimates = {
        row[:4]: row[4:] for row in approx_period_distincts(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(estimates[row[:4]], row[4:]):
            assert abs(estimate - count) <= (max(0.05 * count, 3) if count else 0), row


def test_channel_overlap_is_within_three_percent_of_the_union(spark, data_dir):
    query = "SELECT month, channel_group, user_pseudo_id FROM result WHERE user_pseudo_id IS NOT NULL"
    users = defaultdict(set)
    for month, channel, user in get_sql_rows(data_dir, "season_events", query):
        users[month, channel].add(user)

    rows = approx_channel_overlap(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*a, b[1]) for a, b in combinations(sorted(users), 2) if a[0] == b[0]
    ]
    for row in rows:
        a, b = users[row.month, row.channel_a], users[row.month, row.channel_b]
        assert row[3:] == pytest.approx(
            (len(a | b), len(a & b)), abs=max(0.03 * len(a | b), 3)
        )
        assert 0 <= row.shared_users <= row.either_users


def get_session_revenues(data_dir: str) -> list[tuple]:
    query = """
        SELECT month, bool_or(is_purchase), coalesce(sum(amount), 0) FROM result
        WHERE session_id IS NOT NULL GROUP BY month, session_id ORDER BY ALL
    """
    return get_sql_rows(data_dir, "season_events", query)


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, data_dir):
    order_values = defaultdict(list)
    for month, has_purchase, revenue in get_session_revenues(data_dir):
        order_values[month] += [revenue] * has_purchase

    rows = approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * sum(map(bool, order_values.values()))
    for row in rows:
        assert row.orders == len(order_values[row.month])
        ranks = [
            rank
            for rank, value in enumerate(order_values[row.month], start=1)
            if value == row.order_value
        ]
        assert (
            min(abs(rank - row.orders * row.percentile / 100) for rank in ranks)
            <= row.orders / 200 + 1
        )


def test_intervals_match_session_level_bootstrap(spark, data_dir):
    sessions = get_session_revenues(data_dir)
    rng = np.random.default_rng(7)

    def compute_observed_and_resampled_kpis(month) -> np.ndarray:
        outcomes, counts = np.unique(
            [row[1:] for row in sessions if row[0] == month], axis=0, return_counts=True
        )
        num_sessions = counts.sum()
        orders, revenue = (
            np.vstack(
                [counts, rng.multinomial(num_sessions, counts / num_sessions, 20_000)]
            )
            @ outcomes
        ).T
        return np.array(
            [orders / num_sessions, revenue / orders, revenue / num_sessions]
        )

    changes = compute_observed_and_resampled_kpis(
        LATEST_MONTHS.current.start
    ) - compute_observed_and_resampled_kpis(LATEST_MONTHS.previous.start)
    rows_by_metric = {
        row.metric: row for row in kpi_change_intervals(spark, data_dir).collect()
    }
    for metric, (observed, *resampled) in zip(
        ("session_cvr", "aov", "revenue_per_session"), changes
    ):
        lower, upper = np.percentile(resampled, [2.5, 97.5])
        assert rows_by_metric[metric].change == pytest.approx(observed)
        assert rows_by_metric[metric][-2:] == pytest.approx(
            (lower, upper), abs=0.1 * (upper - lower)
        )


def test_intervals_do_not_depend_on_partitioning(spark, sample_dir):
    three_partition_session = spark.newSession()
    three_partition_session.conf.set("spark.sql.adaptive.enabled", "false")
    three_partition_session.conf.set("spark.sql.shuffle.partitions", "3")
    results = [
        intervals.kpi_change_intervals(
            inputs.events(session, sample_dir, SEASON), LATEST_MONTHS
        ).collect()
        for session in (spark, three_partition_session)
    ]
    assert sorted(results[0]) == sorted(results[1])


def test_no_intervals_for_a_month_without_orders(spark):
    events_df = create_flat_events_df(
        spark,
        [
            make_event("20201201", "purchase", amount=5.0),
            make_event("20210101", "view_item"),
        ],
    )
    assert intervals.kpi_change_intervals(events_df, LATEST_MONTHS).isEmpty()
