"""Test the logistic regression models and forecast for convergence, holdout accuracy and data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.operators.conversion_models import score_purchase_propensity
from cartlens.operators.logit import fit_logit, with_score
from cartlens.operators.monitoring import forecast_sessions
from cartlens.periods import DateRange
from cartlens.queries import inputs
from cartlens.queries.diagnosis import conversion_driver_model
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.queries.monitoring import daily_sessions_forecast
from cartlens.queries.visitors import session_purchase_propensity
from cartlens.sources.files import ScratchDir
from tests.compare import assert_same_rows
from tests.shop import create_df, get_sql_rows

CELL_SCHEMA = "a string, b string, trials long, successes long"
COMMON_CELLS = [("x", "p", 900, 90), ("x", None, 400, 10), (None, "p", 300, 60)]
RARE_CELLS = [("", "", 5, 0), ("y", "", 2, 2), ("z", "q", 0, 0)]
CELLS = COMMON_CELLS + RARE_CELLS


def compute_max_gradient(cells, factors, coefficients) -> float:
    """Return the largest absolute gradient component of the regularized loss, normalized by each term's trial count."""
    gradient = defaultdict(float)
    trial_counts = Counter()
    for *values, trials, successes in cells:
        terms = [("intercept", None), *zip(factors, values)] if trials else []
        probability = 1 / (1 + math.exp(-sum(coefficients[term] for term in terms)))
        for term in terms:
            gradient[term] += trials * probability - successes
            trial_counts[term] += trials
    assert gradient.keys() == coefficients.keys()
    return max(
        abs(gradient[term] + (term[0] != "intercept") * value) / trial_counts[term]
        for term, value in coefficients.items()
    )


def fit_coefficients(spark, cells) -> dict:
    with ScratchDir(spark, "test") as scratch:
        model_df = fit_logit(create_df(spark, cells, CELL_SCHEMA), ["a", "b"], scratch)
        return {
            (row.dimension, row.value): row.coefficient for row in model_df.collect()
        }


def test_fit_converges_with_trillions_of_trials(spark):
    cells = [
        (a, b, trials * 10**10, successes * 10**10)
        for a, b, trials, successes in COMMON_CELLS
    ] + RARE_CELLS
    coefficients = fit_coefficients(spark, cells)
    assert compute_max_gradient(cells, "ab", coefficients) < 1e-9
    for factor in "ab":
        assert sum(
            value for term, value in coefficients.items() if term[0] == factor
        ) == pytest.approx(0, abs=1e-9)


def test_fit_converges_with_thousands_of_terms_and_billions_of_trials(spark):
    rng, cells = Random(1), []
    for a_value in range(2_500):
        for b_value in rng.sample(range(30), 3):
            trials = 10 ** rng.randint(0, 10)
            cells.append(
                (
                    str(a_value),
                    str(b_value),
                    trials,
                    int(trials * rng.choice([0, 0.001, 0.02, 0.3, 1])),
                )
            )
    coefficients = fit_coefficients(spark, cells + CELLS)
    assert compute_max_gradient(cells + CELLS, "ab", coefficients) < 1e-9


def test_fit_returns_empty_model_for_single_class_data(spark):
    assert (
        fit_coefficients(spark, [("x", "p", 3, 0)])
        == fit_coefficients(spark, [("x", "p", 3, 3)])
        == {}
    )


def test_unseen_categories_do_not_contribute_to_score(spark):
    coefficients = [("intercept", None, -1.0), ("a", None, 1.0)]
    model_df = create_df(
        spark, coefficients, "dimension string, value string, coefficient double"
    )
    scored_df = with_score(
        create_df(spark, [(None,), ("unseen",)], "a string"), model_df, ["a"]
    )
    assert dict(scored_df.collect()) == pytest.approx(
        {None: 0.5, "unseen": 1 / (1 + math.e)}
    )


def get_sessions(data_dir: str) -> list[tuple]:
    query = """
        SELECT session_id, min(event_dt), bool_or(is_purchase) FROM result WHERE session_id IS NOT NULL GROUP BY 1
    """
    return get_sql_rows(data_dir, "season_events", query)


def test_propensity_auc_and_calibration_on_holdout_month(spark, large_sample_dir):
    scored_df = session_purchase_propensity(spark, large_sample_dir)
    scores = pd.DataFrame(scored_df.collect(), columns=scored_df.columns)
    n_pos = scores.purchased.sum()
    n_neg = (~scores.purchased).sum()
    auc = (scores.score.rank()[scores.purchased].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.62

    train_labels = [
        purchased
        for _, start_date, purchased in get_sessions(large_sample_dir)
        if start_date.year == 2020
    ]
    assert 0.7 <= scores.score.mean() / (sum(train_labels) / len(train_labels)) <= 1.4


def test_propensity_scores_every_session_without_label_leakage(spark, messy_dir):
    is_last_day = F.col("start_date") == SEASON.end
    events_df = inputs.events(spark, messy_dir, SEASON)
    masked_df = events_df.withColumn(
        "steps", F.when(F.col("event_dt") == SEASON.end, 0).otherwise(F.col("steps"))
    )
    with ScratchDir(spark, "test") as scratch:
        scored_df, rescored_df = (
            score_purchase_propensity(df, LATEST_MONTHS.current, scratch)
            for df in (events_df, masked_df)
        )
        assert_same_rows(
            scored_df.drop("score").collect(),
            [row for row in get_sessions(messy_dir) if row[1].year == 2021],
        )
        assert scored_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
        assert not scored_df.where(is_last_day & F.col("purchased")).isEmpty()
        assert_same_rows(
            *[df.drop("purchased").collect() for df in (scored_df, rescored_df)]
        )


def test_forecast_learns_weekly_seasonality_and_ignores_outage_and_future_data(spark):
    history = DateRange.ending(date(2021, 1, 17), 56)
    sessions_by_weekday = [1100, 1100, 1050, 1000, 1000, 850, 900]
    rows = [
        ("Email", day, sessions_by_weekday[day.weekday()])
        for day in history.days()
        if day != date(2021, 1, 13)
    ]
    rows += [("Direct", history.start, 0)]
    future_rows = [
        ("Email", history.end + timedelta(2), 10**6),
        ("Other", history.end + timedelta(1), 5),
    ]
    mart_df = create_df(
        spark, rows + future_rows, "channel_group string, date date, sessions long"
    )
    forecast = forecast_sessions(mart_df, history).collect()

    assert Counter(row.channel_group for row in forecast) == {"Email": 14, "Direct": 14}
    for row in forecast:
        expected = (
            sessions_by_weekday[row.date.weekday()]
            if row.channel_group == "Email"
            else 0
        )
        assert row.forecast_sessions == pytest.approx(expected, rel=0.07)
