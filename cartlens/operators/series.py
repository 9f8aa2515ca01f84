"""Time series operators for mart rows, with one series per value of ``by``.

Missing dates are not filled in, so the previous period is the preceding row regardless of any gap.
A series has one row per period, which bounds the window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.functions.measures import (
    POINT_METRICS,
    TREND_METRICS,
    round_rate,
    coalesce_zero,
    step_delta,
)
from cartlens.functions.rows import explode_records

MOVING_AVERAGE_POINTS = 7


def metric_series(
    mart: DataFrame,
    by: Sequence[str] = (),
    period_col: str = "date",
    metrics: Sequence[str] = TREND_METRICS,
) -> DataFrame:
    """Unpivot a mart to the long format the other operators expect.

    The result has one ``value`` per ``metric`` and period, with nulls replaced by 0.
    """
    points = (
        {
            "metric": name,
            period_col: F.col(period_col),
            "value": coalesce_zero(name).cast("double"),
        }
        for name in metrics
    )
    return mart.select(*by, explode_records(points))


def _series_window(by: Sequence[str], period_col: str) -> WindowSpec:
    return Window.partitionBy(*by, "metric").orderBy(period_col)


def moving_average(
    series: DataFrame,
    by: Sequence[str] = (),
    period_col: str = "date",
    points: int = MOVING_AVERAGE_POINTS,
) -> DataFrame:
    """Add the trailing moving average (``ma``) and the number of rows in its window (``points``)."""
    trailing_window = _series_window(by, period_col).rowsBetween(
        1 - points, Window.currentRow
    )
    return series.withColumns(
        {
            "ma": F.avg("value").over(trailing_window),
            "points": F.count("*").over(trailing_window).cast("int"),
        }
    )


def period_delta(
    series: DataFrame, by: Sequence[str] = (), period_col: str = "date"
) -> DataFrame:
    """Return each point with its previous value and the period-over-period change.

    ``delta_kind`` describes ``delta``: ``point`` (a difference of rates), ``relative``,
    ``n/a`` (a plain difference, because the previous value is 0) or ``none`` (the first point).
    """
    window = _series_window(by, period_col)
    lagged = series.select(
        *by,
        "metric",
        period_col,
        F.lag(period_col).over(window).alias("previous_date"),
        "value",
        F.lag("value").over(window).alias("previous_value"),
    )
    metric = F.col("metric")
    previous = F.col("previous_value")
    delta_kind = (
        F.when(previous.isNull(), "none")
        .when(metric.isin(*POINT_METRICS), "point")
        .when(previous == 0, "n/a")
        .otherwise("relative")
    )
    return lagged.withColumns(
        {
            "delta": step_delta(metric, F.col("value"), previous),
            "delta_kind": delta_kind,
        }
    )


def extreme_point_aggregates(
    order_col: str, rank_value: Column, *payload_cols: str
) -> dict[str, Column]:
    """Build aggregate expressions for the ``latest``, ``high`` and ``low`` points.

    Each yields a struct containing ``order_col`` and ``payload_cols``. ``high`` and ``low`` are
    selected by ``rank_value``, with ties resolved to the earliest point.
    """
    return {
        "latest": F.max(F.struct(order_col, *payload_cols)),
        "high": F.min(
            F.struct((-rank_value).alias("rank_key"), order_col, *payload_cols)
        ),
        "low": F.min(F.struct(rank_value.alias("rank_key"), order_col, *payload_cols)),
    }


def series_extremes(
    series: DataFrame, by: Sequence[str] = (), period_col: str = "date"
) -> DataFrame:
    """Return the date and value of the latest, highest and lowest points per series and metric."""
    agg_exprs = [
        point[field].alias(f"{name}_{suffix}")
        for name, point in extreme_point_aggregates(
            period_col, round_rate("value"), "value"
        ).items()
        for field, suffix in ((period_col, "date"), ("value", "value"))
    ]
    return series.groupBy(*by, "metric").agg(*agg_exprs)
