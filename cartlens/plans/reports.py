"""Dashboard reports served from stored marts, without reading events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartlens.functions.rows import explode_records, union_all
from cartlens.operators import operations, trends
from cartlens.periods import DateRange
from cartlens.sources.marts import MartStore

# Maps each report to the key column that identifies a row within a view.
ROW_KEYS = {
    "kpi_scorecard": "metric",
    "kpi_decomposition": "metric",
    "daily_trend": "date",
    "segment_risk": "risk_rank",
    "period_totals": None,
    "kpi_trend": "period_start",
    "period_detail": "metric",
    "weekday_seasonality": "weekday_index",
}

_KPI_MARTS = ("daily_kpi_mart", "monthly_kpi_mart", "daily_segment_mart")


def operations_reports(marts: MartStore, views: DataFrame) -> dict[str, DataFrame]:
    """Build the four panels of the operations page for each view in ``views``."""
    daily, monthly, segments = map(marts.read, _KPI_MARTS)
    context = operations.kpi_context(monthly, segments, views)
    return {
        "kpi_scorecard": operations.kpi_scorecard(context),
        "kpi_decomposition": operations.kpi_decomposition(context),
        "daily_trend": operations.daily_trend(daily, segments, views),
        "segment_risk": operations.segment_risk(segments, views),
    }


def trend_reports(marts: MartStore, views: DataFrame) -> dict[str, DataFrame]:
    """Build the four panels of the trend page for each view in ``views``."""
    daily = marts.read("daily_kpi_mart")
    panels = (
        trends.period_totals,
        trends.kpi_trend,
        trends.period_detail,
        trends.weekday_seasonality,
    )
    return {panel.__name__: panel(daily, views) for panel in panels}


def _cells(name: str, report: DataFrame) -> DataFrame:
    key_col, null_lit = ROW_KEYS[name], F.lit(None)
    cells = explode_records(
        {
            "measure": field.name,
            "value": (
                F.col(field.name)
                if isinstance(field.dataType, NumericType)
                else null_lit
            ).cast("double"),
            "text_value": (
                null_lit
                if isinstance(field.dataType, NumericType)
                else F.col(field.name)
            ).cast("string"),
        }
        for field in report.schema
        if field.name not in ("view_id", key_col)
    )
    row_key = (F.col(key_col) if key_col else null_lit).cast("string")
    return report.select(
        F.lit(name).alias("result"), "view_id", row_key.alias("row_key"), cells
    )


def to_long_format(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports into one table, with numeric values in ``value`` and all others in ``text_value``."""
    return union_all(_cells(name, report) for name, report in reports.items())


def saved_reports(
    marts: MartStore, operations_views: DataFrame, trend_views: DataFrame
) -> DataFrame:
    """Return the operations and trend reports for all saved views in long format."""
    return to_long_format(
        operations_reports(marts, operations_views) | trend_reports(marts, trend_views)
    )


def range_report(
    marts: MartStore, views: DataFrame, ranges: Sequence[DateRange]
) -> DataFrame:
    """Return total, monthly and daily KPIs per view and range, reading only mart rows within the ranges' span."""
    span = DateRange.covering(ranges)
    return operations.date_range_report(
        *(marts.read(name, span) for name in _KPI_MARTS), views, ranges
    )
