"""Diagnose a monthly revenue drop from the stored marts, without reading events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlens.operators.diagnosis import revenue_drop_diagnosis
from cartlens.periods import Comparison
from cartlens.sources.marts import MartStore

DIAGNOSED_MARTS = ("monthly_kpi_mart", "monthly_funnel_mart", "daily_segment_mart")


def diagnose(marts: MartStore, months: Comparison) -> DataFrame:
    """Return the largest decline from the baseline month to the current month at each diagnosis level."""
    monthly, funnel, segments = (
        marts.read(name, months.span) for name in DIAGNOSED_MARTS
    )
    return revenue_drop_diagnosis(monthly, funnel, segments, months)
