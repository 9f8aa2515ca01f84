"""KPI, funnel and segment analytics for e-commerce clickstreams, on Apache Spark."""

from cartlens.periods import Comparison, DateRange

__all__ = ["Comparison", "DateRange"]
