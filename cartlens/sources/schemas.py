"""Schema definitions for the inputs and marts. All fields are nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartlens.functions.measures import KPI_COUNTS, KPI_RATIOS

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
DATE = DateType()
FLAG = BooleanType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = struct(
    event_date=TEXT,
    event_timestamp=INTEGER,
    event_name=TEXT,
    user_pseudo_id=TEXT,
    user_id=TEXT,
    event_params=ArrayType(
        struct(key=TEXT, value=struct(string_value=TEXT, int_value=INTEGER))
    ),
    device=struct(category=TEXT),
    traffic_source=struct(source=TEXT, medium=TEXT),
    ecommerce=struct(transaction_id=TEXT, purchase_revenue=REAL),
    items=ArrayType(
        struct(item_id=TEXT, item_category=TEXT, price=REAL, quantity=INTEGER)
    ),
)

LATE_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("delivered_at", TimestampType())]
)

# The event fields required by the marts. Omits items and string parameters, which make up most of the data.
CORE_EVENT_SCHEMA = struct(
    **{
        field.name: field.dataType
        for field in EVENT_SCHEMA
        if field.name not in ("user_id", "event_params", "items")
    },
    event_params=ArrayType(struct(key=TEXT, value=struct(int_value=INTEGER))),
)

VISIT_SCHEMA = struct(
    user_pseudo_id=TEXT,
    session_number=INTEGER,
    event_dt=DATE,
    device_category=TEXT,
    source=TEXT,
    medium=TEXT,
    event_timestamp=INTEGER,
    steps=IntegerType(),
    event_count=INTEGER,
    purchase_events=INTEGER,
    revenue=REAL,
)

FEED_LINE_SCHEMA = struct(line_id=INTEGER, received_at=TimestampType(), payload=TEXT)
SHOP_EXPORT_SCHEMA = struct(
    shop_id=INTEGER, daily_kpi_csv=TEXT, monthly_kpi_csv=TEXT, daily_segment_csv=TEXT
)

# Wildcard filter value in a saved view. Matches all rows.
ALL = "All"
OPERATIONS_VIEW_SCHEMA = struct(
    view_id=INTEGER,
    report_month=TEXT,
    channel_group=TEXT,
    device_category=TEXT,
    user_type=TEXT,
)
TREND_VIEW_SCHEMA = struct(
    view_id=INTEGER, report_month=TEXT, grain=TEXT, metric=TEXT, selected_date=DATE
)


@dataclass(frozen=True)
class MartSchema:
    """A mart's schema and grain (the columns that uniquely identify a row). The first grain column is the period."""

    grain: tuple[str, ...]
    schema: StructType

    @property
    def period(self) -> str:
        """Name of the date or month column."""
        return self.grain[0]

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return self.schema.fieldNames()


_KPI_FIELDS = {
    **dict.fromkeys(KPI_COUNTS, INTEGER),
    **dict.fromkeys(("revenue", *KPI_RATIOS), REAL),
}
_TRAFFIC_FIELDS = dict.fromkeys(
    ("device_category", "source", "medium", "source_medium", "channel_group"), TEXT
)
_STEP_COUNT_FIELDS = dict.fromkeys(
    ("sessions", "view_item_sessions", "add_to_cart_sessions", "checkout_sessions"),
    INTEGER,
)
_STEP_RATE_FIELDS = dict.fromkeys(
    (
        "session_to_view_rate",
        "view_to_cart_rate",
        "cart_to_checkout_rate",
        "checkout_to_purchase_rate",
    ),
    REAL,
)

MARTS = {
    "daily_kpi_mart": MartSchema(("date",), struct(date=DATE, **_KPI_FIELDS)),
    "daily_funnel_mart": MartSchema(
        ("date", "device_category", "source", "medium"),
        struct(
            date=DATE,
            **_TRAFFIC_FIELDS,
            **_STEP_COUNT_FIELDS,
            purchase_sessions=INTEGER,
            **_STEP_RATE_FIELDS,
            session_to_purchase_rate=REAL,
        ),
    ),
    "daily_segment_mart": MartSchema(
        ("date", "device_category", "source", "medium", "user_type"),
        struct(date=DATE, **_TRAFFIC_FIELDS, user_type=TEXT, **_KPI_FIELDS),
    ),
    "monthly_kpi_mart": MartSchema(("month",), struct(month=DATE, **_KPI_FIELDS)),
    "current_month_kpi_mart": MartSchema(
        ("current_month",),
        struct(
            current_month=DATE,
            comparison_month=DATE,
            revenue=REAL,
            revenue_mom_pct=REAL,
            sessions=INTEGER,
            sessions_mom_pct=REAL,
            session_cvr=REAL,
            session_cvr_mom_point=REAL,
            aov=REAL,
            aov_mom_pct=REAL,
            revenue_per_session=REAL,
            revenue_per_session_mom_pct=REAL,
            orders=INTEGER,
            orders_mom_pct=REAL,
        ),
    ),
    "monthly_funnel_mart": MartSchema(
        ("month",),
        struct(
            month=DATE,
            **_STEP_COUNT_FIELDS,
            funnel_purchase_sessions=INTEGER,
            purchase_sessions=INTEGER,
            **_STEP_RATE_FIELDS,
            funnel_completion_rate=REAL,
            session_to_purchase_rate=REAL,
            checkout_without_cart_sessions=INTEGER,
            purchase_without_checkout_sessions=INTEGER,
        ),
    ),
}

# Stored alongside the marts so that the segment mart's revenue can be restated without rounding error.
REVENUE_ACCUMULATOR = MartSchema(
    ("date", "device_category", "source", "medium", "user_type", "exponent"),
    struct(
        date=DATE,
        **dict.fromkeys(("device_category", "source", "medium", "user_type"), TEXT),
        exponent=INTEGER,
        mantissas=DecimalType(38, 0),
        amounts=INTEGER,
    ),
)
