"""Data quality checks on events. They report; none of them removes or repairs a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import parse_compact_date, month_start
from cartlens.functions.events import (
    NOT_SET,
    PURCHASE,
    SESSION_PARAMETER,
    TRACKED_EVENTS,
    event_param,
    has_steps,
    is_purchase,
)
from cartlens.functions.measures import coalesce_zero
from cartlens.functions.rows import explode_records
from cartlens.operators.events import (
    SESSION,
    ADDITIVE_MEASURES,
    TRAFFIC_COLUMNS,
    USER,
    filter_session_rows,
    reusable_visits,
    with_month,
)
from cartlens.periods import DateRange


def event_date_status(log: DataFrame, dates: DateRange) -> DataFrame:
    """All nested events by the state of their date. Only those ``in_range`` reach a mart or a check."""
    text, day = F.col("event_date"), F.col("day")
    status = (
        F.when(dates.contains("day"), "in_range")
        .when(
            day.isNotNull(),
            F.when(day < dates.start, "before_range").otherwise("after_range"),
        )
        .when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(r"\A[0-9]{8}\z"), "impossible")
        .otherwise("misspelled")
    )
    spellings = log.groupBy(text).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_purchase()).alias("purchase_events"),
        coalesce_zero(
            F.sum(F.when(is_purchase(), F.col("ecommerce.purchase_revenue")))
        ).alias("revenue"),
    )
    return (
        spellings.withColumn("day", parse_compact_date(text))
        .groupBy(status.alias("status"))
        .agg(
            *[F.sum(name).alias(name) for name in ADDITIVE_MEASURES],
            F.min(text).alias("example"),
        )
    )


def _count_events_where(condition: Column | bool = True) -> Column:
    """How many events meet a condition. Summed rather than counted, so that a row may stand for several."""
    return coalesce_zero(F.sum(F.when(F.lit(condition), F.col("event_count"))))


def missing_identifiers(events: DataFrame) -> DataFrame:
    """One row: how many events cannot be counted towards a user or towards a session."""
    return events.agg(
        _count_events_where().alias("events"),
        _count_events_where(F.isnull(USER)).alias("null_user_pseudo_id_events"),
        _count_events_where(F.isnull(SESSION)).alias("null_session_id_events"),
    )


def _count_distinct_transactions() -> Column:
    return F.count_distinct(F.when(is_purchase(), F.col("transaction_id"))).alias(
        "distinct_transaction_ids"
    )


def purchase_quality(events: DataFrame) -> DataFrame:
    """One row: purchase events against their transaction ids. Placeholder ids count as ids."""
    return events.agg(
        _count_events_where(is_purchase()).alias("purchase_events"),
        _count_events_where(is_purchase() & F.isnull("transaction_id")).alias(
            "purchase_events_without_transaction_id"
        ),
        _count_distinct_transactions(),
        F.sum("revenue").alias("purchase_revenue"),
    )


def transaction_totals(events: DataFrame) -> DataFrame:
    """Per transaction id, its purchase events, their revenue and their dates. Also runs on streams."""
    return (
        events.filter(is_purchase() & F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            _count_events_where().alias("purchase_event_count"),
            F.sum("revenue").alias("revenue_sum"),
            F.min("event_dt").alias("first_date"),
            F.max("event_dt").alias("last_date"),
        )
    )


def duplicate_transactions(events: DataFrame) -> DataFrame:
    """Every transaction id on more than one purchase event, the most repeated first."""
    return (
        transaction_totals(events)
        .filter(F.col("purchase_event_count") > 1)
        .select("transaction_id", "purchase_event_count", "revenue_sum")
        .orderBy(
            F.desc("purchase_event_count"), F.desc("revenue_sum"), "transaction_id"
        )
    )


def revenue_reconciliation(events: DataFrame) -> DataFrame:
    """Per month: purchase events, distinct transaction ids and revenue."""
    return (
        with_month(events)
        .groupBy("month")
        .agg(
            _count_events_where(is_purchase()).alias("purchase_events"),
            _count_distinct_transactions(),
            F.sum("revenue").alias("revenue_from_events"),
        )
    )


def session_grain(events: DataFrame) -> DataFrame:
    """Per month: events per session. Events without a session count, so a broken key inflates it."""
    return (
        with_month(events)
        .groupBy("month")
        .agg(
            F.count_distinct(SESSION).alias("sessions"),
            _count_events_where().alias("events"),
        )
        .withColumn("events_per_session", F.try_divide("events", "sessions"))
    )


def session_parameter_status(events: DataFrame) -> DataFrame:
    """Per date, why events lack a session or have an ambiguous one. Needs ``event_params`` kept."""
    keys = F.col("event_params.key")
    entries = coalesce_zero(
        F.array_size(keys) - F.array_size(F.array_remove(keys, SESSION_PARAMETER))
    )
    has_text = event_param(SESSION_PARAMETER, "string_value").isNotNull()
    status = (
        F.when(entries > 1, "repeated")
        .when(entries == 0, "absent")
        .when(
            event_param(SESSION_PARAMETER).isNull(),
            F.when(has_text, "text_only").otherwise("no_value"),
        )
        .when(F.isnull(USER), "no_user")
        .otherwise("ok")
    )
    return events.groupBy("event_dt", status.alias("status")).agg(
        F.count("*").alias("event_count"),
        F.sum("purchase_events").alias("purchase_events"),
        coalesce_zero(F.sum("revenue")).alias("revenue"),
    )


def tracking_gaps(events: DataFrame, dates: DateRange) -> DataFrame:
    """Per device, the unbroken runs of days without a tracked event or without any revenue.

    ``other_events`` tells an outage of one signal from a device that simply had no visitors.
    After the first aggregation a device has one row per day, which bounds every window here.
    """
    seen = events.groupBy("device_category", "event_dt").agg(
        F.count("*").alias("events"),
        F.bit_or("steps").alias("steps"),
        F.count_if(F.col("revenue") != 0).alias("paid_events"),
    )
    by_date = Window.partitionBy("device_category").orderBy("event_dt")
    since = F.coalesce(
        F.date_add(F.lag("event_dt").over(by_date), 1), F.lit(dates.start)
    )
    until = F.when(F.lead("event_dt").over(by_date).isNull(), dates.end).otherwise(
        F.col("event_dt")
    )
    calendar = seen.withColumn("days", F.sequence(since, until)).withColumn(
        "day", F.explode("days")
    )

    is_recorded = F.col("day") == F.col("event_dt")
    signals = {
        **{name: has_steps(name) for name in TRACKED_EVENTS},
        "revenue": F.col("paid_events") > 0,
    }
    checks = calendar.select(
        "device_category",
        "day",
        F.when(is_recorded, F.col("events")).otherwise(0).alias("events"),
        explode_records(
            {"signal": name, "is_present": is_recorded & found}
            for name, found in signals.items()
        ),
    )
    good_days_so_far = F.count_if("is_present").over(
        Window.partitionBy("device_category", "signal").orderBy("day")
    )
    return (
        checks.withColumn("run", good_days_so_far)
        .filter(~F.col("is_present"))
        .groupBy("device_category", "signal", "run")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("gap_days"),
            F.sum("events").alias("other_events"),
        )
        .drop("run")
    )


def duplicate_revenue_impact(events: DataFrame) -> DataFrame:
    """Per date, the part of reported revenue that comes from repeats of an earlier transaction.

    The original of an id is its first purchase by date, time and amount. Null, empty and
    placeholder ids identify nothing, so their purchases are never repeats. Purchases are reduced
    to one row per id and date before any are ranked, however often an id is resent.
    """
    usable_id = F.when(
        ~F.col("transaction_id").isin("", NOT_SET), F.col("transaction_id")
    )
    nulls_last = F.struct(
        F.isnull("event_timestamp"), "event_timestamp", F.isnull("revenue"), "revenue"
    )
    id_days = (
        events.filter(is_purchase())
        .groupBy(usable_id.alias("id"), F.col("event_dt").alias("date"))
        .agg(
            F.count("*").alias("purchases"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
            coalesce_zero(F.min(nulls_last)["revenue"]).alias("first_amount"),
        )
        .withColumn(
            "has_original",
            F.col("date") == F.min("date").over(Window.partitionBy("id")),
        )
    )

    def without_repeats(everything: str, original: Column) -> Column:
        return (
            F.when(F.isnull("id"), F.col(everything))
            .when(F.col("has_original"), original)
            .otherwise(0)
        )

    net_revenue = without_repeats("revenue", F.col("first_amount"))
    return id_days.groupBy("date").agg(
        F.sum("purchases").alias("purchase_events"),
        F.sum(F.col("purchases") - without_repeats("purchases", F.lit(1))).alias(
            "repeat_events"
        ),
        F.sum(without_repeats("purchases", F.lit(0))).alias("unidentified_events"),
        F.sum("revenue").alias("reported_revenue"),
        F.sum(F.col("revenue") - net_revenue).alias("repeat_revenue"),
        F.sum(net_revenue).alias("net_revenue"),
    )


def split_sessions(activity: DataFrame) -> DataFrame:
    """The sessions with several dates or segments, which summed mart rows count more than once."""
    day = F.col("event_dt")
    visits = reusable_visits(filter_session_rows(activity), ["steps", "event_count"])
    # Matching by a hash leaves a plain shuffle on both sides, so that one session's visits can be split.
    several = (
        visits.groupBy(SESSION)
        .count()
        .filter(F.col("count") > 1)
        .select(F.xxhash64(SESSION).alias("hash"))
    )
    return (
        visits.join(several, F.xxhash64(SESSION) == F.col("hash"), "left_semi")
        .groupBy(SESSION)
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct(day).alias("date_count"),
            F.count_distinct(month_start(day)).alias("month_count"),
            F.count_distinct(F.struct(*TRAFFIC_COLUMNS)).alias("segment_count"),
            F.count_distinct(F.when(has_steps(PURCHASE), day)).alias(
                "purchase_date_count"
            ),
        )
        .filter((F.col("date_count") > 1) | (F.col("segment_count") > 1))
    )


def late_event_impact(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Per date, sessions, orders and revenue as first ``reported`` and as ``restated`` with late events.

    Late steps of a session that was already counted add no session, and may or may not add an order.
    """
    is_on_time = F.col("is_on_time")
    sessions = (
        on_time.withColumn("is_on_time", F.lit(True))
        .unionByName(late.withColumn("is_on_time", F.lit(False)))
        .groupBy(SESSION, "event_dt")
        .agg(
            F.count_if(~is_on_time).alias("late_events"),
            F.bool_or(F.when(is_on_time, is_purchase())).alias("reported_purchase"),
            F.bool_or(is_purchase()).alias("restated_purchase"),
            F.sum(F.when(is_on_time, F.col("revenue"))).alias("reported_revenue"),
            F.sum("revenue").alias("restated_revenue"),
        )
    )
    figures = []
    for version in ("reported", "restated"):
        bought = F.when(F.isnotnull(SESSION), F.col(f"{version}_purchase"))
        figures += [
            F.count(bought).alias(f"{version}_sessions"),
            F.count_if(bought).alias(f"{version}_orders"),
            coalesce_zero(F.sum(f"{version}_revenue")).alias(f"{version}_revenue"),
        ]
    return sessions.groupBy(F.col("event_dt").alias("date")).agg(
        F.sum("late_events").alias("late_events"), *figures
    )
