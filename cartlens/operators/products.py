"""Product and category drill-downs. These require flattened events that retain the ``items`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import PURCHASE, has_steps, is_purchase, or_not_set
from cartlens.functions.measures import round_money, mart_ratios, coalesce_zero
from cartlens.functions.rows import enable_shuffle_reuse, explode_records
from cartlens.operators.events import (
    SEGMENT_COLUMNS,
    SESSION,
    USER,
    filter_session_rows,
    with_month,
    with_user_type,
)
from cartlens.operators.reshape import (
    SIDES,
    compare_periods,
    difference,
    mean_of_periods,
    fill_missing_with_zero,
)
from cartlens.periods import Comparison
from cartlens.sources.schemas import ALL


def category_conversion(events: DataFrame) -> DataFrame:
    """Count view sessions and purchase sessions per month and category.

    The two are counted independently, so their ratio can exceed 1.
    """
    return (
        with_month(
            filter_session_rows(
                events.filter(F.col("event_name").isin("view_item", PURCHASE))
            )
        )
        .withColumn("category", F.explode(F.array_distinct("items.item_category")))
        .groupBy(SESSION, "month", or_not_set("category").alias("item_category"))
        .agg(F.bit_or("steps").alias("steps"))
        .groupBy("month", "item_category")
        .agg(
            F.count_if(has_steps("view_item")).alias("view_sessions"),
            F.count_if(has_steps(PURCHASE)).alias("purchase_sessions"),
        )
        .withColumn(
            "view_to_purchase_rate", F.try_divide("purchase_sessions", "view_sessions")
        )
    )


def _category_visits(events: DataFrame, months: Comparison) -> DataFrame:
    """Aggregate the ``steps`` bitmask per session, date, segment and category.

    Out-of-scope events are reduced to their user and date, so the user type can be derived from the same scan.
    """
    is_view_or_purchase = F.col("event_name").isin("view_item", PURCHASE)
    is_in_scope = (
        is_view_or_purchase & F.isnotnull(SESSION) & months.span.contains("event_dt")
    )
    visit_keys = [
        F.when(is_in_scope, F.col(name)).alias(name)
        for name in (SESSION, "device_category", "channel_group")
    ]
    categories = F.posexplode_outer(
        F.when(is_in_scope, F.array_distinct("items.item_category"))
    )
    category = F.when(F.isnotnull("place"), or_not_set("category")).alias(
        "item_category"
    )
    visits = enable_shuffle_reuse(
        events.select(
            USER,
            "event_dt",
            "steps",
            *visit_keys,
            categories.alias("place", "category"),
        )
        .groupBy(
            USER, "event_dt", SESSION, "device_category", "channel_group", category
        )
        .agg(F.bit_or("steps").alias("steps"))
    )
    return with_user_type(visits.filter(F.isnotnull("item_category")), visits)


def category_cvr_change(events: DataFrame, months: Comparison) -> DataFrame:
    """Compute the change in each category's view-to-purchase rate, overall and by device, channel and user type.

    ``order_impact`` is the change times the current view sessions, and ``problem_rank`` ranks the
    losses within each breakdown. ``events`` must cover the full date range used to identify new users.
    """
    keys = ["item_category", "breakdown", "segment"]
    measures = {"view_sessions": "view_item", "purchase_sessions": PURCHASE}
    breakdown_rows = explode_records(
        [
            {"breakdown": "all", "segment": None},
            *[{"breakdown": name, "segment": F.col(name)} for name in SEGMENT_COLUMNS],
        ]
    )
    sessions = (
        with_month(_category_visits(events, months))
        .select(SESSION, "month", "item_category", "steps", breakdown_rows)
        .groupBy(SESSION, "month", *keys)
        .agg(
            *[
                F.max(has_steps(step).cast("int")).alias(name)
                for name, step in measures.items()
            ]
        )
    )
    rates = {
        f"{period}_cvr": (f"{period}_purchase_sessions", f"{period}_view_sessions")
        for period in SIDES
    }
    impact = round_money("order_impact")
    rank_window = Window.partitionBy("breakdown").orderBy(
        impact.asc_nulls_last(), "item_category", "segment"
    )
    return (
        fill_missing_with_zero(
            compare_periods(sessions, "month", months, list(measures), keys),
            list(measures),
        )
        .select(*keys, *[f"{period}_{name}" for period in SIDES for name in measures])
        .withColumns(mart_ratios(rates))
        .withColumn("point_change", difference("cvr"))
        .withColumn(
            "order_impact", F.col("point_change") * F.col("current_view_sessions")
        )
        .withColumn(
            "problem_rank", F.when(impact < 0, F.row_number().over(rank_window))
        )
    )


def _sum_priced_items(item_expr: str) -> Column:
    """Sum a SQL expression over the items with a non-null price and quantity."""
    priced_items = (
        "filter(items, item -> item.price IS NOT NULL AND item.quantity IS NOT NULL)"
    )
    return coalesce_zero(
        F.expr(f"aggregate({priced_items}, 0D, (total, item) -> total + {item_expr})")
    )


def order_value_drivers(events: DataFrame, months: Comparison) -> DataFrame:
    """Decompose the change in average order value into four additive effects, per channel and for ``All``.

    Two reflect what was purchased: units per order and unit price. Two explain the gap between item
    value and the recorded amount: purchases without an amount, and discounts, fees or errors on the rest.
    Only channels with orders in both months are included.
    """
    amount = coalesce_zero("revenue")
    discrepancy = amount - F.col("item_value")
    measures = {
        "amount": amount,
        "units": _sum_priced_items("item.quantity"),
        "item_value": F.col("item_value"),
        "missing_amount": F.when(amount == 0, discrepancy).otherwise(0.0),
        "adjustment": F.when(amount != 0, discrepancy).otherwise(0.0),
    }
    sessions = (
        with_month(events.filter(is_purchase()))
        .withColumn("item_value", _sum_priced_items("item.price * item.quantity"))
        .withColumns(measures)
        .withColumn("channel_group", F.explode(F.array("channel_group", F.lit(ALL))))
        .groupBy(SESSION, "month", "channel_group")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("orders", F.isnotnull(SESSION).cast("int"))
    )
    ratios = {
        "aov": ("amount", "orders"),
        "basket": ("units", "orders"),
        "unit_value": ("item_value", "units"),
        "missing_per_order": ("missing_amount", "orders"),
        "adjustment_per_order": ("adjustment", "orders"),
    }
    period_ratios = {
        f"{period}_{name}": (f"{period}_{a}", f"{period}_{b}")
        for name, (a, b) in ratios.items()
        for period in SIDES
    }
    return (
        compare_periods(
            sessions, "month", months, [*measures, "orders"], ["channel_group"]
        )
        .filter((F.col("previous_orders") > 0) & (F.col("current_orders") > 0))
        .withColumns(mart_ratios(period_ratios))
        .select(
            "channel_group",
            "previous_aov",
            "current_aov",
            (difference("basket") * mean_of_periods("unit_value")).alias(
                "basket_effect"
            ),
            (difference("unit_value") * mean_of_periods("basket")).alias(
                "unit_value_effect"
            ),
            difference("missing_per_order").alias("missing_amount_effect"),
            difference("adjustment_per_order").alias("adjustment_effect"),
        )
    )


def product_revenue_losses(
    events: DataFrame, months: Comparison, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products per category with the largest drop in revenue (price times quantity).

    Spark applies the rank limit within each task before the window shuffle, so this scales to
    any number of products per category.
    """
    purchased_items = (
        events.filter(is_purchase())
        .select("event_dt", F.inline("items"))
        .filter(F.isnotnull("item_id"))
        .withColumns(
            {
                "item_category": or_not_set("item_category"),
                "revenue": F.col("price") * F.col("quantity"),
            }
        )
    )
    comparison = compare_periods(
        purchased_items, "event_dt", months, ["revenue"], ["item_category", "item_id"]
    )
    rank_window = Window.partitionBy("item_category").orderBy(
        round_money("loss"), "item_id"
    )
    return (
        fill_missing_with_zero(comparison, ["revenue"])
        .withColumn("loss", difference("revenue"))
        .filter(round_money("loss") < 0)
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
        .select(
            "item_category",
            "loss_rank",
            "item_id",
            "previous_revenue",
            "current_revenue",
            "loss",
        )
    )
