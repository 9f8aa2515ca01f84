"""Visitor analytics: first-seen dates, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import week_start
from cartlens.functions.events import PURCHASE, has_steps
from cartlens.functions.measures import coalesce_zero
from cartlens.operators.components import MAX_TASK_EDGES, connected_components
from cartlens.operators.events import USER, activity_aggregates
from cartlens.sources.files import ScratchDir

_GROUP_SALT_BUCKETS = 256


def user_first_seen(activity: DataFrame) -> DataFrame:
    """Return each user's first and last seen dates, active days, and event counts as a new and returning user."""
    new_user_events = F.min_by("event_count", "event_dt")
    return (
        activity.filter(F.isnotnull(USER))
        .groupBy(USER, "event_dt")
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy(USER)
        .agg(
            F.min("event_dt").alias("first_seen_date"),
            F.max("event_dt").alias("last_seen_date"),
            F.count("*").alias("active_days"),
            new_user_events.alias("new_events"),
            (F.sum("event_count") - new_user_events).alias("returning_events"),
        )
    )


def weekly_cohorts(activity: DataFrame) -> DataFrame:
    """Compute retention, purchasers and revenue by weekly acquisition cohort and week offset."""
    user_weeks = (
        activity.filter(F.isnotnull(USER))
        .groupBy(USER, week_start("event_dt").alias("week"))
        .agg(*activity_aggregates())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER)))
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = user_weeks.groupBy("cohort_week", week_offset.alias("week_offset")).agg(
        F.count("*").alias("active_users"),
        F.count_if(has_steps(PURCHASE)).alias("purchasers"),
        coalesce_zero(F.sum("revenue")).alias("revenue"),
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_offset")
    )
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        "purchasers",
        "revenue",
    ).withColumn("return_rate", F.col("active_users") / F.col("cohort_users"))


def _build_browser_edges(sign_ins: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Link each account's browsers to its minimum browser id, forming a star graph to avoid all-pairs edges."""
    account_hubs = (
        sign_ins.filter(F.isnotnull("account"))
        .groupBy("account")
        .agg(F.min(USER).alias("a"), F.count("*").alias("browsers"))
        .filter(F.col("browsers") > 1)
    )
    # Stage the aggregate so both join sides are plain shuffles and a skewed account partition can be split.
    edges = sign_ins.join(scratch.stage(account_hubs), "account")
    return edges.select("a", F.col(USER).alias("b")).filter(F.col("a") != F.col("b"))


def _with_component_stats(members: DataFrame) -> DataFrame:
    """Add each member's component id, size and first-seen date, salting to avoid skew from large components."""
    salted = members.withColumn(
        "salt", F.pmod(F.xxhash64(USER), F.lit(_GROUP_SALT_BUCKETS))
    )
    partial_stats = salted.groupBy("component", "salt").agg(
        F.min(USER).alias("least"),
        F.count("*").alias("size"),
        F.min("first_seen").alias("earliest"),
    )
    component_window = Window.partitionBy("component")
    component_stats = partial_stats.select(
        "component",
        "salt",
        F.min("least").over(component_window).alias("group_id"),
        F.sum("size").over(component_window).alias("group_size"),
        F.min("earliest").over(component_window).alias("group_first_seen"),
    )
    return salted.join(component_stats, ["component", "salt"]).drop("component", "salt")


def linked_visitors(
    events: DataFrame, scratch: ScratchDir, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Group browser ids that are transitively connected through shared accounts.

    Requires flattened events that include ``user_id``. ``seen_before`` flags browsers that the marts
    count as new although their group was seen earlier. The result reads from ``scratch``.
    """
    sign_ins = scratch.stage(
        events.filter(F.isnotnull(USER))
        .groupBy(USER, F.nullif("user_id", F.lit("")).alias("account"))
        .agg(F.min("event_dt").alias("first_seen"))
    )
    browsers = sign_ins.groupBy(USER).agg(F.min("first_seen").alias("first_seen"))
    with ScratchDir(events.sparkSession, "graph") as graph_scratch:
        components = connected_components(
            _build_browser_edges(sign_ins, graph_scratch), graph_scratch, max_task_edges
        )
        members = scratch.stage(
            browsers.join(components.withColumnRenamed("node", USER), USER)
        )

    group_first_seen = F.coalesce("group_first_seen", "first_seen")
    return browsers.join(
        _with_component_stats(members).drop("first_seen"), USER, "left"
    ).select(
        USER,
        F.coalesce("group_id", USER).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        group_first_seen.alias("group_first_seen"),
        (group_first_seen < F.col("first_seen")).alias("seen_before"),
    )
