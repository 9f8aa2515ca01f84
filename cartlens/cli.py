"""Build, validate, update and analyze e-commerce clickstream data marts."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cartlens.functions.measures import TREND_METRICS
from cartlens.operators.operations import create_operations_view
from cartlens.operators.trends import BENCHMARKS, create_trend_view
from cartlens.periods import Comparison, DateRange
from cartlens.plans import reports
from cartlens.plans.diagnosis import diagnose
from cartlens.plans.incremental import IncrementalMarts
from cartlens.plans.marts import build_marts, export_marts
from cartlens.plans.refresh import STAGES, Refresh
from cartlens.queries.catalog import all_queries
from cartlens.queries.inputs import SEASON
from cartlens.session import build_session
from cartlens.sources.event_log import EventShards, read_event_log
from cartlens.sources.feed import FeedStore
from cartlens.sources.marts import MartStore
from cartlens.sources.schemas import ALL, CORE_EVENT_SCHEMA, FEED_LINE_SCHEMA
from cartlens.streaming import alerts, ingest, marts, visitors
from cartlens.streaming.runner import read_folder_stream

_MAX_DISPLAY_ROWS = 50


def _dates(args: argparse.Namespace) -> DateRange:
    return DateRange(args.start, args.end)


def _months(args: argparse.Namespace) -> Comparison:
    return Comparison.of_months(args.month or args.end, args.compare_with)


def _read_events(args: argparse.Namespace, dates: DateRange | None = None) -> DataFrame:
    if args.layout == "table":
        return read_event_log(build_session(), args.events)
    store_cls = EventShards if args.layout == "shards" else FeedStore
    return store_cls(build_session(), args.events).scan(dates or _dates(args))


def _refresh(args: argparse.Namespace) -> None:
    """Profile, audit, build, validate and export. Reuse a run ID to resume that run."""
    refresh = Refresh(
        _read_events(args), _dates(args), _months(args), args.output, args.run_id
    )
    print("stages run:", ", ".join(refresh.run(args.through)) or "none")


def _build(args: argparse.Namespace) -> None:
    """Rebuild the six marts."""
    build_marts(_read_events(args), _dates(args), _months(args), args.output)


def _merge(args: argparse.Namespace) -> None:
    """Merge a batch of late-arriving events into existing marts."""
    job = IncrementalMarts(build_session(), args.marts)
    job.merge(_read_events(args, job.dates), args.batch_id)


def _advance(args: argparse.Namespace) -> None:
    """Extend existing marts to a later end date using nested events, feed lines or both."""
    spark = build_session()
    job = IncrementalMarts(spark, args.marts)
    events_df = (
        _read_events(args, DateRange(job.dates.start, args.end))
        if args.events
        else None
    )
    job.advance(
        args.end,
        events_df,
        spark.read.schema(FEED_LINE_SCHEMA).parquet(args.lines) if args.lines else None,
    )


def _show_results(results: Mapping[str, DataFrame]) -> None:
    for name, result_df in results.items():
        print(name)
        display_df = result_df.drop("view_id")
        display_df.orderBy(*display_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _operations(args: argparse.Namespace) -> None:
    """Show the operations report for the given month and filters, from stored marts."""
    spark = build_session()
    view = create_operations_view(
        spark, args.month, args.channel, args.device, args.user_type
    )
    _show_results(reports.operations_reports(MartStore(spark, args.marts), view))


def _trends(args: argparse.Namespace) -> None:
    """Show the trend report, from stored marts."""
    spark = build_session()
    _show_results(
        reports.trend_reports(
            MartStore(spark, args.marts),
            create_trend_view(spark, args.month, args.grain, args.metric),
        )
    )


def _range(args: argparse.Namespace) -> None:
    """Show total, monthly and daily KPIs for the given date range and filters, from stored marts."""
    spark = build_session()
    view = create_operations_view(
        spark, args.end, args.channel, args.device, args.user_type
    )
    report_df = reports.range_report(
        MartStore(spark, args.marts), view, [_dates(args)]
    ).drop("range_start", "range_end")
    _show_results(
        {
            panel: report_df.filter(report_df.panel == panel).drop("panel")
            for panel in ("total", "month", "day")
        }
    )


def _export(args: argparse.Namespace) -> None:
    """Export stored marts as CSV."""
    export_marts(MartStore(build_session(), args.marts), args.output)


def _diagnose(args: argparse.Namespace) -> None:
    """Show the largest declines in a month, from stored marts."""
    diagnose(MartStore(build_session(), args.marts), _months(args)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _shard(args: argparse.Namespace) -> None:
    """Write nested events as daily shards, overwriting the dates present in the input."""
    spark = build_session()
    EventShards(spark, args.output).store(read_event_log(spark, args.events))


def _ingest(args: argparse.Namespace) -> None:
    """Ingest JSON feed lines as they arrive in a folder."""
    spark = build_session()
    lines_df = read_folder_stream(
        spark, args.inbox, FEED_LINE_SCHEMA, args.files_per_batch
    )
    ingest.ingest_feed(
        lines_df, FeedStore(spark, args.output), args.interval
    ).awaitTermination()


# Maps each job name to its streaming function and a factory for its sink table.
_STREAMS = {
    "daily-kpis": (marts.keep_daily_kpis, MartStore),
    "monthly-funnel": (marts.keep_monthly_funnel, MartStore),
    "user-counts": (visitors.keep_user_counts, visitors.user_counts_table),
    "duplicate-transactions": (
        alerts.watch_duplicate_transactions,
        alerts.duplicate_alerts_table,
    ),
    "abandoned-checkouts": (alerts.watch_checkouts, alerts.checkouts_table),
}


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as nested events arrive in a folder."""
    spark = build_session()
    job, open_table = _STREAMS[args.job]
    events_df = read_folder_stream(
        spark, args.inbox, CORE_EVENT_SCHEMA, args.files_per_batch
    )
    job(
        events_df, _dates(args), open_table(spark, args.output), args.interval
    ).awaitTermination()


def _list(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder, and preview or save the result."""
    query = all_queries()[args.name]
    periods = {"dates": _dates(args), "months": _months(args)}
    query_kwargs = {
        name: value
        for name, value in periods.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(build_session(), args.data, **query_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _required_option(help_text: str, **kwargs: object) -> dict[str, object]:
    return {"required": True, "help": help_text, **kwargs}


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    month_kwargs = {"type": _month, "metavar": "YYYY-MM"}
    date_range_args = {
        "--start": _required_option("first day", **date_kwargs),
        "--end": _required_option("last day", **date_kwargs),
    }
    comparison_args = {
        "--month": {"help": "current month (default: that of --end)", **month_kwargs},
        "--compare-with": {
            "help": "comparison month (default: the month before)",
            **month_kwargs,
        },
    }
    events_args = {"--events": _required_option("location of the nested events")}
    output_args = {"--output": _required_option("folder to write under")}
    marts_args = {"--marts": _required_option("folder of the stored marts")}
    layout_kwargs = {
        "choices": ("table", "shards", "feed"),
        "default": "table",
        "help": "what wrote --events",
    }
    filter_args = {
        flag: {"default": ALL} for flag in ("--channel", "--device", "--user-type")
    }
    batch_args = {
        **events_args,
        "--layout": layout_kwargs,
        **date_range_args,
        **comparison_args,
        **output_args,
    }
    stream_args = {
        "--inbox": _required_option("folder in which Parquet files arrive"),
        "--interval": {"help": "such as '5 minutes' (default: stop when caught up)"},
        "--files-per-batch": {"type": int},
        **output_args,
    }
    commands = {
        _refresh: {
            **batch_args,
            "--run-id": _required_option("name of this run"),
            "--through": {
                "choices": list(STAGES),
                "default": "export",
                "help": "last stage to run",
            },
        },
        _build: batch_args,
        _merge: {
            **events_args,
            "--layout": layout_kwargs,
            **marts_args,
            "--batch-id": _required_option("name; each batch counts once"),
        },
        _advance: {
            **marts_args,
            "--end": date_range_args["--end"],
            "--events": {"help": "location of nested events"},
            "--layout": layout_kwargs,
            "--lines": {"help": "location of feed lines"},
        },
        _operations: {
            **marts_args,
            "--month": _required_option("month to show", **month_kwargs),
            **filter_args,
        },
        _trends: {
            **marts_args,
            "--month": {"help": "month to show (default: all)", **month_kwargs},
            "--grain": {"choices": list(BENCHMARKS), "default": "daily"},
            "--metric": {"choices": TREND_METRICS, "default": "revenue"},
        },
        _range: {**marts_args, **date_range_args, **filter_args},
        _export: {**marts_args, **output_args},
        _diagnose: {
            **marts_args,
            **comparison_args,
            "--month": _required_option("current month", **month_kwargs),
        },
        _shard: {**events_args, **output_args},
        _ingest: stream_args,
        _stream: {"job": {"choices": list(_STREAMS)}, **date_range_args, **stream_args},
        _list: {},
        _query: {
            "name": {"choices": list(all_queries()), "metavar": "NAME"},
            "--data": _required_option("folder of the input tables"),
            "--start": {"default": SEASON.start, **date_kwargs},
            "--end": {"default": SEASON.end, **date_kwargs},
            **comparison_args,
            "--save": {"help": "new folder to write the result to as Parquet"},
        },
    }
    parser = argparse.ArgumentParser(prog="cartlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    args.handler(args)
