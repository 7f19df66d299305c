"""Command-line interface for running built-in queries, directly or through ``spark-submit``."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from hitloom.catalog import get_builtin_queries
from hitloom.functions.times import TIME_UNITS
from hitloom.operators.scope import Filter
from hitloom.plans.ranking import Pages
from hitloom.sources.tables import Tables

# CLI options that set a field of a dataclass argument, keyed by the query parameter name.
_FIELDS = {
    "scope": ("websites", "sessions", "visits", "events", "start", "end", "time_zone"),
    "about": ("event", "key"),
    "outage": ("probe", "start", "end", "time_zone", "excluded_dates", "tag"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then save its result as Parquet or show its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    query = get_builtin_queries()[args.query]
    try:
        kwargs = _build_query_kwargs(query, args)
    except ValueError as exc:
        parser.error(str(exc))

    spark = SparkSession.builder.appName(f"hitloom {args.query}").getOrCreate()
    if kwargs.pop("since_reset", False):
        kwargs["scope"] = kwargs["scope"].since_resets(
            Tables(spark, args.folder).sources
        )
    result_df = query(spark, args.folder, **kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    queries = get_builtin_queries()
    query_help = [
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    ]
    parser = ArgumentParser(
        "hitloom",
        description="Run a web analytics job or report on Spark.",
        epilog="\n".join(["queries:", *query_help]),
        formatter_class=RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("query", choices=queries, metavar="QUERY", help="one of the queries below")
    add("folder", help="the folder of input tables")
    add("--output", help="the folder in which a job keeps its tables")
    add("--save", metavar="PATH", help="a new Parquet folder for the result")
    add("--websites", nargs="+", metavar="ID", help="report on these sources only")
    for entity in ("sessions", "visits", "events"):
        add(
            f"--{entity}",
            nargs="+",
            metavar="ID",
            help=f"report on these {entity} only",
        )
    add(
        "--since-reset",
        action="store_const",
        const=True,
        help="skip data from before a reset",
    )
    add(
        "--start",
        type=_instant,
        help="start of the range or history; UTC unless it has a zone",
    )
    add("--end", type=_instant, help="end of the range or history")
    add("--time-zone", help="the zone of local dates, such as Europe/Berlin")
    add(
        "--filter", nargs=3, action="append", metavar=("DIMENSION", "OPERATOR", "VALUE")
    )
    add("--event", help="the event name of a property report")
    add("--key", help="the key of a property report")
    add("--path", help="the page of a heatmap")
    add("--search", help="the text to look for in a listing")
    add(
        "--page",
        dest="pages",
        type=lambda number: Pages(int(number)),
        help="a listing's page",
    )
    add("--unit", choices=TIME_UNITS, help="the length of a series' buckets")
    add("--source", metavar="PATH", help="the folder in which a stream's files arrive")
    add(
        "--lateness",
        type=_seconds,
        metavar="SECONDS",
        help="how late a live view's hit may come",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep a live view running, such as every '10 seconds'",
    )
    add("--rules", nargs="+", choices=("gap", "token"), help="how live visits are cut")
    add(
        "--delivery",
        metavar="NAME",
        help="the name under which events are added to summaries",
    )
    add("--first", type=date.fromisoformat, help="the first day of a summarized range")
    add("--last", type=date.fromisoformat, help="the last day of a summarized range")
    add(
        "--stored-orders",
        action="store_const",
        const=True,
        help="read the revenue table",
    )
    add(
        "--comparison",
        choices=("prev", "yoy"),
        help="the period before, or the year before",
    )
    add("--currency", help="the currency of a revenue report")
    add("--now", type=_instant, help="the instant that stands for the present")
    add(
        "--secret",
        type=_read_secret,
        metavar="FILE",
        help="a file with the key for visitor ids",
    )
    add(
        "--rotation",
        choices=("day", "week", "month"),
        help="how long anonymous ids last",
    )
    add("--probe", type=_instant, help="an instant inside the outage")
    add(
        "--excluded-dates",
        nargs="*",
        type=date.fromisoformat,
        help="days of unusual traffic",
    )
    add(
        "--held-dates",
        nargs="+",
        type=date.fromisoformat,
        help="the days that a backtest hides",
    )
    add("--tag", help="the tag of imputed events")
    return parser


def _build_query_kwargs(query: Callable, args: Namespace) -> dict[str, object]:
    """Convert parsed CLI options into keyword arguments for ``query``."""
    kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
        if value is not None and name not in ("query", "folder", "save")
    }
    parameters = inspect.signature(query).parameters
    for name, fields in _FIELDS.items():
        if name in parameters:
            provided_fields = (kwargs.keys() & fields) - parameters.keys()
            overrides = {field: kwargs.pop(field) for field in provided_fields}
            kwargs[name] = replace(parameters[name].default, **overrides)
    if "scope" in kwargs:
        filters = [Filter(*parts) for parts in kwargs.pop("filter", ())]
        kwargs["scope"] = kwargs["scope"].where(*filters)
    supported = (
        {*parameters, "since_reset"} if "scope" in parameters else parameters.keys()
    )
    if unsupported := sorted(kwargs.keys() - supported):
        raise ValueError(f"{query.__name__} takes no {', '.join(unsupported)}")
    return kwargs


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _read_secret(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()
