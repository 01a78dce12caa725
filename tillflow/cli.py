"""Command-line interface for running jobs, dashboard requests and predefined queries."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillflow.plans.index import discover_queries
from tillflow.reports.audience import backfill_first_visits
from tillflow.reports.periods import Periods
from tillflow.schemas import PAGE_LOG, QUARANTINE_REPAIRS, RAW_TOPIC
from tillflow.serving import responses
from tillflow.serving.dashboard import BREAKDOWNS, Dashboard
from tillflow.serving.reports import REPORTS, StoredReports
from tillflow.session import build_session
from tillflow.sources import upkeep
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.messages import KafkaCluster, MessageFiles, MessageSink
from tillflow.sources.topics import FileTopic, KafkaTopic, Topic
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.change_state import get_deleted_user_ids
from tillflow.streaming.current_orders import current_orders_table
from tillflow.streaming.daily_active import DailyActive, daily_active_table
from tillflow.streaming.job import BATCH_INTERVAL, StreamJob
from tillflow.streaming.log_split import LogSplit
from tillflow.streaming.order_wide import (
    OrderWide,
    order_wide_table,
    waiting_headers_table,
)
from tillflow.streaming.relay import relay_topic
from tillflow.streaming.warehouse import (
    CartChain,
    Chain,
    CurrentOrdersChain,
    Warehouse,
    WarehouseInputs,
)

MAX_DISPLAY_ROWS = 100

_TOPIC_OPTIONS = {"logs", "changes", "corrections", "views", "headers", "lines"}

# Parsers for the non-string parameters of predefined queries.
_PARAMETER_TYPES: dict[str, Callable[[str], object]] = {
    "periods": lambda last_day: Periods(date.fromisoformat(last_day)),
    **dict.fromkeys(["partitions", "top"], int),
    **dict.fromkeys(["day", "cutoff", "start", "as_of"], date.fromisoformat),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    for name in _TOPIC_OPTIONS & vars(options).keys():
        if location := getattr(options, name):
            setattr(options, name, topic(location, options.batch_limit))
    options.command(options)


def topic(location: str, batch_limit: int | None = None) -> Topic:
    """Create a topic from `kafka://host:port/name`, or from a path or glob of Parquet files."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), None, batch_limit)
    return FileTopic(location, batch_limit)


def create_message_sink(location: str | None) -> MessageSink | None:
    """Create a Kafka sink for `kafka://host:port`, or a file sink for a directory."""
    if not location:
        return None
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaCluster(url.netloc)
    return MessageFiles(_get_or_create_session(), location)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _split_logs(options: argparse.Namespace) -> None:
    """Split the raw log topic into errors, pages, actions, displays and starts."""
    _build_and_run_job(
        partial(LogSplit, sink=create_message_sink(options.publish)),
        options,
        options.logs,
    )


def _route_changes(options: argparse.Namespace) -> None:
    """Route the database change topic into fact topics and the dimension store."""
    job_factory = partial(ChangeRouting, sink=create_message_sink(options.publish))
    _build_and_run_job(job_factory, options, options.changes, options.routes)


def _run_daily_active(options: argparse.Namespace) -> None:
    """Maintain the daily-active table from the page view topic."""
    dimensions = Dimensions(options.users, options.provinces, options.dimension_store)
    _build_and_run_job(
        partial(DailyActive, zone=options.zone), options, options.views, dimensions
    )


def _run_order_wide(options: argparse.Namespace) -> None:
    """Maintain the wide order table from the header and line topics."""
    dimensions = Dimensions(options.users, options.provinces, options.dimension_store)
    _build_and_run_job(OrderWide, options, options.headers, options.lines, dimensions)


def _build_and_run_job(
    job_factory: Callable[..., StreamJob], options: argparse.Namespace, *inputs: object
) -> None:
    _run_job(
        job_factory(
            _get_or_create_session(), *inputs, options.output, options.progress
        ),
        options,
    )


def _run_job(job: StreamJob, options: argparse.Namespace) -> None:
    if options.catch_up:
        job.catch_up()
    else:
        with upkeep.kept_compact(job.tables()):
            job.start(options.interval).awaitTermination()


def _run_chain(chain: Chain, options: argparse.Namespace) -> None:
    if options.catch_up:
        chain.catch_up()
    else:
        with chain.running(options.interval):
            chain.spark.streams.awaitAnyTermination()


def _build_warehouse_inputs(options: argparse.Namespace) -> WarehouseInputs:
    """Build the inputs, leaving missing ones empty since commands on stored tables need few."""
    names = ("logs", "changes", "routes", "users", "provinces")
    return WarehouseInputs(*(getattr(options, name, "") for name in names))


def _run_warehouse(options: argparse.Namespace) -> None:
    """Run all four jobs, from the two raw topics to the two serving tables."""
    settings = options.output, options.progress, options.zone, options.batch_limit
    warehouse = Warehouse(
        _get_or_create_session(), _build_warehouse_inputs(options), *settings
    )
    if options.only:
        _run_job(getattr(warehouse, options.only), options)
    else:
        _run_chain(warehouse, options)


def _run_current_orders(options: argparse.Namespace) -> None:
    """Maintain the wide order table, applying updates, deletes and corrections."""
    topics = list(filter(None, [options.changes, options.corrections]))
    inputs = topics, options.routes, Dimensions(options.users, options.provinces)
    settings = options.output, options.progress, options.batch_limit
    _run_chain(
        CurrentOrdersChain(_get_or_create_session(), *inputs, *settings), options
    )


def _run_cart_outcomes(options: argparse.Namespace) -> None:
    """Track the outcome of every add-to-cart event from the two raw topics."""
    settings = options.output, options.progress, options.batch_limit
    _run_chain(
        CartChain(
            _get_or_create_session(), _build_warehouse_inputs(options), *settings
        ),
        options,
    )


def _relay_views(options: argparse.Namespace) -> None:
    """Publish the page view topic as JSON messages keyed by device."""
    target = create_message_sink(options.to), options.topic
    relay_topic(
        _get_or_create_session(),
        options.views,
        PAGE_LOG,
        *target,
        options.progress,
        "mid",
    ).awaitTermination()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_or_create_session(),
        _build_warehouse_inputs(options),
        options.output,
        progress="",
    )


def _repair(options: argparse.Namespace) -> None:
    """Replay repaired payloads of quarantined records through the log split and routing jobs."""
    warehouse = _open_warehouse(options)
    repairs_df = warehouse.spark.read.schema(QUARANTINE_REPAIRS).parquet(
        options.repairs
    )
    for topic_name, job in (
        ("app_log", warehouse.log_split),
        ("db_changes", warehouse.routing),
    ):
        job.repair(repairs_df.filter(col("topic") == topic_name))


def _compact(options: argparse.Namespace) -> None:
    """Compact the warehouse's partitions into plain Parquet and list superseded directories."""
    tables = [
        table
        for stage in _open_warehouse(options).stages
        for job in stage
        for table in job.tables()
    ]
    upkeep.compact(tables)
    _print_json({"safe_to_delete": upkeep.remove_superseded(tables)})


def _erase(options: argparse.Namespace) -> None:
    """Anonymize deleted users in the serving tables and list old directories with their data."""
    spark = _get_or_create_session()
    deleted_user_ids = get_deleted_user_ids(
        spark.read.schema(RAW_TOPIC).parquet(options.change_log)
    )
    table_factories = daily_active_table, order_wide_table, waiting_headers_table
    remaining_paths = upkeep.anonymize_users(
        [factory(spark, options.output) for factory in table_factories],
        deleted_user_ids,
    )
    _print_json({"complete": not remaining_paths, "still_to_delete": remaining_paths})


def _show_report(options: argparse.Namespace) -> None:
    """Show one of the fifteen period reports, computed from the warehouse tables."""
    snapshots = options.users, options.provinces, options.skus
    reports = StoredReports(_get_or_create_session(), options.output, *snapshots)
    report_df = reports.answer(options.report, options.date, options.days)
    for row in report_df.orderBy(*report_df.columns).toLocalIterator():
        _print_json(row.asDict())


def _build_dashboard(options: argparse.Namespace) -> Dashboard:
    orders_factory = (
        current_orders_table if getattr(options, "current", False) else order_wide_table
    )
    return Dashboard(
        *(
            factory(_get_or_create_session(), options.output)
            for factory in (daily_active_table, orders_factory)
        )
    )


def _show_active_devices(options: argparse.Namespace) -> None:
    """Show hourly active devices for a given day and the previous day."""
    _print_json(responses.active_devices(_build_dashboard(options), options.date))


def _show_spend(options: argparse.Namespace) -> None:
    """Show a day's spend on matching items by gender or age band."""
    _print_json(
        responses.spend(
            _build_dashboard(options), options.date, options.item, options.by
        )
    )


def _show_order_lines(options: argparse.Namespace) -> None:
    """Show one page of a day's matching order lines."""
    request = options.date, options.item, options.page, options.size
    _print_json(responses.order_lines(_build_dashboard(options), *request))


def _print_json(response: object) -> None:
    print(json.dumps(response, ensure_ascii=False, default=str))


def _backfill(options: argparse.Namespace) -> None:
    """Backfill daily first visits for a date range, using the given time zone's day boundaries."""
    views_df = _get_or_create_session().read.schema(PAGE_LOG).parquet(options.page_log)
    backfill_first_visits(
        views_df, options.output, options.zone, options.first_day, options.last_day
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name}({', '.join(query.parameters)}): {query.summary}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and show or save the result."""
    raw_parameters = (setting.split("=", 1) for setting in options.set)
    parameters = {
        name: _PARAMETER_TYPES.get(name, str)(value) for name, value in raw_parameters
    }
    result_df = discover_queries()[options.name].run(
        _get_or_create_session(), options.data, **parameters
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _required_option(help_text: str, arg_type: Callable[[str], object] = str) -> dict:
    return {"required": True, "type": arg_type, "help": help_text}


_OPTIONS = {
    "--logs": _required_option("the raw log topic"),
    "--changes": _required_option("the raw database change topic"),
    "--views": _required_option("the page view topic"),
    "--headers": _required_option("the order header topic"),
    "--lines": _required_option("the order line topic"),
    "--routes": _required_option("the table of routing lists"),
    "--users": _required_option("the user snapshot"),
    "--provinces": _required_option("the province snapshot"),
    "--skus": _required_option("the SKU snapshot"),
    "--corrections": {
        "help": "a raw topic of order corrections, which override the changes"
    },
    "--repairs": _required_option("the table of replacement payloads"),
    "--change-log": _required_option("the raw database changes, as a table"),
    "--publish": {
        "help": "publish messages to this folder or kafka://host:port, not stored rows"
    },
    "--to": _required_option("a folder or kafka://host:port"),
    "--topic": _required_option("the name to publish under"),
    "--current": {
        "action": "store_true",
        "help": "ask the table that current-orders keeps",
    },
    "report": {"choices": list(REPORTS)},
    "--days": {
        "type": int,
        "default": 7,
        "help": "the length of the period that ends on --date",
    },
    "--dimension-store": {"help": "the `dimensions` table that route-changes keeps"},
    "--output": _required_option("where the tables are kept"),
    "--progress": _required_option("where the position in the input is kept"),
    "--interval": {"default": BATCH_INTERVAL, "help": "the time between batches"},
    "--batch-limit": {
        "type": int,
        "help": "the most files or Kafka records to take in a batch",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "process what is waiting, then stop",
    },
    "--only": {
        "choices": ["routing", "log_split", "daily_active", "order_wide"],
        "help": "run just this job, so that each can have a process of its own",
    },
    "--date": _required_option("the day, as yyyy-mm-dd", date.fromisoformat),
    "--item": _required_option("the words that an item's name must hold"),
    "--by": {"required": True, "choices": BREAKDOWNS},
    "--page": {"type": int, "default": 1},
    "--size": {"type": int, "default": 20},
    "--page-log": _required_option("the table of page views"),
    "--zone": {
        "help": "where days are cut, such as Asia/Shanghai or +08:00; UTC by default"
    },
    "--first-day": {"type": date.fromisoformat},
    "--last-day": {"type": date.fromisoformat},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see `queries`",
    },
    "--data": _required_option("the folder of input tables"),
    "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
    "--save": {"help": "write the result to this new Parquet folder"},
}
_JOB_FLAGS = "--output --progress --interval --batch-limit --catch-up"
_RAW_INPUT_FLAGS = "--logs --changes --routes --users --provinces"
_DIMENSION_FLAGS = "--users --provinces --dimension-store"
_COMMANDS = {
    "warehouse": (_run_warehouse, f"{_RAW_INPUT_FLAGS} {_JOB_FLAGS} --zone --only"),
    "split-logs": (_split_logs, f"--logs {_JOB_FLAGS} --publish"),
    "route-changes": (_route_changes, f"--changes --routes {_JOB_FLAGS} --publish"),
    "daily-active": (
        _run_daily_active,
        f"--views {_DIMENSION_FLAGS} {_JOB_FLAGS} --zone",
    ),
    "order-wide": (
        _run_order_wide,
        f"--headers --lines {_DIMENSION_FLAGS} {_JOB_FLAGS}",
    ),
    "current-orders": (
        _run_current_orders,
        f"--changes --corrections --routes --users --provinces {_JOB_FLAGS}",
    ),
    "carts": (_run_cart_outcomes, f"{_RAW_INPUT_FLAGS} {_JOB_FLAGS}"),
    "relay-views": (_relay_views, "--views --to --topic --progress --batch-limit"),
    "repair": (_repair, "--repairs --routes --output"),
    "compact": (_compact, "--output"),
    "erase": (_erase, "--change-log --output"),
    "report": (
        _show_report,
        "report --output --users --provinces --skus --date --days",
    ),
    "active-devices": (_show_active_devices, "--output --date"),
    "spend": (_show_spend, "--output --date --item --by --current"),
    "order-lines": (
        _show_order_lines,
        "--output --date --item --page --size --current",
    ),
    "backfill": (_backfill, "--page-log --output --zone --first-day --last-day"),
    "queries": (_list_queries, ""),
    "query": (_run_query, "name --data --set --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
