"""Command line for the jobs. Cluster settings come from spark-submit or spark-defaults.conf."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from tarebook.catalog import get_named_queries
from tarebook.ingest import loading, upsert
from tarebook.ingest.incremental import daily_totals
from tarebook.plans import archive
from tarebook.plans.fetches import publish_last_good
from tarebook.plans.page import BadFetchError, publish_page, publish_report_from_feed
from tarebook.plans.report import Report, build_report
from tarebook.session import build_session
from tarebook.settings import DayMatch, ReportRun
from tarebook.sources.feed import KEY_PREFIX
from tarebook.sources.files import Location
from tarebook.sources.landing import (
    driver_side_listing,
    read_landed,
    read_landed_stream,
)
from tarebook.sources.layout import SHIPMENTS, lookback_partitions
from tarebook.sources.store import Store
from tarebook.sources.tables import parameter_table
from tarebook.streaming import alerts, feed, positions, state, totals
from tarebook.streaming.runner import LiveJob, read_table_stream

_CHANGES = "shipment_changes"
_POINTS = "gps_points"

# For each live table: the input that each of its inboxes receives, and how to build its job.
_STREAMING_JOBS = {
    "shipment-state": ([_CHANGES], lambda run: state.shipment_state),
    "status-board": ([_CHANGES], lambda run: totals.keep(totals.status_board(run))),
    "daily-totals": ([_CHANGES], lambda run: totals.keep(daily_totals())),
    "customer-totals": ([_CHANGES], lambda run: totals.keep(totals.customer_totals())),
    "packer-hourly": ([_CHANGES], lambda run: totals.keep(totals.packer_hourly())),
    "overstay-alerts": ([_CHANGES], lambda run: alerts.overstay_alerts),
    "truck-trips": ([_POINTS], lambda run: positions.truck_trips),
    "departure-tracking": (
        [_CHANGES, _POINTS],
        lambda run: positions.departure_tracking,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.command(args)


def _report(args: argparse.Namespace) -> None:
    """Publish the status page from a folder of landed responses."""
    paths = (args.landing, args.page)
    plants = _load_plants(args, args.landing)
    try:
        report = publish_report_from_feed(
            build_session(),
            *paths,
            _build_report_run(args),
            plants,
            args.key_prefix,
            args.strict,
        )
    except BadFetchError as error:
        raise SystemExit(str(error)) from None
    _archive_report(report, args)


def _latest(args: argparse.Namespace) -> None:
    """Take each landed response as a whole fetch, publish the latest good one and log them all."""
    paths = (args.landing, args.page)
    plants = _load_plants(args, args.landing)
    published = publish_last_good(
        build_session(), *paths, plants, args.key_prefix, _build_report_run(args)
    )
    if not published.succeeded:
        raise SystemExit("No fetch was good, so the page was left as it was")


def _publish(args: argparse.Namespace) -> None:
    """Publish the status page from the look-back partitions of a shipment store."""
    run = _build_report_run(args)
    shipments = Store(build_session(), args.store).read(
        SHIPMENTS, lookback_partitions(run)
    )
    report = build_report(shipments, run)
    publish_page(report, _load_plants(args, args.store), args.page)
    _archive_report(report, args)


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the end-of-day status of past days, skipping those already done."""
    store = Store(build_session(), args.store)
    shipments = store.spark.read.parquet(args.shipments)
    days = archive.backfill_status(
        shipments, store, args.first_day, args.last_day, args.history
    )
    print(f"Rebuilt {len(days)} days")


def _ingest(args: argparse.Namespace) -> None:
    """Append newly landed responses to a shipment store, exactly once."""
    spark = build_session()
    responses = read_landed_stream(spark, args.landing)
    store = Store(spark, args.store)
    with driver_side_listing(spark, args.landing):
        _run_streaming_job(feed.feed_ingest(responses, store, args.key_prefix), args)


def _refresh(args: argparse.Namespace) -> None:
    """Replace a shipment store's look-back window by a fresh fetch."""
    spark = build_session()
    responses = read_landed(spark, args.landing)
    store = Store(spark, args.store)
    loading.refresh_lookback(responses, store, _build_report_run(args), args.key_prefix)


def _merge(args: argparse.Namespace) -> None:
    """Merge a batch of edits into a shipment store."""
    store = Store(build_session(), args.store)
    if args.start_from and store.version == 0:
        upsert.init_merge_store(store.spark.read.parquet(args.start_from), store)
    upsert.merge_changes(store.spark.read.parquet(args.changes), store)


def _live(args: argparse.Namespace) -> None:
    """Keep a table up to date from Parquet files arriving in inboxes."""
    inputs, job_for = _STREAMING_JOBS[args.table]
    if len(args.inbox) != len(inputs):
        raise SystemExit(
            f"{args.table} needs one --inbox for each of: {', '.join(inputs)}"
        )
    spark = build_session()
    streams = [
        read_table_stream(spark, inbox, name) for inbox, name in zip(args.inbox, inputs)
    ]
    _run_streaming_job(
        job_for(_build_report_run(args))(*streams, Store(spark, args.store)), args
    )


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name]
    options = (
        {"run": _build_report_run(args)}
        if "run" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _archive_report(report: Report, args: argparse.Namespace) -> None:
    if args.archive:
        archive.sink_report(report, Store(build_session(), args.archive))


def _run_streaming_job(job: LiveJob, args: argparse.Namespace) -> None:
    if args.every:
        job.run(processingTime=args.every)
    else:
        job.catch_up()


def _parse_plant_labels(args: argparse.Namespace) -> dict[str, str]:
    entries = (entry.partition("=") for entry in args.plants)
    return {code: label for code, _, label in entries}


def _load_plants(args: argparse.Namespace, beside: str) -> DataFrame:
    """Labels as typed, else from the plant table, which by default lies beside the input."""
    spark = build_session()
    labels = _parse_plant_labels(args)
    typed = parameter_table(spark, plant=labels.keys(), typed=labels.values())
    table = args.plant_table or str(Location(spark, f"{beside}/../plants.parquet"))
    if args.plant_table or Location(spark, table).exists():
        listed = typed.join(spark.read.parquet(table), "plant", "left")
        return listed.selectExpr(
            "plant", "coalesce(nullif(typed, ''), plant_label) AS plant_label"
        )
    return typed.selectExpr("plant", "nullif(typed, '') AS plant_label")


def _build_report_run(args: argparse.Namespace) -> ReportRun:
    return ReportRun(
        args.as_of, args.history, tuple(_parse_plant_labels(args)), args.day_match
    )


def _build_parser() -> argparse.ArgumentParser:
    history = argparse.ArgumentParser(add_help=False)
    history.add_argument(
        "--history", type=int, default=ReportRun.history, help="days to look back"
    )
    run = argparse.ArgumentParser(add_help=False, parents=[history])
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    run.add_argument(
        "--plants", nargs="+", default=ReportRun.plants, metavar="CODE[=LABEL]"
    )
    run.add_argument(
        "--day-match", choices=get_args(DayMatch), default=ReportRun.day_match
    )
    fetch = argparse.ArgumentParser(add_help=False)
    fetch.add_argument(
        "--key-prefix", default=KEY_PREFIX, help="what the feed's keys start with"
    )
    page = argparse.ArgumentParser(add_help=False)
    page.add_argument(
        "--plant-table", help="labels; default: plants.parquet beside the input"
    )
    report = argparse.ArgumentParser(add_help=False, parents=[page])
    report.add_argument(
        "--archive", help="store in which to keep the typed tables by date"
    )
    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )

    parser = argparse.ArgumentParser(prog="tarebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command, *positionals: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            parents=parents,
        )
        for name in positionals:
            added.add_argument(name)
        added.set_defaults(command=command)
        return added

    whole = add(_report, "landing", "page", parents=[run, fetch, report])
    whole.add_argument(
        "--strict", action="store_true", help="on any fault, fail and keep the page"
    )
    add(_latest, "landing", "page", parents=[run, fetch, page])
    add(_publish, "store", "page", parents=[run, report])
    backfill = add(_backfill, "shipments", "store", parents=[history])
    backfill.add_argument("--first-day", type=date.fromisoformat, required=True)
    backfill.add_argument("--last-day", type=date.fromisoformat, required=True)
    add(_ingest, "landing", "store", parents=[fetch, live])
    add(_refresh, "landing", "store", parents=[run, fetch])
    merge = add(_merge, "changes", "store")
    merge.add_argument(
        "--start-from", help="shipments with which to fill a new store first"
    )
    keep = add(_live, parents=[run, live])
    keep.add_argument("table", choices=_STREAMING_JOBS)
    keep.add_argument("store")
    keep.add_argument("--inbox", action="append", required=True)
    query = add(_query, parents=[run])
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    query.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    add(_list)
    return parser
