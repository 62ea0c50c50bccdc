"""CLI argument parsing. A command's docstring is its help text, and any DataFrame it returns is its output."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime

import daylake
from daylake.cli import inspection, loads, streams, upkeep
from daylake.cli.reports import REPORTS
from daylake.feeds import ADJUSTMENTS, FEED_TABLES
from daylake.maintenance.compaction import ROWS_PER_FILE
from daylake.plans.month_split import TRIPS

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    root_parser = ArgumentParser(prog="daylake", description=daylake.__doc__)
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: Callable, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        for add_options in (*option_adders, _add_general_args):
            add_options(parser)
        return parser

    for add_commands in (
        _add_load_commands,
        _add_stream_commands,
        _add_maintenance_commands,
        _add_inspection_commands,
    ):
        add_commands(add)
    return root_parser


def _add_load_commands(add: AddCommand) -> None:
    daily = add(
        "daily", loads.daily, _add_store_args, _add_config_args, _add_source_args, _days
    )
    daily.add_argument(
        "--feeds", help="comma-separated feeds, instead of the scheduled ones"
    )
    daily.add_argument(
        "--force", action="store_true", help="reload days that are stored already"
    )
    daily.add_argument(
        "--days-per-pass", type=int, help="store at most this many days at a time"
    )
    daily.add_argument(
        "--plan", action="store_true", help="only show what the run would do"
    )

    append = add(
        "append", loads.append, _add_store_args, _add_config_args, _add_source_args
    )
    append.add_argument(
        "--blocks", required=True, help="date blocks: a .json file or a Parquet table"
    )

    materialize = add(
        "materialize",
        loads.materialize,
        _add_store_args,
        _add_config_args,
        _add_source_args,
        _add_month_args,
    )
    materialize.add_argument(
        "--metadata", required=True, help="folder with the catalog and registry tables"
    )

    add("copy", loads.copy, _add_feed_args, _add_source_args)
    add("validate", loads.validate, _add_feed_args, _add_source_args, _days)
    add("deliveries", loads.deliveries, _add_feed_args, _add_source_args, _days)

    split = add("split", loads.split, _add_store_args, _add_month_args)
    split.add_argument("trips", help="Parquet file or folder of trips")
    split.add_argument("--prefix", default=TRIPS, help="start of the day tables' names")

    folder = add("folder", loads.folder, _add_store_args)
    folder.add_argument("path", help="the folder")
    folder.add_argument("--format", default="parquet", help="parquet, csv or text")
    folder.add_argument(
        "--delimiter", default=",", help="field delimiter of text files"
    )
    folder.add_argument(
        "--no-header", action="store_true", help="text files have no header line"
    )
    folder.add_argument(
        "--register-only",
        action="store_true",
        help="create no view; takes effect with --confirm",
    )
    folder.add_argument(
        "--confirm", action="store_true", help="really register in --register-only mode"
    )

    add("summarize", loads.summarize, _add_store_args, _add_data_args, _days)


def _add_stream_commands(add: AddCommand) -> None:
    add(
        "stream", streams.feed_days, _add_feed_args, _add_source_args, _add_landing_args
    )
    add(
        "stream-messages",
        streams.messages,
        _add_feed_args,
        _add_source_args,
        _add_landing_args,
    )
    add(
        "stream-charges",
        streams.charges,
        _add_feed_args,
        _add_source_args,
        _add_landing_args,
    )
    add(
        "stream-balances",
        streams.balances,
        _add_feed_args,
        _add_source_args,
        _add_landing_args,
    )

    stale_days = add(
        "stream-stale-days", streams.stale_days, _add_store_args, _add_landing_args
    )
    stale_days.add_argument(
        "--tables",
        default=",".join(FEED_TABLES),
        help="comma-separated sources to watch",
    )

    trips = add(
        "stream-trips",
        streams.trips,
        _add_store_args,
        _add_landing_args,
        _add_month_args,
    )
    trips.add_argument(
        "--like", required=True, help="a Parquet file or folder with the trips' columns"
    )

    add("stream-trip-text", streams.trip_text, _add_store_args, _add_landing_args)


def _add_maintenance_commands(add: AddCommand) -> None:
    add("publish", upkeep.publish, _add_feed_args)
    add("history", upkeep.history, _add_feed_args, _add_source_args)

    expire = add("expire", upkeep.expire, _add_feed_args)
    expire.add_argument(
        "--as-of", required=True, help="the day that ages are counted from"
    )
    expire.add_argument(
        "--all-older",
        action="store_true",
        help="also drop days beyond the feed's lookback",
    )

    repair = add("repair", upkeep.repair, _add_feed_args, _add_source_args)
    repair.add_argument("--since", required=True, help="the first day to check")

    merge = add("merge", upkeep.merge, _add_feed_args)
    merge.add_argument(
        "--batch", required=True, help="Parquet file or folder of messages"
    )

    compact = add("compact", upkeep.compact_files, _add_feed_args)
    compact.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="most rows in one file"
    )

    erase = add(
        "erase", upkeep.erase, _add_store_args, _add_config_args, _add_source_args
    )
    erase.add_argument(
        "--feed", default=ADJUSTMENTS, help="the feed that reports deletions"
    )


def _add_inspection_commands(add: AddCommand) -> None:
    add("reconcile", inspection.reconcile, _add_feed_args, _add_source_args)
    add("stored", inspection.stored, _add_feed_args)

    leftovers = add("leftovers", inspection.leftovers, _add_store_args)
    leftovers.add_argument(
        "--all",
        action="store_true",
        help="also those that a running query or job may still use",
    )

    files = add("files", inspection.files)
    files.add_argument("path", help="the folder")
    files.add_argument("--pattern", default="*.parquet", help="names to list")

    export = add("export", inspection.export, _add_store_args, _add_config_args)
    export.add_argument(
        "--to", required=True, help="data folder to write the tables to"
    )

    report = add("report", inspection.report, _add_data_args)
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name:32}{report_fn.__doc__}" for name, report_fn in REPORTS.items()
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    report.add_argument(
        "settings", nargs="*", metavar="SETTING=VALUE", help="such as as_of=20251202"
    )


def _add_general_args(parser: ArgumentParser) -> None:
    general_group = parser.add_argument_group("general options")
    general_group.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    general_group.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    general_group.add_argument(
        "--rows", type=int, default=50, help="rows of the result to show"
    )


def _add_store_args(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="root folder of the store")
    parser.add_argument(
        "--store-name",
        default="daylake",
        help="prefix of the store's catalog databases",
    )


def _add_config_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--config", required=True, help="feed settings: a .json file or a Parquet table"
    )


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument("feed", help="name of a configured feed")
    _add_store_args(parser)
    _add_config_args(parser)


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-db", help="catalog database with the sources of feeds that name none"
    )
    source_group.add_argument(
        "--source-dir", help="folder with the source tables as NAME.parquet"
    )


def _add_data_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder with the tables as NAME.parquet"
    )


def _days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the run's time, as 'yyyy-MM-dd HH:mm'; default now",
    )
    parser.add_argument(
        "--days",
        help="comma-separated days to take in this order, instead of those that are due",
    )


def _add_month_args(parser: ArgumentParser) -> None:
    parser.add_argument("--month", type=int, required=True, help="yyyyMM")


def _add_landing_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder that the files arrive in"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
