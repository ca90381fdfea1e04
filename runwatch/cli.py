"""Command line for a scheduler or ``spark-submit``: ``python -m runwatch COMMAND --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from runwatch import schemas
from runwatch.config import (
    BUSINESS_TIMEZONE,
    CompletionLocations,
    CompletionRules,
    CsvDialect,
    FailureLocations,
    FailureRules,
    Scope,
    Teams,
)
from runwatch.functions.times import local_date, to_utc
from runwatch.jobs import (
    digests,
    history,
    ledger_upkeep,
    mapping,
    outbox_import,
    resends,
)
from runwatch.jobs.completion_notifier import CompletionNotifier
from runwatch.jobs.failure_notifier import FailureNotifier
from runwatch.operators.outbox_files import split_json_lines
from runwatch.plans import discover_queries
from runwatch.plans.sandbox import AS_OF
from runwatch.session import build_session
from runwatch.sources.sheet_files import mapping_table, read_sheet_lines
from runwatch.sources.tables import ingested_history_table, read_table
from runwatch.storage.ledgers import failure_ledger, success_ledger
from runwatch.storage.outbox import Outbox, failure_outbox, success_outbox
from runwatch.storage.tables import StoredTable
from runwatch.streaming.alerts import start_failure_alerts
from runwatch.streaming.completion import start_completion_notices
from runwatch.streaming.dedup import FailureDeduplicator
from runwatch.streaming.health import TaskHealthMonitor
from runwatch.streaming.rates import FailureRateMonitor
from runwatch.streaming.runner import StreamOptions, await_all, read_file_stream
from runwatch.streaming.stuck import StuckRunMonitor

LEDGERS = {"failure": failure_ledger, "success": success_ledger}
MONITORS = {
    "dedup": FailureDeduplicator,
    "health": TaskHealthMonitor,
    "rates": FailureRateMonitor,
    "stuck": StuckRunMonitor,
}


def poll_failures(spark: SparkSession, args: Namespace) -> None:
    """Send and record the alerts that are due."""
    print(_build_failure_notifier(spark, args).poll(args.at, args.resend).status_text)


def backfill_failures(spark: SparkSession, args: Namespace) -> None:
    """Record the failures that earlier polls missed."""
    recorded = _build_failure_notifier(spark, args).backfill(
        args.at, args.days, args.notify
    )
    print(f"Alerts recorded: {recorded.count()}")


def stream_failures(spark: SparkSession, args: Namespace) -> None:
    """Alert on failed runs as their files land in the history folder."""
    runs = _read_history_stream(spark, args)
    notifier = _build_failure_notifier(spark, args)
    await_all(
        start_failure_alerts(
            runs, notifier, _settings_from_args(StreamOptions, args), args.since
        )
    )


def check_completion(spark: SparkSession, args: Namespace) -> None:
    """Send and record the completion notices that are due."""
    print(
        f"Notices sent: {_build_completion_notifier(spark, args).check(args.at).count()}"
    )


def completion_status(spark: SparkSession, args: Namespace) -> None:
    """Show why a check would or would not announce each graph."""
    _build_completion_notifier(spark, args).status(args.at).show(
        args.rows, truncate=False
    )


def backfill_completion(spark: SparkSession, args: Namespace) -> None:
    """Record the notices that earlier checks missed."""
    recorded = _build_completion_notifier(spark, args).backfill(
        args.at, args.days, args.notify
    )
    print(f"Notices recorded: {recorded.count()}")


def stream_completion(spark: SparkSession, args: Namespace) -> None:
    """Announce graphs as their runs land in the history folder."""
    runs = _read_history_stream(spark, args)
    notifier = _build_completion_notifier(spark, args)
    await_all(
        start_completion_notices(
            runs, notifier, _settings_from_args(StreamOptions, args)
        )
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date as runs land in the history folder."""
    runs = _read_history_stream(spark, args)
    await_all(
        MONITORS[args.kind](spark, args.table).start(
            runs, _settings_from_args(StreamOptions, args)
        )
    )


def setup_ledger(spark: SparkSession, args: Namespace) -> None:
    """Create a ledger if it is missing, and load existing records once."""
    ledger = LEDGERS[args.kind](spark, args.ledger)
    quarantine = ledger.quarantine_at(args.quarantine)
    records = read_table(spark, args.records, ledger.schema) if args.records else None
    ledger_upkeep.initialize_ledger(ledger, quarantine, records)
    ledger_upkeep.summarize_load_outcomes(ledger, quarantine).show(truncate=False)


def compact_ledger(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the failure ledger with one row per run and team."""
    kept = ledger_upkeep.compact_failure_ledger(failure_ledger(spark, args.ledger))
    print(f"Rows kept: {kept.count()}")


def ingest_history(spark: SparkSession, args: Namespace) -> None:
    """Validate a load of the run log and store it by local completion date."""
    load = read_table(spark, args.load, schemas.TASK_HISTORY)
    quarantine = StoredTable(spark, args.quarantine, history.REJECTED_RUNS)
    history.ingest_history(
        load,
        args.label,
        ingested_history_table(spark, args.table),
        quarantine,
        args.zone,
    )


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of the run log into the table of current runs."""
    load = read_table(spark, args.load, schemas.TASK_HISTORY)
    history.merge_load(history.current_runs_table(spark, args.table), load, args.label)


def refresh_mapping(spark: SparkSession, args: Namespace) -> None:
    """Store the cleaned mapping of a folder of CSV files, and list its broken lines."""
    table = mapping_table(spark, args.table)
    quarantine = StoredTable(spark, args.quarantine, mapping.MALFORMED_LINES)
    dialect = _settings_from_args(CsvDialect, args)
    lines = read_sheet_lines(spark, args.mapping, dialect)
    mapping.refresh_mapping(
        lines, args.label, table, quarantine, _teams_from_args(args), dialect
    )
    print(f"Broken lines: {quarantine.read().count()}")


def send_digests(spark: SparkSession, args: Namespace) -> None:
    """Send each recipient a summary of the alerts recorded on one local date."""
    entries = (
        failure_ledger(spark, args.ledger)
        .read()
        .filter(local_date("load_time", args.zone) == args.date)
    )
    routes = read_table(spark, args.routes, schemas.TEAM_ROUTES)
    outbox = Outbox(spark, args.outbox, digests.DIGEST)
    quarantine = StoredTable(spark, args.quarantine, schemas.FAILURE_LEDGER)
    sent = digests.send_digests(
        entries, routes, str(args.date), outbox, quarantine, args.zone
    )
    print(f"Digests: {sent.count()}")


def import_outboxes(spark: SparkSession, args: Namespace) -> None:
    """Add the outboxes' new message files to a table of files."""
    table = outbox_import.ingest_outboxes(
        spark, args.failure_outbox, args.success_outbox, args.files
    )
    unreadable = outbox_import.unreadable_files_table(spark, args.files)
    print(f"Files: {table.read().count()}, unreadable: {unreadable.read().count()}")


def resend_alerts(spark: SparkSession, args: Namespace) -> None:
    """Send again the recorded alerts for which the table of files has no message."""
    resent = resends.resend_lost_alerts(
        failure_ledger(spark, args.ledger).read(),
        _read_exported_messages(spark, args),
        read_table(spark, args.routes, schemas.TEAM_ROUTES),
        failure_outbox(spark, args.outbox),
        StoredTable(spark, args.quarantine, schemas.FAILURE_LEDGER),
        args.at,
        _settings_from_args(FailureRules, args),
    )
    print(f"Alerts resent: {resent.count()}")


def resend_notices(spark: SparkSession, args: Namespace) -> None:
    """Send again the recorded notices for which the table of files may have no message."""
    resent = resends.resend_lost_notices(
        success_ledger(spark, args.ledger).read(),
        _read_exported_messages(spark, args),
        read_table(spark, args.graphs, schemas.WATCHED_GRAPHS),
        success_outbox(spark, args.outbox),
        _settings_from_args(CompletionRules, args),
    )
    print(f"Notices resent: {resent.count()}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    run = discover_queries()[args.name]
    if args.at and "as_of" not in inspect.signature(run).parameters:
        raise SystemExit(f"{args.name} does not depend on a time")
    result = run(spark, args.data, as_of=args.at) if args.at else run(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _settings_from_args(settings: type, args: Namespace, **given):
    """A settings object from the arguments that are named like its fields."""
    named = {field.name for field in fields(settings)} & vars(args).keys()
    return settings(**{name: getattr(args, name) for name in named}, **given)


def _read_exported_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return split_json_lines(StoredTable(spark, args.files, schemas.OUTBOX_FILES).read())


def _scope_from_args(args: Namespace) -> Scope:
    return Scope(tuple(args.databases), tuple(args.schemas))


def _teams_from_args(args: Namespace) -> Teams:
    return Teams(tuple(args.known_teams), args.default_team)


def _read_history_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_file_stream(
        spark, args.history, schemas.TASK_HISTORY, args.files_per_batch
    )


def _build_failure_notifier(spark: SparkSession, args: Namespace) -> FailureNotifier:
    rules = _settings_from_args(
        FailureRules,
        args,
        scope=_scope_from_args(args),
        teams=_teams_from_args(args),
        dialect=_settings_from_args(CsvDialect, args),
    )
    return FailureNotifier(
        spark, _settings_from_args(FailureLocations, args), rules, args.file_per_message
    )


def _build_completion_notifier(
    spark: SparkSession, args: Namespace
) -> CompletionNotifier:
    rules = _settings_from_args(CompletionRules, args, scope=_scope_from_args(args))
    locations = _settings_from_args(CompletionLocations, args)
    return CompletionNotifier(spark, locations, rules, args.file_per_message)


def zoned_time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _path_options(*names: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    for name in names:
        options.add_argument(f"--{name}", required=True, metavar="PATH")
    return options


def _option(flag: str, **settings) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(flag, **settings)
    return options


def _notifier_options(scope: Scope) -> list[ArgumentParser]:
    return [
        _option("--databases", nargs="+", default=scope.databases, metavar="NAME"),
        _option("--schemas", nargs="+", default=scope.schemas, metavar="NAME"),
        _option(
            "--file-per-message", action="store_true", help="instead of JSON Lines"
        ),
    ]


def build_parser() -> ArgumentParser:
    sheet = [
        _option(
            "--delimiter", default=CsvDialect.delimiter, help="of the sheet's CSV files"
        ),
        _option(
            "--header", action="store_true", help="skip the first line of each CSV file"
        ),
        _option("--known-teams", nargs="*", default=Teams.known, metavar="TEAM"),
        _option("--default-team", default=Teams.default, metavar="TEAM"),
    ]
    zone = _option("--zone", default=BUSINESS_TIMEZONE, help="the zone of local dates")
    failures = [
        _path_options("history", "mapping", "routes", "ledger", "outbox", "quarantine"),
        zone,
        *_notifier_options(FailureRules.scope),
        _option("--mapping-format", choices=("parquet", "csv"), default="parquet"),
        _option(
            "--random-ids",
            action="store_true",
            help="instead of ids that a resend keeps",
        ),
        _option(
            "--zone-label",
            default=FailureRules.zone_label,
            help="text after the send time",
        ),
        *sheet,
    ]
    completion = [
        _path_options("history", "calendar", "graphs", "ledger", "outbox"),
        zone,
        *_notifier_options(CompletionRules.scope),
        _option(
            "--workdays",
            nargs="+",
            type=int,
            default=CompletionRules.workdays,
            metavar="N",
        ),
        _option("--expected", type=int, default=CompletionRules.expected, metavar="N"),
        _option(
            "--distinct-tasks", action="store_true", help="count tasks instead of rows"
        ),
        _option("--at-least", action="store_true", help="also announce a higher count"),
    ]
    now = datetime.now(timezone.utc)
    at = _option(
        "--at", type=zoned_time, default=now, help="ISO time with offset; default: now"
    )
    lookback = _option(
        "--lookback-days", type=int, default=0, help="earlier days to cover too"
    )
    backfill = [
        at,
        _option("--days", type=int, help="how far to look back; default: no limit"),
        _option("--notify", action="store_true", help="also send messages"),
    ]
    stream = [
        _path_options("checkpoint"),
        _option("--interval", help="such as '1 minute'; default: catch up and stop"),
        _option(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all that have landed",
        ),
        _option(
            "--state-partitions",
            type=int,
            metavar="N",
            help="default: the shuffle partitions",
        ),
    ]
    since = _option(
        "--since", type=zoned_time, help="ignore runs that completed earlier"
    )
    label = _option(
        "--label", required=True, help="names the load, which is applied only once"
    )
    rows = _option("--rows", type=int, default=20, help="how many rows to show")

    parser = ArgumentParser(prog="runwatch")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], None], *options: ArgumentParser
    ) -> None:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = commands.add_parser(
            name, parents=options, help=summary, description=summary
        )
        command.set_defaults(run=run)

    resend = _option(
        "--resend", action="store_true", help="export a stopped poll's batch again"
    )
    add(poll_failures, *failures, at, lookback, resend)
    add(backfill_failures, *failures, *backfill)
    add(stream_failures, *failures, *stream, since)
    add(check_completion, *completion, at)
    add(completion_status, *completion, at, rows)
    add(backfill_completion, *completion, *backfill)
    add(stream_completion, *completion, *stream)
    add(
        monitor,
        _option("kind", choices=MONITORS),
        _path_options("history", "table"),
        *stream,
    )
    add(
        setup_ledger,
        _option("kind", choices=LEDGERS),
        _path_options("ledger", "quarantine"),
        _option("--records", metavar="PATH", help="Parquet rows of an earlier ledger"),
    )
    add(compact_ledger, _path_options("ledger"))
    add(ingest_history, _path_options("load", "table", "quarantine"), label, zone)
    add(merge_history, _path_options("load", "table"), label)
    add(refresh_mapping, _path_options("mapping", "table", "quarantine"), label, *sheet)
    add(import_outboxes, _path_options("failure-outbox", "success-outbox", "files"))
    add(
        resend_alerts,
        _path_options("ledger", "files", "routes", "outbox", "quarantine"),
        at,
        zone,
    )
    add(resend_notices, _path_options("ledger", "files", "graphs", "outbox"), zone)
    add(
        send_digests,
        _path_options("ledger", "routes", "outbox", "quarantine"),
        _option("--date", type=date.fromisoformat, required=True),
        zone,
    )
    add(
        query,
        _option("name", choices=discover_queries(), metavar="NAME"),
        _path_options("data"),
        _option(
            "--at",
            type=zoned_time,
            help=f"ISO time with offset; default: {AS_OF.isoformat()}",
        ),
        _option(
            "--output", metavar="PATH", help="a new folder for the result as Parquet"
        ),
        rows,
    )
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.run is None:
        for name, function in discover_queries().items():
            print(f"{name:31}{inspect.getdoc(function).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
