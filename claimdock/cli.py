"""Command-line interface. See `python -m claimdock --help`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimdock.feeds import CLAIM_FEEDS, NEWEST_MAIL_WINS, SENDER_AND_TIME_DIFFER
from claimdock.functions.replies import CHINESE, ENGLISH
from claimdock.plans import archive
from claimdock.plans.archive import INBOX, MAIL_ARCHIVE
from claimdock.plans.delivery import deliver_mailbox
from claimdock.plans.ingest import ingest_mailbox
from claimdock.plans.load import Loader
from claimdock.queries.catalog import QUERIES
from claimdock.session import build_session
from claimdock.sources.database import ClaimTables, Database
from claimdock.sources.store import Store, read_folders
from claimdock.streaming.loads import ingest_mail_stream
from claimdock.streaming.runner import stream_table
from claimdock.tables import (
    ALLOWLIST,
    ERROR_PARTS,
    LEDGER,
    MAILBOX,
    OUTBOX,
    QUARANTINE,
    REFUSED_FILES,
)

UPSERT_RULES = {
    "sender-and-time-differ": SENDER_AND_TIME_DIFFER,
    "newest-mail-wins": NEWEST_MAIL_WINS,
}
WORDINGS = {"zh": CHINESE, "en": ENGLISH}
_SHARED_TABLES = (
    LEDGER,
    OUTBOX,
    QUARANTINE,
    ERROR_PARTS,
    REFUSED_FILES,
    INBOX,
    MAIL_ARCHIVE,
)
TABLES = {
    table.name: table
    for feed in CLAIM_FEEDS
    for table in (feed.table, feed.staging_table, *_SHARED_TABLES)
}
APPEND_TABLES = {
    table.name: table
    for table in (LEDGER, OUTBOX, *(f.traced_table for f in CLAIM_FEEDS))
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def ingest(options: argparse.Namespace) -> None:
    """Load pending messages from an inbox into a store."""
    spark = build_session(options.master)
    store = Store(spark, options.store)
    allowlist_df = read_folders(spark, ALLOWLIST, [options.allowlist])
    load_time = options.load_time
    rule = UPSERT_RULES[options.rule]
    reply_templates = WORDINGS[options.replies]
    if options.new_only:
        inbox = options.mail_folder or stream_table(spark, MAILBOX, options.mail_table)
        version = ingest_mail_stream(
            inbox, allowlist_df, store, Loader(load_time, rule=rule), reply_templates
        )
    else:
        inbox = _resolve_inbox(spark, options)
        version, outcomes_df = ingest_mailbox(
            inbox, allowlist_df, store, load_time, rule=rule, wording=reply_templates
        )
        _summarize(outcomes_df)
    print(f"{options.store} is at version {version.number}")
    _warn_about_rejected_files(store)


def deliver(options: argparse.Namespace) -> None:
    """Load pending messages from an inbox into the claim tables of a database."""
    spark = build_session(options.master)
    store = Store(spark, options.store)
    allowlist_df = read_folders(spark, ALLOWLIST, [options.allowlist])
    db_settings = (
        json.loads(options.database_settings.read_text())
        if options.database_settings
        else {}
    )
    table_names = {feed: getattr(options, f"{feed.name}_table") for feed in CLAIM_FEEDS}
    tables = ClaimTables(spark, Database(options.database, **db_settings), table_names)
    load_args = options.load_time, UPSERT_RULES[options.rule], WORDINGS[options.replies]
    _summarize(
        deliver_mailbox(
            _resolve_inbox(spark, options), allowlist_df, tables, store, *load_args
        ).outcomes
    )
    _warn_about_rejected_files(store)


def receive(options: argparse.Namespace) -> None:
    """Add new messages to a store's inbox table."""
    store = Store(build_session(options.master), options.store)
    archive.receive_messages(store, _resolve_inbox(store.spark, options))
    _warn_about_rejected_files(store)


def drain(options: argparse.Namespace) -> None:
    """Ingest a store's inbox table and archive the loaded messages."""
    spark = build_session(options.master)
    store = Store(spark, options.store)
    allowlist_df = read_folders(spark, ALLOWLIST, [options.allowlist])
    load_kwargs = {
        "rule": UPSERT_RULES[options.rule],
        "wording": WORDINGS[options.replies],
    }
    result = ingest_mailbox(
        store.latest().read(INBOX),
        allowlist_df,
        store,
        options.load_time,
        **load_kwargs,
    )
    archive.archive_loaded_messages(store, options.load_time)
    _summarize(result.outcomes)


def adopt(options: argparse.Namespace) -> None:
    """Register an existing Parquet table in a store without copying it."""
    Store(build_session(options.master), options.store).adopt(
        {TABLES[options.table]: options.path}
    )


def compact(options: argparse.Namespace) -> None:
    """Compact a table's appended files into fewer, larger files."""
    Store(build_session(options.master), options.store).compact(
        APPEND_TABLES[options.table]
    )


def read(options: argparse.Namespace) -> None:
    """Show or export a table from a store."""
    store = Store(build_session(options.master), options.store)
    version = (
        store.latest() if options.version is None else store.version(options.version)
    )
    _write_or_show(version.read(TABLES[options.table]), options.output)


def query(options: argparse.Namespace) -> None:
    """Run a query on a directory of tables."""
    _write_or_show(
        QUERIES[options.name](build_session(options.master), options.data),
        options.output,
    )


def queries(options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query_fn in sorted(QUERIES.items()):
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


def _resolve_inbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame | str:
    return options.mail_folder or read_folders(spark, MAILBOX, [options.mail_table])


def _summarize(outcomes_df: DataFrame) -> None:
    outcomes_df.groupBy("feed", "status").count().orderBy("feed", "status").show()


def _warn_about_rejected_files(store: Store) -> None:
    if count := store.latest().read(REFUSED_FILES).count():
        print(
            f"{count} files were not taken as messages; read the table {REFUSED_FILES.name}"
        )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimdock")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (
        ingest,
        deliver,
        receive,
        drain,
        adopt,
        compact,
        read,
        query,
        queries,
    ):
        command_parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)
    for command in (ingest, deliver, receive, drain, adopt, compact, read):
        command_parsers[command].add_argument(
            "--store", required=True, help="the store's root folder"
        )
    for command in (adopt, read):
        command_parsers[command].add_argument("table", choices=TABLES)
    for command in (read, query):
        command_parsers[command].add_argument(
            "--output", help="a new folder for all rows, as Parquet"
        )

    for command in (ingest, deliver, receive):
        inbox_group = command_parsers[command].add_mutually_exclusive_group(
            required=True
        )
        inbox_group.add_argument(
            "--mail-folder", help="a folder tree of <message_id>.eml files"
        )
        inbox_group.add_argument("--mail-table", help="a Parquet table of raw messages")
    for command in (ingest, deliver, drain):
        add_argument = command_parsers[command].add_argument
        add_argument(
            "--allowlist",
            required=True,
            help="a Parquet table of sender_key and reply_to",
        )
        add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
        )
        add_argument("--rule", choices=UPSERT_RULES, default="sender-and-time-differ")
        add_argument(
            "--replies",
            choices=WORDINGS,
            default="zh",
            help="the language of the replies",
        )

    add_argument = command_parsers[deliver].add_argument
    add_argument(
        "--database", required=True, help="a JDBC URL that all executors can reach"
    )
    add_argument(
        "--database-settings",
        type=Path,
        help="a JSON file with further fields of `Database`",
    )
    for feed in CLAIM_FEEDS:
        add_argument(f"--{feed.name.replace('_', '-')}-table", default=feed.table.name)

    command_parsers[ingest].add_argument(
        "--new-only", action="store_true", help="do not retry earlier mail"
    )
    command_parsers[adopt].add_argument("path")
    command_parsers[compact].add_argument("table", choices=APPEND_TABLES)
    command_parsers[read].add_argument(
        "--version", type=int, help="by default the newest"
    )
    command_parsers[query].add_argument("name", choices=QUERIES, metavar="name")
    command_parsers[query].add_argument(
        "--data", required=True, help="a folder of <table>.parquet"
    )
    return parser
