"""Maintain an inbox table in the store and move loaded messages to an archive table.

The ledger already prevents duplicate loads, but without archiving every run has to list an ever-growing
inbox. Both tables are committed atomically in one version, so an interrupted move has no effect and the
next run retries it. No files are deleted, so earlier versions keep their inbox.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.functions.times import timestamp_ntz_literal
from claimdock.operators.ledger import IS_LOADED
from claimdock.plans.ingest import read_inbox
from claimdock.runtime import BYTES_PER_ID, broadcast_if_small, materialize
from claimdock.sources.store import Store, Version, get_partition_folders
from claimdock.tables import LEDGER, MAILBOX, TIME, Table

INBOX = Table("inbox", MAILBOX.columns)
MAIL_ARCHIVE = Table("mail_archive", (*MAILBOX.columns, ("archived_at", TIME)))


def receive_messages(store: Store, source: DataFrame | str) -> Version:
    """Append messages from a mailbox table or folder to `INBOX`, skipping those already in the store."""
    draft = store.draft()
    draft.append(
        INBOX, read_inbox(draft, source, settled=get_message_locations(draft.base))
    )
    return draft.commit()


def archive_loaded_messages(store: Store, archived_at: datetime) -> Version:
    """Move every `INBOX` message that has ever been loaded for any feed to `MAIL_ARCHIVE`."""
    draft = store.draft()
    inbox_df = draft.base.read(INBOX)
    loaded_df = draft.base.read(LEDGER).filter(IS_LOADED)
    to_archive_df = materialize(
        inbox_df.select("message_id").join(loaded_df, "message_id", "left_semi")
    )
    if not (count := to_archive_df.count()):
        return draft.base
    to_archive_df = to_archive_df.withColumn(
        "archived_at", timestamp_ntz_literal(archived_at)
    )
    to_archive_df = broadcast_if_small(to_archive_df, count * BYTES_PER_ID)
    output = draft.write(
        MAIL_ARCHIVE,
        inbox_df.join(to_archive_df, "message_id", "left"),
        F.isnotnull("archived_at"),
    )
    draft.link(MAIL_ARCHIVE, get_partition_folders(output, "true"), append=True)
    draft.link(INBOX, get_partition_folders(output, "false"))
    return draft.commit()


def get_message_locations(version: Version) -> DataFrame:
    """Return inbox and archived messages with their `location` and `archived_at` (null if not archived)."""
    inbox_df = version.read(INBOX).withColumn("location", F.lit("inbox"))
    archived_df = version.read(MAIL_ARCHIVE).withColumn("location", F.lit("archive"))
    return archived_df.unionByName(inbox_df, allowMissingColumns=True)
