"""Load an archive one period at a time, so the tables can be read as of the end of each period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.money import sum_or_zero
from claimdock.functions.times import truncate_to_quarter
from claimdock.operators.claims import build_view_exprs
from claimdock.operators.validation import validate_pending_reports
from claimdock.plans.load import Loader
from claimdock.runtime import spill, union_all
from claimdock.sources.store import Store


def publish_by_quarter(
    store: Store, loader: Loader, reports: DataFrame, sheet_rows: DataFrame
) -> None:
    """Publish one version per calendar quarter in which a pending report arrived, oldest first.

    An interrupted run is safe to retry, and late-arriving reports for a published quarter create another
    version of it. The sheets are validated once, and each quarter then reads only its own partition.
    """
    quarter_col = (
        truncate_to_quarter("arrived_at").cast("string").alias("arrival_quarter")
    )
    pending_df = loader.unloaded(store.latest(), reports)
    validated_df = spill(
        validate_pending_reports(pending_df, sheet_rows, loader.feeds).select(
            "*", quarter_col
        ),
        "arrival_quarter",
    )

    for quarter in sorted(pending_df.agg(F.collect_set(quarter_col)).first()[0]):
        draft = store.draft()
        quarter_df = validated_df.filter(F.col("arrival_quarter") == quarter).drop(
            "arrival_quarter"
        )
        loader.apply(draft, pending_df.filter(quarter_col == quarter), quarter_df)
        draft.notes["quarter"] = quarter
        draft.commit()


def compute_version_totals(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Return the row count and total amount of each feed's table in every published version."""
    return union_all(
        version.read(feed.table).select(
            F.lit(version.number).alias("version"),
            F.lit(feed.name).alias("feed"),
            F.lit(version.notes.get("quarter")).cast("date").alias("quarter"),
            F.count("*").alias("row_count"),
            sum_or_zero(build_view_exprs(feed)["amount"]).alias("amount_total"),
        )
        for version in map(store.version, range(store.version_count()))
        for feed in feeds
    )
