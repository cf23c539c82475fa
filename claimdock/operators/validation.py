"""Filter, convert and validate sheet rows according to their feed definition."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.codes import RowErrorCode
from claimdock.feeds import AMOUNT, DATE, TEXT, Feed, Field
from claimdock.functions import cells
from claimdock.functions.sql import literal, case_on_column
from claimdock.functions.times import timestamp_ntz_literal
from claimdock.runtime import BYTES_PER_ID, broadcast_if_small
from claimdock.session import MAX_BROADCAST_BYTES

_REPORT_COLUMNS = ["report_id", "feed", "arrived_at", "mail_sender", "mail_time"]
_CHECK_ARRAY_TYPE = "array<struct<code:string,name:string,position:int,complaint:string,filled:boolean>>"


class _FieldCheck(NamedTuple):
    """A single validation check on a field."""

    field: Field
    code: str
    complaint: str
    #: A cheap SQL predicate on the converted field that is true whenever the check fails.
    suspect: str
    #: Whether the cell must also be non-empty (True) or blank (False) for the check to fail.
    filled: bool | None = None

    def as_struct(self) -> str:
        name = self.field.name
        filled = "NULL" if self.filled is None else self.filled
        return f"('{self.code}', '{name}', {self.field.position}, '{self.complaint}', {filled})"


def validate_reports(
    reports: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Run `validate_rows` on archived reports, adding each row's arrival time, sender and mail time.

    Rows are converted before the join to their report, so raw cells, filtered-out rows and
    unused columns are never shuffled. Rows without a matching report are dropped.
    """
    return validate_rows(sheet_rows, feeds).join(
        assign_feeds(reports.select(*_REPORT_COLUMNS), feeds), _REPORT_COLUMNS[:2]
    )


def validate_pending_reports(
    pending_df: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Like `validate_reports`, for a possibly small subset of a large archive with feeds already assigned.

    The report ID range is pushed down to the Parquet scan. If the reports are small enough to broadcast,
    other reports' rows are dropped before conversion; otherwise afterwards, to avoid shuffling raw cells.
    """
    metadata_df = pending_df.select(*_REPORT_COLUMNS)
    df, size_bytes = _filter_by_report_id_range(
        metadata_df,
        sheet_rows,
        f"{4 * BYTES_PER_ID} + octet_length(nvl(mail_sender, ''))",
    )
    if size_bytes <= MAX_BROADCAST_BYTES.of(pending_df.sparkSession):
        df = df.join(F.broadcast(metadata_df), "report_id", "left_semi")
    return validate_rows(df, feeds).join(
        broadcast_if_small(metadata_df, size_bytes), _REPORT_COLUMNS[:2]
    )


def validate_rows(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate all feeds in a single pass, returning one row per sheet row and matching feed.

    `cells` and `datemode` are replaced by `feed`, the fields of all feeds (null where the row's feed
    has no such field) and the error columns: `error_code`, `column_name`, `error_message`,
    `failing_columns` and `label`, which are null for accepted rows. Other columns are preserved.
    """
    field_exprs = (
        f"{case_on_column('feed', sql)} AS `{name}`"
        for name, sql in _build_field_conversions(feeds).items()
    )
    # Spark does not push filters below a generator. Without `inline`, a filter on the error columns
    # would be pushed down to the scan and convert every cell a second time.
    error_columns_sql = f"inline(array({_rejection_reason_sql(feeds)}))"
    return (
        apply_feed_filters(sheet_rows, feeds)
        .selectExpr("*", f"{_case_by_feed(feeds, _numbers_in_text_fields)} AS _numbers")
        .selectExpr(
            "* EXCEPT (datemode, _numbers)",
            f"{cells.format_plain_numbers('_numbers')} AS _digits",
            f"{cells.date_system('datemode')} AS _dates",
        )
        .selectExpr("* EXCEPT (_digits, _dates)", *field_exprs)
        .selectExpr(
            "*", f"{_case_by_feed(feeds, _candidate_failures_sql)} AS _suspects"
        )
        .selectExpr("* EXCEPT (cells, _suspects)", error_columns_sql)
    )


def apply_feed_filters(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each sheet row once for every `feed` whose filter it passes."""
    return explode_by_feed(
        sheet_rows, {feed: feed.row_filter.condition() for feed in feeds}
    )


def explode_by_feed(df: DataFrame, conditions: Mapping[Feed, str]) -> DataFrame:
    """Explode each row into one row per feed whose SQL condition it matches, with the name in `feed`."""
    feed_names_sql = ", ".join(
        f"IF({condition}, {literal(feed.name)}, '')"
        for feed, condition in conditions.items()
    )
    return df.withColumn(
        "feed", F.expr(f"explode(array_remove(array({feed_names_sql}), ''))")
    )


def assign_feeds(reports: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each report once for every feed that reads it, with that feed's name in `feed`."""
    return explode_by_feed(
        reports, {f: f"feed = {literal(f.reads or f.name)}" for f in feeds}
    )


def join_sheet_rows(
    reports: DataFrame, sheet_rows: DataFrame, row_bytes: str = str(BYTES_PER_ID)
) -> DataFrame:
    """Join `reports` to their sheet rows on `report_id`.

    The report ID range is pushed down to the Parquet scan. The reports are broadcast if their size,
    estimated per row by the SQL expression `row_bytes`, is small enough.
    """
    df, size_bytes = _filter_by_report_id_range(reports, sheet_rows, row_bytes)
    return df.join(broadcast_if_small(reports, size_bytes), "report_id")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error_code IS NULL")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("error_code IS NOT NULL")


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set `create_time` and `update_time` to `load_time`, which is constant for a whole run."""
    load_ts = timestamp_ntz_literal(load_time)
    return df.withColumns({"create_time": load_ts, "update_time": load_ts})


def _filter_by_report_id_range(
    reports: DataFrame, sheet_rows: DataFrame, row_bytes: str
) -> tuple[DataFrame, int]:
    """Return the sheet rows within the ID range of `reports`, and the estimated size of `reports` in bytes."""
    size_bytes, min_id, max_id = reports.selectExpr(
        f"sum({row_bytes})", "min(report_id)", "max(report_id)"
    ).first()
    return (
        sheet_rows.filter(F.col("report_id").between(min_id, max_id)),
        size_bytes or 0,
    )


def _build_field_conversions(feeds: Sequence[Feed]) -> dict[str, dict[str, str]]:
    """Build the SQL conversion for each field, keyed by field name and then by feed name.

    The date system and number formatting are shared by many cells, so they are precomputed per row.
    This halves the size of the query plan, which Spark traverses many times.
    """
    if len({feed.name for feed in feeds}) < len(feeds):
        raise ValueError("feeds that are loaded together need different names")
    types, conversions = {}, defaultdict(dict)
    for feed in feeds:
        formatted_numbers = {
            field: f"_digits[{i}]" for i, field in enumerate(_text_fields(feed))
        }
        for field in feed.fields:
            if types.setdefault(field.name, field.type) != field.type:
                raise ValueError(
                    f"feeds that are loaded together disagree on {field.name}'s type"
                )
            cell = cells.at(field.position)
            if field.type == TEXT:
                sql = (cells.as_key if field.strip else cells.as_text)(
                    cell, formatted_numbers[field]
                )
            elif field.type == AMOUNT:
                sql = cells.as_amount(
                    cells.strip_thousands_separators(cell) if field.lenient else cell
                )
            else:
                sql = cells.as_date(cell, "_dates")
                sql = (
                    f"coalesce({sql}, {cells.parse_text_date(cell, '_dates')})"
                    if field.lenient
                    else sql
                )
            conversions[field.name][feed.name] = sql
    return conversions


def _text_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.type == TEXT]


def _numbers_in_text_fields(feed: Feed) -> str:
    numbers = ", ".join(
        f"{cells.at(field.position)}.num" for field in _text_fields(feed)
    )
    return f"CAST(array({numbers}) AS array<double>)"


def _build_checks(feed: Feed) -> Iterator[_FieldCheck]:
    """Yield the feed's checks in column order. At most one check per field can fail."""
    for field in sorted(feed.fields, key=lambda field: field.position):
        is_null = f"`{field.name}` IS NULL"
        parse_failed = f"{is_null} AND {cells.at(field.position)}.kind != 'empty'"
        if field.type == DATE:
            yield _FieldCheck(
                field, RowErrorCode.BAD_DATE, "not a date", parse_failed, filled=True
            )
        if field.type == AMOUNT:
            yield _FieldCheck(
                field,
                RowErrorCode.BAD_NUMBER,
                "not an amount",
                parse_failed,
                filled=True,
            )
        if field.required:
            code = (
                RowErrorCode.BAD_DATE
                if field.type == DATE
                else RowErrorCode.MISSING_REQUIRED
            )
            yield _FieldCheck(
                field, code, "blank", is_null, None if field.type == TEXT else False
            )
        if field.max_length is not None:
            too_long = f"length(`{field.name}`) > {field.max_length}"
            yield _FieldCheck(
                field,
                RowErrorCode.TOO_LONG,
                f"over {field.max_length} characters",
                too_long,
            )


def _candidate_failures_sql(feed: Feed) -> str:
    """Build SQL for the indices of the checks that a row may fail. The array is empty for most rows."""
    index_exprs = ", ".join(
        f"IF({check.suspect}, {i}, -1)" for i, check in enumerate(_build_checks(feed))
    )
    return f"array_remove(array({index_exprs}), -1)"


def _check_array_sql(feed: Feed) -> str:
    return f"CAST(array({', '.join(c.as_struct() for c in _build_checks(feed))}) AS {_CHECK_ARRAY_TYPE})"


def _rejection_reason_sql(feeds: Sequence[Feed]) -> str:
    """Build SQL for a struct describing why a row is rejected, or null if it is accepted."""
    min_width = _case_by_feed(
        feeds, lambda feed: str(0 if feed.pads_short_rows else feed.width)
    )
    too_short = f"size(cells) < {min_width}"
    is_non_empty = f"({cells.is_non_empty('get(cells, check.position)')} IS TRUE)"
    failed_checks = f"""filter(transform(_suspects, n -> ({_case_by_feed(feeds, _check_array_sql)})[n]),
                        check -> (check.filled = {is_non_empty}) IS NOT FALSE)"""
    cell = "get(cells, broken[0].position)"
    cell_value = f"coalesce({cell}.text, concat({cell}.kind, ' ', {cell}.num))"
    label_cell = _case_by_feed(feeds, lambda feed: cells.at(feed.label_position))
    error_struct = f"""named_struct(
        'error_code', IF({too_short}, '{RowErrorCode.SHORT_ROW}', broken[0].code),
        'column_name', IF({too_short}, NULL, broken[0].name),
        'error_message', IF({too_short}, format_string('only %d of %d cells', size(cells), {min_width}),
                            concat_ws(': ', broken[0].name, broken[0].complaint, {cell_value})),
        'failing_columns', IF({too_short}, NULL, size(broken)),
        'label', transform(array({label_cell}), cell -> {cells.as_key("cell")})[0])"""
    return f"""IF({too_short} OR size(_suspects) > 0, transform(
        array({failed_checks}), broken -> IF({too_short} OR size(broken) > 0, {error_struct}, NULL))[0], NULL)"""


def _case_by_feed(feeds: Sequence[Feed], build_sql: Callable[[Feed], str]) -> str:
    return case_on_column("feed", {feed.name: build_sql(feed) for feed in feeds})
