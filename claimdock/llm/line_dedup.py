"""Deduplicate passages across a corpus using sliding windows of lines.

Single lines such as "Yes." repeat by chance, but three matching lines in a row indicate a duplicate.
Detection shuffles only hashes and line numbers, and only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.llm.rows import (
    IDENTITY_COLUMNS,
    ROW_BYTES,
    nest_with_identity,
    materialize_for_join,
    let,
    nulls_last_sort_key,
    unnest_row,
)
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import spill

WHITESPACE = " \t\n\v\f\r"
#: Each window is keyed by two 64-bit hashes, because a single hash would collide in a large corpus.
_WINDOW_HASH_COLUMNS = ("hash_0", "hash_1")


def deduplicate_lines(docs_df: DataFrame, window_size: int = 3) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines`, `removed_lines` and `removed_spans` per row.

    Lines are split on "\\n". A window is `window_size` consecutive lines, trimmed for comparison and
    skipping blank lines. The first occurrence of each window is kept, ordered by `doc_id` (nulls last)
    and then position. All lines covered by later occurrences are removed, including blank lines.
    A span is a maximal run of removed lines, given as the zero-based range [`start`, `stop`).

    Null text stays null and has no lines. Rows with the same `doc_id` and text count as one document and
    get the same result; rows that share only a `doc_id` are ordered by text hash. Texts are never
    truncated, other columns are ignored, and empty input produces no rows.
    """
    return _remove_duplicate_spans(docs_df, window_size).select(
        "doc_id",
        "text",
        F.coalesce(F.size(_split_lines("row.text")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.expr(
            "aggregate(spans, 0L, (lines, span) -> lines + span.stop - span.start) AS removed_lines"
        ),
        F.col("spans").alias("removed_spans"),
    )


def drop_repeated_lines(docs_df: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_lines`, dropping documents that become blank as a result.

    `n_chars`, if present, is recomputed for modified texts. All other columns are unchanged.
    """
    updates = {"text": F.col("text")}
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = F.expr("IF(size(spans) > 0, length(text), row.n_chars)")
    return unnest_row(
        _remove_duplicate_spans(docs_df, window_size).filter("NOT emptied"), **updates
    )


def find_duplicate_spans(docs_df: DataFrame, window_size: int = 3) -> DataFrame:
    """Return `IDENTITY_COLUMNS`, merged `spans` and an `emptied` flag per document with lines to remove."""
    texts_df = docs_df.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    windows_df = spill(
        texts_df.select(
            *IDENTITY_COLUMNS,
            F.inline(_build_line_windows(_split_lines("text"), window_size)),
        )
    )
    sort_key = nulls_last_sort_key(*IDENTITY_COLUMNS, "start")
    first_seen_df = windows_df.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    repeated_hashes_df = materialize_for_join(first_seen_df.filter("n > 1").drop("n"))
    duplicates_df = windows_df.join(
        repeated_hashes_df, list(_WINDOW_HASH_COLUMNS)
    ).filter(sort_key != F.col("first"))
    duplicates_by_doc_df = duplicates_df.groupBy(*IDENTITY_COLUMNS, "filled_lines").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop", "filled_before"))).alias(
            "windows"
        )
    )
    nonblank_starts = F.col("windows.filled_before")
    nonblank_spans = _merged(
        nonblank_starts, F.transform(nonblank_starts, lambda start: start + window_size)
    )
    is_fully_duplicated = (nonblank_spans[0].start == 0) & (
        nonblank_spans[0].stop == F.col("filled_lines")
    )
    spans = _merged(F.col("windows.start"), F.col("windows.stop"))
    return duplicates_by_doc_df.select(
        *IDENTITY_COLUMNS, spans.alias("spans"), is_fully_duplicated.alias("emptied")
    )


def _remove_duplicate_spans(docs_df: DataFrame, window_size: int) -> DataFrame:
    """Return each document nested in a `row` struct, with its `spans`, `emptied` and deduplicated `text`."""
    spans_df = materialize_for_join(
        find_duplicate_spans(docs_df, window_size), ROW_BYTES + 32 * F.size("spans")
    )
    joined_df = join_group_aggregates(
        nest_with_identity(docs_df), spans_df, IDENTITY_COLUMNS, "left"
    )
    deduplicated_text = F.array_join(
        _lines_outside_spans(_split_lines("row.text"), F.col("spans")), "\n"
    )
    return joined_df.withColumns(
        {
            "text": F.when(F.isnull("spans"), F.col("row.text")).otherwise(
                deduplicated_text
            ),
            "spans": F.coalesce("spans", F.array()),
            "emptied": F.coalesce("emptied", F.lit(False)),
        }
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _build_line_windows(lines: Column, window_size: int) -> Column:
    """Build all sliding windows of a text, with their hashes, line range and index among nonblank lines."""
    indexed_lines = F.transform(
        lines,
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(WHITESPACE)).alias("line")
        ),
    )

    def build_windows(nonblank_lines: Column) -> Column:
        def build_window(first_line: Column, index: Column) -> Column:
            window_lines = [
                nonblank_lines[index + offset] for offset in range(window_size)
            ]
            hashes = (
                F.xxhash64(F.lit(name), *(entry.line for entry in window_lines)).alias(
                    name
                )
                for name in _WINDOW_HASH_COLUMNS
            )
            return F.struct(
                *hashes,
                first_line.at.alias("start"),
                (window_lines[-1].at + 1).alias("stop"),
                index.alias("filled_before"),
                F.size(nonblank_lines).alias("filled_lines"),
            )

        return F.transform(
            F.slice(
                nonblank_lines,
                1,
                F.greatest(F.size(nonblank_lines) - window_size + 1, F.lit(0)),
            ),
            build_window,
        )

    return let(F.filter(indexed_lines, lambda entry: entry.line != ""), build_windows)


def _merged(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both `starts` and `stops` must be sorted in ascending order."""
    gaps = F.zip_with(stops, F.slice(starts, 2, F.size(starts)), _span_struct)
    gaps = F.filter(gaps, lambda gap: gap.start < gap.stop)
    min_start = F.array_min(starts)
    max_stop = F.array_max(stops)
    return F.zip_with(
        F.array_prepend(gaps.stop, min_start),
        F.array_append(gaps.start, max_stop),
        _span_struct,
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any of the `spans`."""

    def exclude_spans(all_lines: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(all_lines))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(all_lines, start + 1, stop - start),
            )
        )

    return let(lines, exclude_spans)


def _span_struct(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))
