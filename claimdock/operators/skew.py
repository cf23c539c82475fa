"""Skew-resistant windows and joins that stay parallel when one group has a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.runtime import materialize
from claimdock.session import MAX_GROUP_ROWS

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows that strictly precede, or strictly follow, each row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    #: Merges two partial aggregates, either of which may be null.
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # To aggregate following rows, reverse the sort and use a preceding frame, which runs in linear time.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def sum_after(value: Column) -> RunningAggregate:
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def count_before() -> RunningAggregate:
    """Compute the zero-based row number within each group."""
    return sum_before(F.lit(1))


def first_before(order_by: Sequence[str], *columns: str) -> RunningAggregate:
    """Get `order_by` and `columns` of the group's first row as a struct; null for the first row itself."""
    return RunningAggregate(F.struct(*order_by, *columns), F.min, F.least)


def previous_row(order_by: Sequence[str], *columns: str) -> RunningAggregate:
    """Get `order_by` and `columns` of the previous row as a struct."""
    return max_before(F.struct(*order_by, *columns))


def next_row(order_by: Sequence[str], where: Column | None = None) -> RunningAggregate:
    """Get `order_by` of the next row, or of the next row matching `where`, as a struct."""
    value = F.struct(*order_by)
    return RunningAggregate(
        value if where is None else F.when(where, value), F.min, F.least, True
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys`. `order_by` must be unique within a group.

    A plain window sorts a whole group in one task, so it is used only when a count shows that
    all groups are small. Otherwise, or if `keys` is empty, the groups are range-partitioned.
    """
    df = materialize(df)
    if not keys:
        return _aggregate_over_ranges(df, keys, order_by, aggregates, large=None)
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    skewed_keys_df = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
    if not skewed_keys_df.isEmpty():
        return _aggregate_over_ranges(df, keys, order_by, aggregates, skewed_keys_df)
    return df.withColumns(
        {
            name: agg.combine(F.lit(None), agg.over(agg.value, keys, order_by))
            for name, agg in aggregates.items()
        }
    )


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single aggregate row, using null-safe equality on `keys`.

    Adaptive query execution splits a skewed join key only if both sides come directly from a shuffle.
    A plain join would reuse the aggregation's partitioning instead; a null-safe join does not.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the row count of each row's group, without shuffling a whole group into one task."""
    return join_group_aggregates(
        df, df.groupBy(*keys).agg(F.count("*").alias(output_col)), keys
    )


def _aggregate_over_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    large: DataFrame | None,
) -> DataFrame:
    """Run the window within equal-sized range partitions, then merge in the other ranges' running totals.

    The window over the totals processes at most one row per range and group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged_df = df.repartitionByRange(num_partitions, *keys, *order_by)
    ranged_df = materialize(ranged_df.withColumn(_RANGE_COLUMN, F.spark_partition_id()))
    if large is not None:
        ranged_df = join_group_aggregates(
            ranged_df, large.withColumn("_large", F.lit(True)), keys, "left"
        )
        ranged_df = ranged_df.withColumn(
            _RANGE_COLUMN, F.when(F.col("_large"), F.col(_RANGE_COLUMN))
        ).drop("_large")
    range_keys = [*keys, _RANGE_COLUMN]
    totals_df = (
        ranged_df.filter(F.col(_RANGE_COLUMN).isNotNull())
        .groupBy(*range_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    cumulative_df = totals_df.withColumns(
        {
            name: agg.over(F.col(name), keys, [_RANGE_COLUMN])
            for name, agg in aggregates.items()
        }
    )
    exprs = {
        n: agg.combine(F.col(n), agg.over(agg.value, range_keys, order_by))
        for n, agg in aggregates.items()
    }
    return (
        join_group_aggregates(ranged_df, cumulative_df, range_keys, "left")
        .withColumns(exprs)
        .drop(_RANGE_COLUMN)
    )
