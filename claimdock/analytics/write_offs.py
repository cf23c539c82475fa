"""Reports on the total-loss table. Rows are not deduplicated unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.feeds.motor import CATCH_ALL_CLAIM, NO_PLATE_PLACEHOLDER
from claimdock.functions.money import safe_divide, total, sum_or_zero
from claimdock.functions.sql import literal
from claimdock.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_quarter,
)
from claimdock.operators.graph import connected_components
from claimdock.operators.skew import (
    join_group_aggregates,
    previous_row,
    sum_before,
    with_group_size,
    with_running_aggregates,
)
from claimdock.tables import MONEY_TOTAL


def monthly_totals(vehicles_df: DataFrame) -> DataFrame:
    """Aggregate vehicle counts, loss net of salvage and median days to close by month and damage type.

    The median is exact. It is computed from a frequency table of durations in days, which has
    bounded cardinality, so the rows of a large group are never all held in memory.
    """
    group_cols = ["notified_month", "damage_type"]
    days_to_close = F.datediff(
        truncate_to_day("commercial_close_date"), truncate_to_day("notificationtime")
    )
    enriched_df = vehicles_df.withColumns(
        {"notified_month": truncate_to_month("notificationtime"), "days": days_to_close}
    )
    totals_df = enriched_df.groupBy(*group_cols).agg(
        F.count("*").alias("vehicles"),
        F.count_distinct("notificationno").alias("claims"),
        sum_or_zero("all_damage_loss").alias("gross_loss"),
        sum_or_zero("auction_deduction").alias("salvage"),
        total("nvl(all_damage_loss, 0) - nvl(auction_deduction, 0)").alias("net_loss"),
        F.count("days").alias("closed"),
    )
    medians_df = (
        enriched_df.groupBy(*group_cols, "days")
        .count()
        .groupBy(*group_cols)
        .agg(F.percentile("days", 0.5, F.col("count")).alias("median_days_to_close"))
    )
    return join_group_aggregates(totals_df, medians_df, group_cols)


def rank_auction_houses(vehicles_df: DataFrame) -> DataFrame:
    """Rank auction houses by total bid amount within each quarter. Ties share a rank."""
    house_totals_df = (
        vehicles_df.dropna(
            subset=["auction_comp", "ask_price_start", "top_auction_floor"]
        )
        .filter("veh_acc_value > 0")
        .groupBy(
            truncate_to_quarter("ask_price_start").alias("quarter"), "auction_comp"
        )
        .agg(
            F.count("*").alias("lots"),
            total("top_auction_floor").alias("floor_total"),
            safe_divide("sum(top_auction_floor)", "sum(veh_acc_value)").alias(
                "recovery_rate"
            ),
        )
    )
    rank_keys = ["quarter", "floor_total"]
    rank_offsets_df = with_running_aggregates(
        house_totals_df.groupBy(*rank_keys)
        .count()
        .withColumn("place", -F.col("floor_total")),
        ["quarter"],
        ["place"],
        ahead=sum_before(F.col("count")),
    )
    quarter_totals_df = house_totals_df.groupBy("quarter").agg(
        F.sum("lots").alias("all_lots")
    )
    return join_group_aggregates(
        join_group_aggregates(house_totals_df, rank_offsets_df, rank_keys),
        quarter_totals_df,
        ["quarter"],
    ).select(
        *house_totals_df.columns,
        safe_divide("lots", "all_lots").alias("lot_share"),
        F.expr("int(ahead + 1) AS floor_rank"),
    )


def find_repeat_write_offs(vehicles_df: DataFrame) -> DataFrame:
    """Return write-offs whose frame number was previously written off under another claim."""
    order_cols = ["notified_at", "notificationno"]
    write_offs_df = (
        vehicles_df.dropna(
            subset=["veh_frame_number", "notificationno", "notificationtime"]
        )
        .groupBy("veh_frame_number", "notificationno")
        .agg(
            F.expr("min(notificationtime) AS notified_at"),
            F.expr("min(veh_plate_number) plate"),
        )
    )
    return (
        with_running_aggregates(
            write_offs_df,
            ["veh_frame_number"],
            order_cols,
            before=previous_row(order_cols, "plate"),
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "veh_frame_number",
            "notificationno",
            "notified_at",
            "before.notificationno AS previous_notificationno",
            "datediff(date(notified_at), date(before.notified_at)) AS days_between",
            "plate != before.plate AS plate_changed",
        )
    )


def count_open_by_day(vehicles_df: DataFrame) -> DataFrame:
    """Count open write-offs for each day from the first to the last notification.

    Rows are unpivoted into open and close events and aggregated by day. Running totals are then
    computed over the date spine only, whose size does not depend on the input row count.
    """
    intervals_df = vehicles_df.filter("notificationtime IS NOT NULL").selectExpr(
        "date(notificationtime) AS opens",
        "date(commercial_close_date) AS closes",
        "all_damage_loss AS amount",
    )
    events_df = intervals_df.selectExpr(
        """stack(2, opens, 1, 0, amount, IF(closes < opens, opens, closes), 0, 1, -amount)
           AS (as_of, opened, closed, amount)"""
    )
    daily_totals_df = events_df.groupBy("as_of").agg(
        *(F.sum(name).alias(name) for name in events_df.columns[1:])
    )
    date_spine_df = intervals_df.selectExpr(
        "sequence(unix_date(min(opens)), unix_date(max(opens))) AS days"
    )
    date_spine_df = date_spine_df.selectExpr("explode(days)").selectExpr(
        "date_from_unix_date(col) AS as_of"
    )
    all_days_df = date_spine_df.join(daily_totals_df, "as_of", "left").fillna(
        0, ["opened", "closed", "amount"]
    )
    net_change = F.col("opened") - F.col("closed")
    return with_running_aggregates(
        all_days_df,
        [],
        ["as_of"],
        vehicles=sum_before(net_change),
        money=sum_before(F.col("amount")),
    ).selectExpr(
        "as_of",
        "opened",
        "closed",
        "vehicles + opened - closed AS open_vehicles",
        f"CAST(money + amount AS {MONEY_TOTAL}) AS open_amount",
    )


def group_linked_claims(vehicles_df: DataFrame) -> DataFrame:
    """Group claims into connected components linked by shared frame or plate numbers.

    The catch-all claim number and the 'no plate yet' placeholder create no edges. Claims that share
    an identifier are linked to their minimum claim number, not pairwise, so the edge count stays linear.
    """
    filtered_df = vehicles_df.filter(F.col("notificationno") != CATCH_ALL_CLAIM)
    identifiers_df = filtered_df.selectExpr(
        "notificationno AS a",
        f"""stack(2, 'frame', veh_frame_number,
                     'plate', nullif(veh_plate_number, {literal(NO_PLATE_PLACEHOLDER)})) AS (kind, mark)""",
    ).filter("mark IS NOT NULL")
    min_claims_df = identifiers_df.groupBy("kind", "mark").agg(F.min("a").alias("b"))
    components_df = connected_components(
        join_group_aggregates(identifiers_df, min_claims_df, ["kind", "mark"])
    )
    claims_df = (
        filtered_df.selectExpr("notificationno AS node")
        .distinct()
        .join(components_df, "node", "left")
    )
    claim_groups_df = claims_df.selectExpr(
        "node AS notificationno", "nvl(least, node) AS group_id"
    )
    return with_group_size(claim_groups_df, ["group_id"], "group_size")
