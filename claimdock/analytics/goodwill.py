"""Reports on the goodwill (ex-gratia) payments table. All rows are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimdock.functions.money import safe_divide, total, sum_or_zero
from claimdock.functions.times import truncate_to_month
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import union_all

OFFICE_MONTH_KEYS = ["report_month", "bmmc"]


def compute_monthly_totals(payments: DataFrame) -> DataFrame:
    """Roll up payments from month, office and section (`level` 3) to the grand total (`level` 0)."""
    group_keys = [*OFFICE_MONTH_KEYS, "sectionname"]
    aggregates = [
        F.count("*").alias("payments"),
        F.count_distinct("notificationno").alias("claims"),
        total("tr_amount").alias("paid"),
        total("after_discuss - before_discuss").alias("negotiated_change"),
    ]
    by_month = (
        payments.withColumn("report_month", truncate_to_month("report_date"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.expr(f"{len(group_keys)} - bit_count(grouping_id()) AS level"),
            *aggregates,
        )
    )
    # Computed separately because grouping sets return no grand total row for an empty table.
    grand_total = payments.agg(F.lit(0).alias("level"), *aggregates)
    return union_all([by_month, grand_total]).selectExpr("level", "* EXCEPT (level)")


def get_top_recipients(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each office's highest-paid insured parties, with their share of the office total.

    Spark limits the ranking to `top_n` rows per office in each task before the shuffle, so a large
    office is never sorted in full in a single partition.
    """
    recipient_totals = (
        payments.dropna(subset=["insured", "tr_amount"])
        .groupBy("bmmc", "insured")
        .agg(F.count("*").alias("payments"), total("tr_amount").alias("paid"))
    )
    rank_window = Window.partitionBy("bmmc").orderBy(F.desc("paid"), "insured")
    top_recipients = recipient_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    office_totals = recipient_totals.groupBy("bmmc").agg(
        F.sum("paid").alias("office_paid")
    )
    share = safe_divide("paid", "office_paid").alias("office_share")
    return join_group_aggregates(top_recipients, office_totals, ["bmmc"]).select(
        "bmmc", "place", "insured", "payments", "paid", share
    )


def build_office_entries(payments: DataFrame, sign: int = 1) -> DataFrame:
    """Convert payments to entries for `aggregate_office_totals`. Use `sign=-1` to retract them."""
    return payments.select(
        truncate_to_month("report_date").alias("report_month"),
        "bmmc",
        F.lit(sign).alias("payments"),
        (F.col("tr_amount") * sign).alias("paid"),
    )


def aggregate_office_totals(entries: DataFrame) -> DataFrame:
    """Sum entries and previous totals by month and office, dropping groups with no payments left."""
    return (
        entries.groupBy(*OFFICE_MONTH_KEYS)
        .agg(F.sum("payments").alias("payments"), sum_or_zero("paid").alias("paid"))
        .filter("payments > 0")
    )
