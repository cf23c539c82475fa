"""Queries on the stored claim tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.analytics import cross_feed, goodwill, themes, write_offs
from claimdock.feeds import CLAIM_FEEDS, EX_GRATIA, TOTAL_LOSS
from claimdock.functions.times import timestamp_ntz_literal
from claimdock.models.claims import (
    GOODWILL_AMOUNT_MODEL,
    SALVAGE_FLOOR_MODEL,
    flag_outliers,
)
from claimdock.models.share import ShareModel
from claimdock.runtime import new_shared_path
from claimdock.sources.dataset import Dataset

#: Training cutoff: models are trained on rows before this time and score the rest.
SCORED_FROM = datetime(2023, 7, 1)


def ex_gratia_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goodwill payments by month, business office and section, with subtotals."""
    return goodwill.compute_monthly_totals(_read_ex_gratia(spark, data_dir))


def top_ex_gratia_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten insured parties by total goodwill paid for each business office."""
    return goodwill.get_top_recipients(_read_ex_gratia(spark, data_dir))


def ex_gratia_reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goodwill payment counts and amounts by the theme of the stated reason."""
    return themes.summarize_reason_themes(_read_ex_gratia(spark, data_dir))


def total_loss_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate write-off counts, net cost and time to close by month and damage type."""
    return write_offs.monthly_totals(_read_total_loss(spark, data_dir))


def salvage_auction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank auction houses by their salvage bids within each quarter."""
    return write_offs.rank_auction_houses(_read_total_loss(spark, data_dir))


def repeat_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that were written off again under another claim."""
    return write_offs.find_repeat_write_offs(_read_total_loss(spark, data_dir))


def open_total_losses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of open write-offs for each day."""
    return write_offs.count_open_by_day(_read_total_loss(spark, data_dir))


def linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group write-off claims linked transitively by frame or plate number, for fraud review."""
    return write_offs.group_linked_claims(_read_total_loss(spark, data_dir))


def claim_cost_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write-off cost and goodwill payments for each claim."""
    return cross_feed.aggregate_claim_costs(
        _read_total_loss(spark, data_dir), _read_ex_gratia(spark, data_dir)
    )


def split_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims stored under multiple spellings of the same key."""
    data = Dataset(spark, data_dir)
    return cross_feed.find_key_variants(
        {feed: data.read(feed.table) for feed in CLAIM_FEEDS}
    )


def salvage_floor_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = SCORED_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the salvage model, then predict floor bids from `scored_from` onward."""
    salvage_df = _read_total_loss(spark, data_dir).filter("veh_acc_value > 0")
    in_scoring_period = F.col("notificationtime") >= timestamp_ntz_literal(scored_from)
    model = _train_model(
        SALVAGE_FLOOR_MODEL, salvage_df.filter(~in_scoring_period), model_dir
    )
    return model.transform(salvage_df.filter(in_scoring_period)).select(
        *TOTAL_LOSS.keys, "veh_acc_value", "top_auction_floor", "predicted_floor"
    )


def unusual_ex_gratia_payments(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = SCORED_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the goodwill amount model, then flag high outliers from `scored_from` onward."""
    payments_df = _read_ex_gratia(spark, data_dir).filter(
        "before_discuss > 0 AND tr_amount > 0"
    )
    in_scoring_period = F.col("report_date") >= timestamp_ntz_literal(scored_from)
    model = _train_model(
        GOODWILL_AMOUNT_MODEL, payments_df.filter(~in_scoring_period), model_dir
    )
    return flag_outliers(payments_df.filter(in_scoring_period), model).select(
        *EX_GRATIA.keys, "before_discuss", "tr_amount", "expected_amount", "unusual"
    )


def _train_model(
    model_spec: ShareModel, rows: DataFrame, model_dir: str | None
) -> PipelineModel:
    model = model_spec.fit(rows)
    model.save(model_dir or new_shared_path(rows.sparkSession, "model"))
    return model


def _read_total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(TOTAL_LOSS.table)


def _read_ex_gratia(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(EX_GRATIA.table)
