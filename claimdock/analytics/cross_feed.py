"""Reports that combine multiple claim tables."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.feeds import Feed
from claimdock.functions.cells import WHITESPACE_PATTERN
from claimdock.functions.money import total, sum_or_zero
from claimdock.operators.claims import (
    HAS_COMPLETE_KEY,
    NAMED_KEY_EXPRS,
    build_view_from_tables,
)
from claimdock.runtime import union_all


def aggregate_claim_costs(vehicles: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate write-off costs and goodwill payments by claim number.

    The tables are unioned and aggregated rather than joined, which avoids join fan-out when a
    claim number has multiple rows in both.
    """
    inputs = [
        vehicles.selectExpr(
            "notificationno", "1 vehicle", "all_damage_loss", "auction_deduction"
        ),
        payments.selectExpr("notificationno", "1 payment", "tr_amount"),
    ]
    net_cost_expr = (
        "nvl(all_damage_loss, 0) - nvl(auction_deduction, 0) + nvl(tr_amount, 0)"
    )
    return (
        union_all(inputs)
        .filter("notificationno IS NOT NULL")
        .groupBy("notificationno")
        .agg(
            F.count("vehicle").alias("vehicles"),
            sum_or_zero("all_damage_loss").alias("gross_loss"),
            sum_or_zero("auction_deduction").alias("salvage"),
            F.count("payment").alias("payments"),
            sum_or_zero("tr_amount").alias("goodwill"),
            total(net_cost_expr).alias("net_cost"),
        )
    )


def find_key_variants(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find keys stored as multiple variants that differ only in character width, case or whitespace."""
    key_columns = ["notificationno", "plate_or_insured"]
    variants = (
        build_view_from_tables(tables)
        .filter(HAS_COMPLETE_KEY)
        .selectExpr("feed", *NAMED_KEY_EXPRS, "amount")
        .groupBy("feed", *key_columns)
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    return (
        variants.select(
            "*",
            *(
                _normalize_key(column).alias(f"folded_{column}")
                for column in key_columns
            ),
        )
        .groupBy("feed", *(f"folded_{column}" for column in key_columns))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("rows").alias("row_count"),
            total("amount").alias("amount_total"),
        )
        .filter("spellings > 1")
    )


def _normalize_key(column: str) -> Column:
    """Apply NFKC normalization, remove whitespace and convert to uppercase.

    NFKC does not change ASCII or common Chinese characters, so only keys containing other
    characters are passed to the Python UDF.
    """
    udf_input = F.when(F.col(column).rlike(r"[^\x00-\x7F\u4E00-\u9FFF]"), F.col(column))
    normalized = F.coalesce(F.arrow_udf(_normalize_nfkc, "string")(udf_input), column)
    return F.upper(F.regexp_replace(normalized, WHITESPACE_PATTERN, ""))


def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFKC normalization once per distinct value. Spark has no built-in for this."""
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFKC", text) for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
