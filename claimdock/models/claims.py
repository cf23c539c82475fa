"""Models for a vehicle's expected salvage bid and a claim's expected goodwill payment."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdock.models.share import ShareModel


def _log_scale(expr: str) -> str:
    """Return SQL for a signed log transform, which is roughly linear near 0 and dampens data entry errors."""
    return f"signum({expr}) * log1p(abs({expr}))"


def _log_scaled_ratio(numerator: str, denominator: str) -> str:
    return _log_scale(f"try_divide(double({numerator}), double({denominator}))")


SALVAGE_FLOOR_MODEL = ShareModel(
    target="top_auction_floor",
    base="veh_acc_value",
    prediction="predicted_floor",
    categories={
        "damage": "damage_type",
        "accident": "accident_type",
        "usage": "veh_usage",
        "make": "split_part(veh_brand_model, ' ', 1)",
        "model": "veh_brand_model",
    },
    numbers={
        "repair": _log_scaled_ratio(
            "nvl(repair_cost, normal_repair_cost)", "veh_acc_value"
        ),
        "value_left": _log_scaled_ratio("veh_acc_value", "veh_value_new"),
        "age": _log_scale(
            "datediff(date(notificationtime), date(veh_first_registration_date)) / 3652.5"
        ),
    },
    default_share=0.3,
)

GOODWILL_AMOUNT_MODEL = ShareModel(
    target="tr_amount",
    base="before_discuss",
    prediction="expected_amount",
    categories={"office": "bmmc", "section": "sectionname"},
    numbers={"size": "ln(before_discuss)"},
    text="discuss_reson",
    default_share=0.1,
)


def flag_outliers(
    payments: DataFrame, model: PipelineModel, factor: float = 3.0
) -> DataFrame:
    """Score payments with a fitted `GOODWILL_AMOUNT_MODEL` and flag those over `factor` times the prediction."""
    scored = model.transform(payments)
    return scored.withColumn(
        "unusual", F.col("tr_amount") > factor * F.col("expected_amount")
    )
