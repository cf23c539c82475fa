"""Regression model that predicts an amount as a learned share of a base amount."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from claimdock.functions.sql import literal
from claimdock.functions.text import extract_terms
from claimdock.runtime import materialize

#: Number of feature hashing buckets for categories and terms, which bounds the model size.
_WEIGHTS = 1 << 20
#: The log share is clamped to +/- this bound so that predictions do not overflow or underflow a double.
_LOG_SHARE_BOUND = 650


@dataclass(frozen=True)
class ShareModel:
    """Ridge regression on log(`target` / `base`), so each feature has a multiplicative effect.

    Features are named SQL expressions. Nulls are treated as a separate category, and values not
    seen in training have no effect.
    """

    target: str
    base: str
    prediction: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)
    text: str | None = None
    #: Fallback share used when there is no training data.
    default_share: float = 1.0

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit the model on the rows where both `target` and `base` are positive."""
        featurizer = SQLTransformer(
            statement=f"SELECT *, {self._inputs()} FROM __THIS__"
        )
        numeric_cols = [f"_{name}" for name in self.numbers]
        train_df = featurizer.transform(
            df.filter(f"{self.target} > 0 AND {self.base} > 0")
        )
        label_sql = f"ln({self.target}) - ln({self.base}) AS label"
        train_df = materialize(train_df.selectExpr("_tokens", *numeric_cols, label_sql))
        row_count, label_stddev = train_df.selectExpr(
            "count(*)", "stddev_pop(label)"
        ).first()
        if not row_count:
            return PipelineModel([self._amount(f"ln({self.default_share})", "*")])

        # Weight the penalty like one training example, so rare categories are not shrunk more in a large table.
        regression = LinearRegression(
            featuresCol="_features",
            predictionCol="_log_share",
            solver="l-bfgs",
            regParam=label_stddev / row_count,
            standardization=False,
        )
        stages = [
            CountVectorizer(inputCol="_tokens", outputCol="_seen", vocabSize=_WEIGHTS),
            VectorAssembler(inputCols=["_seen", *numeric_cols], outputCol="_features"),
            regression,
        ]
        temp_cols = ", ".join(
            ["_tokens", "_seen", "_features", "_log_share", *numeric_cols]
        )
        amount_stage = self._amount("_log_share", f"* EXCEPT ({temp_cols})")
        return PipelineModel(
            [featurizer, *Pipeline(stages=stages).fit(train_df).stages, amount_stage]
        )

    def _inputs(self) -> str:
        tokens = [
            *(
                f"concat_ws('=', {literal(name)}, {sql})"
                for name, sql in self.categories.items()
            ),
            *(
                f"concat({literal(name)}, '?', isnull({sql}))"
                for name, sql in self.numbers.items()
            ),
        ]
        token_arrays = [
            f"array({', '.join(tokens)})",
            *([extract_terms(self.text)] if self.text else []),
        ]
        numeric_exprs = (
            f"nvl(double({sql}), 0) AS _{name}" for name, sql in self.numbers.items()
        )
        hashed_sql = f"transform(concat({', '.join(token_arrays)}), token -> string(pmod(xxhash64(token), {_WEIGHTS})))"
        return ", ".join([f"{hashed_sql} AS _tokens", *numeric_exprs])

    def _amount(self, log_share_sql: str, passthrough_sql: str) -> SQLTransformer:
        share_sql = f"exp(greatest(least({log_share_sql}, {_LOG_SHARE_BOUND}), -{_LOG_SHARE_BOUND}))"
        amount_sql = f"double({self.base}) * {share_sql} AS {self.prediction}"
        return SQLTransformer(
            statement=f"SELECT {passthrough_sql}, {amount_sql} FROM __THIS__"
        )
