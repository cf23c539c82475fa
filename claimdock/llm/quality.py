"""Quality filtering with adaptive thresholds per language and source.

Fixed cutoffs do not generalize: word length differs between English and German, and symbol frequency
differs between prose and manuals. Instead, each group's quartiles are estimated with a quantile sketch,
and only outliers fail a rule (Tukey's fences). No documents are dropped from a clean group.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). It is a small
table, and sketches are merged by summing counts: across tasks, across a language's sources, or across
incremental batches. Thresholds are independent of merge order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.llm.batches import map_blocks, to_utf8_bytes
from claimdock.llm.rows import (
    IDENTITY_COLUMNS,
    ROW_BYTES,
    nest_with_identity,
    materialize_for_join,
)
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import spill

GROUP_KEYS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
#: Matching documents are always rejected and are excluded when computing thresholds.
BASE_FAILED_EXPR = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = b"#*$%&|<>"
#: Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
#: Width ratio of consecutive sketch buckets, which limits the relative quantile error to 1%.
_BUCKET_GROWTH_FACTOR = 1.02
#: Smaller values share the lowest bucket.
_NEAR_ZERO = 1e-4


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a SQL expression over `COUNT_COLUMNS`. Only high values fail unless `two_sided`."""

    name: str
    signal: str
    #: Minimum interquartile range (IQR), used for groups whose values barely vary.
    least_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.04),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.125),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.125),
)


def assess(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `GROUP_KEYS`, `COUNT_COLUMNS`, `base_failed`, `failed_rules` and `kept` per row.

    Null text has zero words, and a null `lang` or `source` is a regular grouping value. Duplicate rows
    are preserved, and other columns are ignored. `options` are passed to `judge`.
    """
    return judge(
        compute_text_stats(docs.select("doc_id", "text", *GROUP_KEYS)), **options
    ).drop("text_hash")


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """Filter `docs` to the rows that pass `assess`, preserving all input columns.

    Only the counts are materialized while computing thresholds, so the text is scanned twice.
    """
    join_keys = [*IDENTITY_COLUMNS, *GROUP_KEYS]
    assessed = judge(
        compute_text_stats(docs.select("doc_id", "text", *GROUP_KEYS)), **options
    )
    rejected = materialize_for_join(
        assessed.filter("NOT kept").select(*join_keys).distinct(),
        _group_key_bytes() + ROW_BYTES,
    )
    return join_group_aggregates(
        nest_with_identity(docs, *GROUP_KEYS), rejected, join_keys, "left_anti"
    ).select("row.*")


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Replace `text` with `COUNT_COLUMNS`, `base_failed` and `text_hash`."""
    counts = map_blocks(
        to_utf8_bytes("text"),
        _compute_block_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    stats = docs.withColumns({"counts": counts, "text_hash": F.xxhash64("text")})
    stats = stats.withColumns({name: F.col("counts")[name] for name in COUNT_COLUMNS})
    return stats.drop("counts", "text").withColumn(
        "base_failed", F.expr(BASE_FAILED_EXPR)
    )


def judge(
    stats: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Add `failed_rules` and `kept`, using thresholds computed from `stats` itself."""
    stats = spill(stats)
    thresholds = compute_thresholds(
        build_sketches(stats, rules), rules, fence, min_documents
    )
    return apply_thresholds(stats, thresholds, rules)


def build_sketches(
    stats: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Count `documents` per group, `rule` and `bucket`. Sketches can be merged with a union.

    Texts are deduplicated within each group so that duplicates cannot skew the thresholds.
    """
    distinct_stats = (
        stats.filter("NOT base_failed")
        .select(*GROUP_KEYS, "text_hash", *COUNT_COLUMNS)
        .distinct()
    )
    signals = distinct_stats.select(*GROUP_KEYS, F.inline(_signals_array(rules)))
    bucket = F.round(
        F.ln(F.greatest("value", F.lit(_NEAR_ZERO))) / math.log(_BUCKET_GROWTH_FACTOR)
    ).cast("int")
    return signals.groupBy(*GROUP_KEYS, "rule", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute `low` and `high` per group and `rule`, at `fence` times the IQR beyond the quartiles.

    Groups with fewer than `min_documents` documents fall back to language-level quartiles, then to
    corpus-level quartiles if the language is also too small.
    """
    quartiles = spill(_compute_quartiles(sketches))
    quartiles = quartiles.withColumn(
        "q", F.expr(f"IF(documents >= {min_documents} OR level = 2, q, NULL)")
    )
    resolved = quartiles.filter("level = 0")
    for level, keys in ((1, ["lang", "rule"]), (2, ["rule"])):
        fallback = quartiles.filter(F.col("level") == level).select(
            *keys, F.col("q").alias("wider")
        )
        resolved = (
            join_group_aggregates(resolved, fallback, keys)
            .withColumn("q", F.coalesce("q", "wider"))
            .drop("wider")
        )

    min_iqr_by_rule = F.create_map(
        *(F.lit(x) for rule in rules for x in (rule.name, rule.least_spread))
    )
    margin = fence * F.greatest(
        F.col("q.upper") - F.col("q.lower"), min_iqr_by_rule[F.col("rule")]
    )
    two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    low = F.when(two_sided, F.col("q.lower") - margin)
    high = F.col("q.upper") + margin
    return resolved.select(*GROUP_KEYS, "rule", low.alias("low"), high.alias("high"))


def apply_thresholds(
    stats: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Check documents against their group's thresholds. Groups without thresholds use only the base rule."""
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    row_bytes = _group_key_bytes() + ROW_BYTES * (1 + len(rules))
    group_bounds = materialize_for_join(
        thresholds.groupBy(*GROUP_KEYS).agg(bounds_by_rule.alias("limits")), row_bytes
    )

    def is_outlier(signal: Column) -> Column:
        bounds = F.col("limits")[signal.rule]
        return (signal.value < bounds.low) | (signal.value > bounds.high)

    failed = F.when(F.col("base_failed"), F.array()).otherwise(
        F.filter(_signals_array(rules), is_outlier).rule
    )
    assessed = (
        join_group_aggregates(stats, group_bounds, GROUP_KEYS, "left")
        .withColumn("failed_rules", failed)
        .drop("limits")
    )
    return assessed.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _group_key_bytes() -> Column:
    return F.octet_length(F.concat_ws("", *GROUP_KEYS))


def _signals_array(rules: Sequence[QualityRule]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(r.name).alias("rule"), F.expr(r.signal).alias("value"))
            for r in rules
        )
    )


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute quartiles `q` for each group (`level` 0), each language (1) and the corpus (2).

    Each window partition contains a single sketch, which has at most about a thousand buckets.
    """
    bucket_keys = ["rule", "bucket"]
    merged = sketches.groupingSets(
        [[*GROUP_KEYS, *bucket_keys], ["lang", *bucket_keys], bucket_keys],
        *GROUP_KEYS,
        *bucket_keys,
    ).agg(
        (F.grouping("lang") + F.grouping("source")).alias("level"),
        F.sum("documents").alias("here"),
    )
    sketch_keys = ["level", *GROUP_KEYS, "rule"]
    sketch_window = Window.partitionBy(*sketch_keys)
    rank = F.sum("here").over(sketch_window.orderBy("bucket")) / F.sum("here").over(
        sketch_window
    )

    def estimate_quantile(probability: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_GROWTH_FACTOR),
            F.min(F.when(F.col("rank") >= probability, F.col("bucket"))),
        )

    quartiles = F.struct(
        estimate_quantile(0.25).alias("lower"), estimate_quantile(0.75).alias("upper")
    )
    ranked = merged.withColumn("rank", rank)
    return ranked.groupBy(*sketch_keys).agg(
        F.sum("here").alias("documents"), quartiles.alias("q")
    )


def _compute_block_counts(texts: pa.Array) -> pa.StructArray:
    counts = np.array(
        [_compute_text_counts(text) for text in texts.to_pylist()], np.int64
    )
    return pa.StructArray.from_arrays(list(counts.T), COUNT_COLUMNS)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute `COUNT_COLUMNS` for a text, splitting words on ASCII whitespace and ignoring blank lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _UNCOUNTED_BYTES))
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))
