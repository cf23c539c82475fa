"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes all of `docs`. All but the last preserve the input
columns, including extra columns of any name. No stage truncates long texts, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimdock.llm import language, line_dedup, quality, queries, simhash
from claimdock.runtime import spill
from claimdock.session import apply_sql_settings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts count as short. A null `lang` or `source` forms its own group, and duplicate rows
    are kept or dropped together.
    """
    apply_sql_settings(spark)
    return quality.keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no labelled language, such as null texts and texts without letters.

    Rows with a null `lang` are excluded from training, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    apply_sql_settings(spark)
    model = language.train(docs)
    return language.keep_identified(docs, model) if model.languages else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus, and drop documents this leaves blank.

    Documents are ordered by `doc_id`, nulls last. Null and empty texts are kept, and duplicate rows count
    as one document.
    """
    apply_sql_settings(spark)
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of three-word-shingle SimHashes within Hamming distance 2.

    The smallest `doc_id` is kept, nulls last, and duplicate rows collapse to one. Null and empty texts
    belong to the same component.
    """
    apply_sql_settings(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into pieces and pack them into sequences of 4096 tokens.

    A null or empty text yields only the EOS token. Rows with a null or duplicate `doc_id` are packed too.
    """
    apply_sql_settings(spark)
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the piece placements of the retained documents."""
    return _run_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sequences of token IDs for the same documents that `run` packs."""
    return queries.build_packed_sequences(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run `stages` in order, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
