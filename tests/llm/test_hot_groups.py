"""Joins on a hot key must split skewed partitions when broadcast joins are disabled."""

from __future__ import annotations

import pytest

from claimdock.llm import line_dedup, quality, rows, simhash
from claimdock.runtime import spill
from tests.llm.corpus import doc, create_documents_df, get_executed_plan, random_text
from tests.support.compare import TINY_LIMITS, create_isolated_session

COPIES, OTHERS = 6000, 600
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def docs(spark):
    def generate_text(seed):
        return "\n".join(random_text((seed, line), 20) for line in range(3))

    hot_text = generate_text("hot")
    duplicate_docs = (doc(n, hot_text) for n in range(COPIES))
    unique_docs = (
        doc(n, generate_text(n), source=f"site{n % 50}")
        for n in range(COPIES, COPIES + OTHERS)
    )
    return create_documents_df(
        create_isolated_session(spark, TINY_LIMITS | AGGRESSIVE_SKEW_SETTINGS),
        [*duplicate_docs, *unique_docs],
    )


def test_threshold_join_splits_skewed_source(docs):
    result = quality.assess(docs)
    assert sum(row.kept for row in result.collect()) == COPIES + OTHERS
    assert "skew=true" in get_executed_plan(result)


def test_component_join_splits_skewed_fingerprint(docs):
    result = simhash.find_near_duplicates(docs)
    assert len({row.component_id for row in result.collect()}) == 1 + OTHERS
    assert "skew=true" in get_executed_plan(result)


def test_first_occurrence_join_splits_skewed_line_window(docs, monkeypatch):
    spilled_dfs = []
    monkeypatch.setattr(rows, "spill", lambda df: spilled_dfs.append(df) or spill(df))
    assert line_dedup.drop_repeated_lines(docs).count() == 1 + OTHERS
    assert len(spilled_dfs[-1].collect()) == COPIES - 1
    assert "skew=true" in get_executed_plan(spilled_dfs[-1])
