from __future__ import annotations

import pytest

from claimdock.llm import rows
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def one_file(spark, tmp_path):
    path = f"{tmp_path}/one file"
    spark.range(0, 100, 1, 1).selectExpr("id", "'extra' AS _metadata").write.parquet(
        path
    )
    return spark.read.parquet(path)


def test_small_file_is_repartitioned_with_all_columns(spark, one_file):
    repartitioned_df = rows.repartition_small_scan(one_file)
    assert ("Exchange" in get_executed_plan(repartitioned_df)) == (
        spark.sparkContext.defaultParallelism > 1
    )
    assert sorted(repartitioned_df.collect()) == sorted(one_file.collect())


def test_large_file_is_not_shuffled(one_file, monkeypatch):
    monkeypatch.setattr(rows, "_ROW_GROUP_BYTES", 100)
    assert "Exchange" not in get_executed_plan(rows.repartition_small_scan(one_file))
