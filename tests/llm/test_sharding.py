from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest

from claimdock.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    PYTHON_NODE_PATTERN,
    add_conflicting_columns,
    doc,
    create_documents_df,
    get_executed_plan,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_same_rows

NUM_KEYS = 40_000
EIGHT_EQUAL_WEIGHTS = dict.fromkeys(range(8), 1.0)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1.0, 10: 2.5, -1: 0.5}
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(sharding.shard_for_key("id", weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard: NUM_KEYS * weight / 4 for shard, weight in weights.items()}, rel=0.04
    )


@pytest.mark.parametrize(
    "after, side, shard, share",
    [
        (9, "to_shard", 8, 1 / 9),
        (
            {shard: 1 for shard in EIGHT_EQUAL_WEIGHTS if shard != 2},
            "from_shard",
            2,
            1 / 8,
        ),
        (EIGHT_EQUAL_WEIGHTS | {5: 2.0}, "to_shard", 5, 2 / 9 - 1 / 8),
    ],
)
def test_resharding_minimizes_data_movement(spark, after, side, shard, share):
    moved_df = sharding.find_shard_moves(spark.range(NUM_KEYS), "id", 8, after)
    assert "Exchange" not in get_executed_plan(moved_df)
    assert dict(moved_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: NUM_KEYS * share}, rel=0.05
    )


def test_keys_are_sharded_by_string_representation(spark):
    keys_df = spark.range(200).selectExpr(
        "id", "int(id) AS narrow", "string(id) AS spelled"
    )
    shards_df = keys_df.select(
        *(sharding.shard_for_key(name, 8) for name in keys_df.columns)
    )
    assert all(len(set(row)) == 1 for row in shards_df.collect())


@pytest.mark.parametrize(
    "shards", [0, {1: 0.0}, {1: -1.0}, {1: float("nan")}, {1: float("inf")}]
)
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key("id", shards)


def test_skewed_null_and_duplicate_keys_get_unique_slots(strained):
    docs = [
        *EDGE_CASE_DOCS,
        *(doc(key, "same") for key in [*range(200), *[None] * 100, *[7] * 100]),
    ]
    sharded_df = sharding.assign_shards(
        add_conflicting_columns(create_documents_df(strained, docs)), "doc_id", 8
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(sharded_df.drop("shard", "slot")),
        (tuple(row.values()) for row in docs),
    )
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_shard_documents_is_unchanged_by_range_based_numbering(
    spark, strained, sample_dir, sample_docs
):
    result_df = queries.shard_documents(spark, sample_dir)
    assert not PYTHON_NODE_PATTERN.search(get_executed_plan(result_df))
    rows = result_df.collect()
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    contents = [(row["doc_id"], row["text"].encode()) for row in sample_docs]
    expected = ((key, len(text) + 1, crc32(text), "key") for key, text in contents)
    assert_same_rows([row[:4] for row in rows], expected)
    assert_same_rows(queries.shard_documents(strained, sample_dir), rows)


def test_write_shards_writes_each_key_to_its_assigned_shard(spark, tmp_path):
    sharding.write_shards(spark.range(500), "id", 3, f"{tmp_path}/shards")
    expected = spark.range(500).select("id", sharding.shard_for_key("id", 3)).collect()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), expected)
