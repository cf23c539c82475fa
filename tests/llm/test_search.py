from __future__ import annotations

import math
import random

import numpy as np
import pytest

from claimdock.llm import queries, search, sql
from tests.llm.corpus import add_conflicting_columns, get_executed_plan
from tests.support.compare import assert_same_rows, run_in_duckdb


def brute_force_top_k(query_rows, rows, k):
    def filter_valid_vectors(table):
        non_null_rows = (
            row for row in table if row[1] is not None and None not in row[1]
        )
        return [
            (key, vector)
            for key, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    for query_id, query in {
        (key, tuple(vector)) for key, vector in filter_valid_vectors(query_rows)
    }:
        candidates = (
            (key, vector)
            for key, vector in filter_valid_vectors(rows)
            if key != query_id
        )
        dot_products = (
            (sum(int(a) * int(b) for a, b in zip(query, vector)), key)
            for key, vector in candidates
        )
        clamped_scores = [
            (max(-(2**63), min(score, 2**63 - 1)), key) for score, key in dot_products
        ]
        neighbors = sorted(
            clamped_scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
        )[:k]
        yield from (
            (query_id, rank, key, score)
            for rank, (score, key) in enumerate(neighbors, 1)
        )


def run_top_k(spark, query_rows, rows, k, **options):
    schema = "vec_id bigint, vector array<double>"
    input_dfs = (
        add_conflicting_columns(spark.createDataFrame(table, schema))
        for table in (query_rows, rows)
    )
    return search.top_k(*input_dfs, k, **options)


def test_nearest_embeddings_matches_brute_force_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Broadcast", "Cartesian")
    )
    assert_same_rows(
        result_df, run_in_duckdb(sql.get_query_sql("nearest_embeddings"), sample_dir)
    )


@pytest.mark.parametrize(
    "options", [{}, {"pivots": 3, "query_block": 10, "candidate_block": 40}]
)
def test_top_k_matches_brute_force_on_ties_duplicates_and_edge_cases(spark, options):
    rng = random.Random(0)
    rows = [(n, [float(rng.randint(-3, 3)) for _ in range(3)]) for n in range(200)]
    edge_case_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [math.inf],
        [0.0] * 3,
        [9.0],
        [1.0] * 5,
    ]
    large_norm_vectors = [[1e40, 0.0], [0.0, 2.0**31 + 1], [0.0, 2.0**31 + 3]]
    rows += [
        *enumerate(edge_case_vectors + large_norm_vectors, 500),
        *[(600, [4.0, 4.0, 4.0])] * 7,
        (600, [-4.0, 1.0, 0.0]),
    ]
    query_rows = rows[::9] + rows[200:]
    rows = [*rows, (None, [5.0, -5.0, 5.0])]
    assert_same_rows(
        run_top_k(spark, query_rows, rows, 5, **options),
        brute_force_top_k(query_rows, rows, 5),
    )


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0]), (2, [-2.0]), (3, [3.0])]
    assert_same_rows(run_top_k(spark, rows[:1], rows, 5), [(1, 1, 3, 3), (1, 2, 2, -2)])
    assert run_top_k(spark, rows[:1], rows[:1], 5).isEmpty()


def test_pivots_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.floor(
        rng.normal(0, 100, (20, 64))[rng.integers(0, 20, 4000)]
        + rng.normal(0, 5, (4000, 64))
    )
    table = search.PivotTable(vectors, 32)
    for query in vectors[:20]:
        indices, scores, num_scored = table.best(query, 5, np.ones(len(vectors), bool))
        assert (table.upper_bounds(query) >= vectors @ query).all()
        assert (
            indices.tolist()
            == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
        assert (
            scores.tolist() == (vectors[indices] @ query).tolist()
            and num_scored < len(vectors) / 10
        )


def test_quantize_rounds_down(spark):
    df = spark.createDataFrame(
        [([-1e-30, 0.999, -0.5, 2.0**100, None],)], "embedding array<float>"
    )
    assert df.select(search.quantize("embedding", 256)).first()[0] == [
        -1,
        255,
        -128,
        2**108,
        None,
    ]
