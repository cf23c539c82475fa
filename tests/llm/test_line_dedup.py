from __future__ import annotations

import random
from itertools import groupby

import pytest

from claimdock.llm import line_dedup, queries, sql
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    PYTHON_NODE_PATTERN,
    add_conflicting_columns,
    doc,
    create_documents_df,
    get_executed_plan,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_in_duckdb


def reference_line_dedup(docs, window=3):
    """Deduplicate lines sequentially in `doc_id` order, tracking previously seen windows in a set."""
    seen, results = set(), {}
    distinct_docs = {(row["doc_id"], row["text"]) for row in docs}
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        stripped_lines = [line.strip(" \t\v\f\r") for line in lines]
        nonblank_indices = [i for i, line in enumerate(stripped_lines) if line]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window))
        ):
            if (passage := tuple(stripped_lines[i] for i in window_indices)) in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(passage)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(lines)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed_indices),
            [(run[0], run[-1] + 1) for run in removed_runs],
        )
    return [results[d["doc_id"], d["text"]] for d in docs]


def test_merges_overlapping_windows_and_keeps_short_repeats(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\n c\r\nd\ny", "a\nb\nz\nc\nd", "r\nr\nr\nr\nr"]
    result = line_dedup.deduplicate_lines(
        create_documents_df(spark, map(doc, range(4), texts))
    )
    expected = [
        (0, texts[0], []),
        (1, "x\ny", [(1, 6)]),
        (2, texts[2], []),
        (3, "r", [(1, 5)]),
    ]
    assert_same_rows(result.select("doc_id", "text", "removed_spans"), expected)


@pytest.mark.parametrize("window", [1, 3])
def test_random_and_edge_case_texts_match_reference(strained, window):
    rng = random.Random(window)
    lines = ["", " ", *"abcdef", " a", "b\r"]
    docs = [
        doc(n, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for n in [*range(150), None]
    ]
    docs += [
        *EDGE_CASE_DOCS,
        docs[3],
        doc(2000, EDGE_CASE_DOCS[6]["text"] + "\nits own last line"),
    ]
    result = line_dedup.deduplicate_lines(
        add_conflicting_columns(create_documents_df(strained, docs)), window
    )
    assert_same_rows(result, reference_line_dedup(docs, window))


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample_dir, sample_docs):
    result = queries.deduplicate_lines(spark, sample_dir)
    assert not PYTHON_NODE_PATTERN.search(get_executed_plan(result))
    duckdb_result = run_in_duckdb(sql.get_query_sql("deduplicate_lines"), sample_dir)
    assert_same_rows(result, reference_line_dedup(sample_docs), duckdb_result)


def test_filter_drops_only_documents_emptied_by_dedup(spark):
    unchanged_docs = [doc(0, "a\nb\nc"), doc(5000, None), doc(5001, " ")]
    duplicate_docs = [doc(n, "\na\nb\nc\n ") for n in range(1, 2000)]
    docs = create_documents_df(
        spark, [*unchanged_docs, *duplicate_docs, doc(None, "a\nb\nc\né")]
    )
    result = line_dedup.drop_repeated_lines(add_conflicting_columns(docs))
    assert_same_rows(
        check_and_drop_conflicting_columns(result),
        (tuple(row.values()) for row in [*unchanged_docs, doc(None, "é")]),
    )
