from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from claimdock.llm import packing, queries
from claimdock.llm.packing import HarmonicPackingPlan
from claimdock.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    reference_token_ids,
    tokenizers,
)
from tests.support.compare import assert_same_rows


def expected_pieces(docs, plan):
    for row in docs:
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, row["text"]), 2], "<u4")
        lengths = plan.piece_lengths(len(ids))
        for start, length in zip(accumulate(lengths, initial=0), lengths):
            yield row["doc_id"], start, length, crc32(ids[start : start + length]), len(
                ids
            )


def group_and_check_sequences(pieces, plan):
    """Group pieces by sequence, asserting they are contiguous, in one size class, and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= plan.capacity
        assert (
            len(
                {min(plan.capacity // piece.length, plan.classes) for piece in sequence}
            )
            == 1
        )
    return sequences


@given(tokens=st.integers(1, 20_000), capacity=st.sampled_from([7, 100, 4096]))
def test_piece_lengths_sum_to_token_count_with_bounded_slack(tokens, capacity):
    lengths = HarmonicPackingPlan(capacity).piece_lengths(tokens)
    assert sum(lengths) == tokens
    assert all(
        capacity // n >= 16 or n >= 15 / 16 * (capacity // (capacity // n))
        for n in lengths
    )
    assert len(HarmonicPackingPlan(capacity, most_slack=1).piece_lengths(tokens)) == -(
        -tokens // capacity
    )


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir, sample_docs):
    pieces = queries.pack_documents(spark, sample_dir).collect()
    assert_same_rows(
        [piece[:5] for piece in pieces],
        expected_pieces(sample_docs, HarmonicPackingPlan()),
    )
    sequences = group_and_check_sequences(pieces, HarmonicPackingPlan())
    assert sum(piece.length for piece in pieces) / len(sequences) > 0.93 * 4096
    class_piece_counts = [
        (4096 // sequence[0].length, len(sequence)) for sequence in sequences.values()
    ]
    assert (
        max(Counter(k for k, count in class_piece_counts if count != k < 16).values())
        == 1
    )


def test_packs_edge_case_docs_into_padded_sequences(spark):
    plan = HarmonicPackingPlan(capacity=256, classes=4, lane_sequences=8)
    pieces_df = packing.split_into_pieces(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS)),
        tokenizers(WORD_TOKENIZER)[0],
        2,
        plan,
    )
    packed_df = packing.pack(add_conflicting_columns(pieces_df), plan)
    checksums_df = packed_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids)", "doc_tokens"
    )
    assert_same_rows(checksums_df, expected_pieces(EDGE_CASE_DOCS, plan))
    expected = [
        (
            sequence_id,
            (b"".join(p.ids for p in sequence) + b"\7\0\0\0" * 256)[:1024],
            [p.length for p in sequence],
        )
        for sequence_id, sequence in group_and_check_sequences(
            packed_df.collect(), plan
        ).items()
    ]
    assert_same_rows(packing.build_sequences(packed_df, 7, plan), expected)


def test_packing_is_independent_of_partitioning(spark):
    plan = HarmonicPackingPlan(100, 8, lane_sequences=10)
    pieces_df = spark.range(3000).selectExpr("id", "id % 100 + 1 AS length")
    packed = packing.pack(pieces_df.repartition(2), plan).collect()
    group_and_check_sequences(packed, plan)
    assert_same_rows(packing.pack(pieces_df.repartition(7, "length"), plan), packed)


def test_duplicate_rows_are_balanced_across_lanes(strained):
    plan = HarmonicPackingPlan(100, 8, lane_sequences=10)
    packed = packing.pack(
        strained.range(4000).selectExpr("25 AS length"), plan
    ).collect()
    group_and_check_sequences(packed, plan)
    lane_counts = Counter(piece.sequence_id // plan.classes % 100 for piece in packed)
    assert len(packed) == 4000 and max(lane_counts.values()) < 80


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        packing.pack(spark.range(1).selectExpr("id + 4097 AS length"))
