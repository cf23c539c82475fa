from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from claimdock.llm import queries, simhash
from claimdock.llm.golay import GolayCode
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD_PATTERN,
    add_conflicting_columns,
    doc,
    create_documents_df,
    random_text,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(vertices, edges):
    """Map each vertex to its connected component in the graph defined by `edges`."""
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_pairs_within(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(docs):
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    components = classes(fingerprints, all_pairs_within(fingerprints, 2))
    min_doc_ids = {}
    docs_with_ids = (
        (row["doc_id"], value)
        for row, value in zip(docs, fingerprints)
        if row["doc_id"] is not None
    )
    for doc_id, value in sorted(docs_with_ids):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (row["doc_id"], f"{value:016x}", min_doc_ids.get(components[value]))
        for row, value in zip(docs, fingerprints)
    ]


def make_near_duplicate_chain(count):
    """Build documents that each differ from the previous by one word, so the first and last match only transitively."""
    words = random_text("original", 3000).split()
    return [
        doc(n, " ".join(random_text("edit", n).split() + words[n:]))
        for n in range(count)
    ]


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = GolayCode().nearby(np.arange(2048))
    assert np.bincount([len(set(row)) for row in codewords]).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


def test_fingerprints_within_hamming_distance_two_share_a_key():
    code = GolayCode()
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    )
    for value in np.random.default_rng(0).integers(0, 2**64, 40, np.uint64):
        base_keys, *neighbor_keys = code.keys(
            pa.array(np.append(value, value ^ flip_masks).view(np.int64))
        ).to_pylist()
        assert len(set(base_keys)) == len(base_keys) <= 18
        assert not any(set(base_keys).isdisjoint(keys) for keys in neighbor_keys)


@pytest.mark.parametrize("distance, bucket_limit", [(2, 1000), (2, 4), (2, 0), (1, 4)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(0), set()
    for centroid in (rng.getrandbits(64) for _ in range(6)):
        flip_masks = [1 << bit for bit in [63, *rng.sample(range(63), 17)]]
        fingerprints |= {
            (centroid ^ sum(rng.sample(flip_masks, rng.randint(0, 5)))) - 2**63
            for _ in range(100)
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_similarity_edges(
        fingerprints_df, distance, bucket_limit
    ).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, all_pairs_within(fingerprints, distance)
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="at most 2"):
        simhash.build_similarity_edges(spark.range(1).toDF("fingerprint"), 3)


def test_near_duplicate_documents_matches_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir),
        reference_components(sample_docs),
    )


def test_components_match_brute_force_on_chains_duplicates_and_edge_cases(
    strained, tmp_path
):
    duplicates = [doc(key, "Two WORDS") for key in range(100, 400)] + [
        doc(None, "two words")
    ]
    docs = [*make_near_duplicate_chain(60), *EDGE_CASE_DOCS, *duplicates]
    add_conflicting_columns(create_documents_df(strained, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = reference_components(docs)
    assert len({value for _, value, _ in expected[:60]}) > 2 * len(
        {component_id for *_, component_id in expected[:60]}
    )
    assert_same_rows(
        queries.near_duplicate_documents(strained, str(tmp_path)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    first, second = make_near_duplicate_chain(2)
    expected_docs = [
        first,
        doc(7, random_text(7, 50)),
        doc(7, random_text("id", 50)),
        doc(None, random_text(8, 50)),
        doc(9, None),
    ]
    duplicates = [
        second,
        {**first, "doc_id": None},
        doc(10, ""),
        doc(11, random_text(7, 50).upper()),
        *expected_docs[1::2],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, duplicates + expected_docs))
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(deduplicated_df),
        (tuple(row.values()) for row in expected_docs),
    )
