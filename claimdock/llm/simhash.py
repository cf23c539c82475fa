"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated before any comparison. Distinct fingerprints are bucketed by Golay key,
candidate pairs are verified by Hamming distance, and Spark groups them into connected components.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.llm.batches import map_blocks, to_utf8_bytes
from claimdock.llm.golay import MAX_DISTANCE, GolayCode
from claimdock.llm.rows import (
    IDENTITY_COLUMNS,
    nest_with_identity,
    materialize_for_join,
    nulls_last_sort_key,
)
from claimdock.operators.graph import connected_components
from claimdock.operators.skew import join_group_aggregates
from claimdock.runtime import spill

#: Maximum bucket size for pairwise comparison. Larger buckets use an exact, linear-time algorithm.
BUCKET_LIMIT = 32
_SEED = 42
#: Number of shingle hashes per batch when counting bits.
_STRIDE = 1 << 16


def compute_fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a bigint.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_blocks(to_utf8_bytes(text), hash_block, "bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its component.

    Fingerprints within Hamming distance `max_distance` are connected. Rows with a null `doc_id` are
    connected like any other, and a component with only such rows has a null id. Null and empty texts share
    fingerprint 0, and long texts are not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    clustered = _with_component_leaders(docs, shingle_words, max_distance, bucket_limit)
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each component, preserving all columns.

    Ties are broken by a hash of the text. If the hashes also tie, one of those rows is kept arbitrarily.
    """
    clustered = _with_component_leaders(
        docs, shingle_words, max_distance, bucket_limit
    ).filter("shared")
    is_leader = (F.col("leader") == nulls_last_sort_key(*IDENTITY_COLUMNS)).alias(
        "leads"
    )
    duplicate_keys = materialize_for_join(
        clustered.groupBy(*IDENTITY_COLUMNS, is_leader)
        .count()
        .filter("NOT leads OR count > 1")
    )
    deduplicated = join_group_aggregates(
        nest_with_identity(docs), duplicate_keys, IDENTITY_COLUMNS, "left_anti"
    )
    if not (duplicate_leaders := duplicate_keys.filter("leads")).isEmpty():
        unique_leaders = join_group_aggregates(
            nest_with_identity(docs), duplicate_leaders, IDENTITY_COLUMNS, "left_semi"
        ).dropDuplicates([*IDENTITY_COLUMNS])
        deduplicated = deduplicated.unionByName(unique_leaders)
    return deduplicated.select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Given distinct `fingerprint`s, return enough edges (a, b) to connect all pairs within `max_distance`.

    Every edge is verified. Each fingerprint is compared with at most `bucket_limit` others per key.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find pairs that differ in at most {MAX_DISTANCE} bits"
        )
    keys = map_blocks("fingerprint", GolayCode().keys, "array<bigint>")
    bucketed = spill(fingerprints.select("fingerprint", F.explode(keys).alias("key")))
    bucket_sizes = (
        bucketed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = spill(bucketed.join(materialize_for_join(bucket_sizes), "key"))

    small_buckets = members.filter(F.col("size") <= bucket_limit)
    pairs = small_buckets.selectExpr("key", "fingerprint AS a").join(
        small_buckets.selectExpr("key", "fingerprint AS b"), "key"
    )
    large_bucket_members = (
        members.filter(F.col("size") > bucket_limit).select("fingerprint").distinct()
    )
    candidates = (
        pairs.filter("a < b")
        .select("a", "b")
        .union(_find_midpoint_candidates(large_bucket_members))
    )
    return candidates.filter(F.expr("bit_count(a ^ b)") <= max_distance).distinct()


def _find_midpoint_candidates(fingerprints: DataFrame) -> DataFrame:
    """Generate candidate edges for fingerprints in oversized buckets without pairwise comparison.

    Two fingerprints within Hamming distance 2 are both within distance 1 of some midpoint. A midpoint has
    at most 65 such fingerprints, so it is enough to link each of them to the one nearest the midpoint.
    """
    flip_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    neighbors = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(flip_masks).alias("flip")
    )
    nearest = F.min(F.struct(F.expr("flip != 0"), "a")).over(
        Window.partitionBy(F.expr("a ^ flip"))
    )
    return neighbors.select("a", nearest.a.alias("b")).filter("a != b")


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's identity, `fingerprint`, component `leader` and `shared` (multi-row component) flag."""
    hashes = F.xxhash64("text").alias("text_hash"), compute_fingerprint(
        "text", shingle_words
    ).alias("fingerprint")
    fingerprints = spill(docs.select("doc_id", *hashes))
    row_key = nulls_last_sort_key(*IDENTITY_COLUMNS)
    distinct = spill(
        fingerprints.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        build_similarity_edges(distinct, max_distance, bucket_limit)
    ).toDF("fingerprint", "root")
    roots = roots.union(roots.select("root", "root").distinct())

    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = spill(duplicates.withColumn("root", F.coalesce("root", "fingerprint")))
    leaders = join_group_aggregates(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    joined = fingerprints.join(
        materialize_for_join(leaders.select("fingerprint", "leader")),
        "fingerprint",
        "left",
    )
    return joined.withColumns(
        {"shared": F.isnotnull("leader"), "leader": F.coalesce("leader", row_key)}
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _STRIDE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )
