"""Weighted rendezvous hashing of records to shards (Thaler and Ravishankar, 1998).

Each key is assigned to the shard with the highest score, which depends only on the key, the shard and
its weight. Adding, removing or reweighting a shard therefore only moves rows to or from that shard.
The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimdock.llm.rows import nest_row, unnest_row
from claimdock.operators.skew import count_before, with_running_aggregates

#: A count of equally weighted shards numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: str | Column, shards: ShardSpec) -> Column:
    """Return the shard id for `key`. Keys are distributed in proportion to shard weights.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    candidates_sql = ", ".join(
        f"struct({shard:d} AS shard, {float(w)}D AS weight)"
        for shard, w in weights.items()
    )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_string, candidate.shard), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-candidate.weight / F.ln(uniform)).alias("bid"),
            candidate.shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.expr(f"array({candidates_sql})"), score_shard)
    ).shard


def assign_shards(df: DataFrame, key: str, shards: ShardSpec) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based row index within the shard, ordered by a hash of `key`.

    Rows with the same key, including null, get the same shard and distinct slots. Existing `shard` and
    `slot` columns are replaced, other columns are preserved, and empty input returns no rows. Large
    shards are numbered in separate ranges so that no single task processes the whole shard.
    """
    key_hash = F.xxhash64(F.col(key).cast("string"))
    row_id = F.monotonically_increasing_id()
    sharded = nest_row(
        df,
        shard_for_key(key, shards).alias("shard"),
        key_hash.alias("draw"),
        row_id.alias("serial"),
    )
    numbered = with_running_aggregates(
        sharded, ["shard"], ["draw", "serial"], slot=count_before()
    )
    return unnest_row(numbered, shard=F.col("shard"), slot=F.col("slot"))


def find_shard_moves(
    df: DataFrame, key: str, old_shards: ShardSpec, new_shards: ShardSpec
) -> DataFrame:
    """Return the rows that resharding moves, with `from_shard` and `to_shard`. Requires no shuffle."""
    sharded = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_shards),
            "to_shard": shard_for_key(key, new_shards),
        }
    )
    return sharded.filter("from_shard != to_shard")


def write_shards(df: DataFrame, key: str, shards: ShardSpec, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Spark splits large shards across multiple tasks."""
    sharded = df.withColumn("shard", shard_for_key(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
