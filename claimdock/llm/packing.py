"""Harmonic packing of token sequences (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985).

A piece is in size class k if it takes more than 1/(k+1) and at most 1/k of a sequence, so any k such
pieces fit in one sequence. This avoids a global sort or search: each class is hash-partitioned into
lanes of bounded size, and each lane is packed independently, k pieces per sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.llm.batches import (
    iter_blocks,
    unflatten_bytes,
    lengths_to_offsets,
    sanitize_utf8,
)
from claimdock.llm.bpe import ENCODE_BLOCK_SIZE, Encoder
from claimdock.llm.rows import nest_row, materialize_for_join, unnest_row
from claimdock.llm.vocabulary import Vocabulary
from claimdock.runtime import spill

#: Token ids are stored as little-endian uint32 so that a trainer can memory-map them.
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class HarmonicPackingPlan:
    """Configuration for sequence packing."""

    capacity: int = 4096
    #: Pieces of at most 1/`classes` of a sequence share the last size class, which is packed by length.
    classes: int = 16
    #: Maximum unused fraction of a piece's slot. At 1, a piece that fits in a sequence is never split.
    most_slack: float = 1 / 16
    #: Target number of sequences per lane. Each lane ends with a partially filled sequence.
    lane_sequences: int = 128

    def piece_lengths(self, num_tokens: int) -> list[int]:
        """Split a token count into piece lengths, starting with full sequences.

        A remainder with too much slack for its size class is split at the next class's slot size.
        """
        num_full, remainder = divmod(num_tokens, self.capacity)
        lengths = [self.capacity] * num_full
        while remainder:
            k = self.capacity // remainder
            fits_class = k >= self.classes or remainder >= (1 - self.most_slack) * (
                self.capacity // k
            )
            lengths.append(remainder if fits_class else self.capacity // (k + 1))
            remainder -= lengths[-1]
        return lengths


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    plan: HarmonicPackingPlan = HarmonicPackingPlan(),
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces sized for `pack`.

    Each output row has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and binary
    `ids`. Null or empty text produces only the end id. Every input row is treated as a document, even if
    its `doc_id` is null or duplicated, and long documents are never truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    split_fn = partial(
        _encode_and_split, encoder=Encoder(vocabulary), end_id=end_id, plan=plan
    )
    return texts.mapInArrow(
        split_fn,
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(
    pieces: DataFrame, plan: HarmonicPackingPlan = HarmonicPackingPlan()
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Its `length` must be between 1 and the capacity.

    Offsets are contiguous from 0 within a sequence; sequence ids may have gaps. Existing columns with
    either name are replaced. All columns are shuffled, so drop unneeded ones first. The result is
    independent of input partitioning unless there are enough exact duplicate rows to overload a lane.
    """
    is_valid_length = F.col("length").between(1, plan.capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error("a piece does not fit a sequence")
    )
    size_class = (
        F.least(F.floor(plan.capacity / length), F.lit(plan.classes))
        .cast("int")
        .alias("k")
    )
    sort_keys = F.xxhash64("*").alias("draw"), F.monotonically_increasing_id().alias(
        "serial"
    )
    assigned = _assign_lanes(
        spill(nest_row(pieces, "length", size_class, *sort_keys)), plan
    )

    lane_window = Window.partitionBy("k", "lane").orderBy("draw", "serial")
    running_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lane_offset = F.sum("length").over(running_window) - F.col("length")
    assigned = assigned.withColumns(
        {"pieces_before": F.row_number().over(lane_window) - 1, "before": lane_offset}
    )
    # In the last size class, a sequence accepts pieces only while the longest possible piece still fits.
    stride = plan.capacity - plan.capacity // plan.classes + 1
    sequence_index = F.expr(
        f"IF(k < {plan.classes}, pieces_before DIV k, before DIV {stride})"
    )
    sequence_id = (
        (sequence_index * F.col("lanes") + F.col("lane")) * plan.classes
        + F.col("k")
        - 1
    )
    offset = F.col("before") - F.min("before").over(
        Window.partitionBy("k", "lane", sequence_index)
    )
    return unnest_row(assigned, sequence_id=sequence_id, offset=offset)


def build_sequences(
    packed: DataFrame, pad_id: int, plan: HarmonicPackingPlan = HarmonicPackingPlan()
) -> DataFrame:
    """Return one row per `sequence_id` with its binary `ids`, padded to capacity, and `piece_lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        plan.capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _assign_lanes(pieces: DataFrame, plan: HarmonicPackingPlan) -> DataFrame:
    """Add each piece's `lane` and its size class's lane count (`lanes`), redistributing skewed lanes."""
    lane_capacity = plan.capacity * plan.lane_sequences
    tokens_by_class = dict(pieces.groupBy("k").agg(F.sum("length")).collect())
    num_lanes = F.lit(
        [
            -(-tokens_by_class.get(k, 1) // lane_capacity)
            for k in range(plan.classes + 1)
        ]
    )[F.col("k")]

    def hash_to_lane(hash_value: Column) -> Column:
        return F.pmod(hash_value, F.col("lanes"))

    assigned = pieces.withColumn("lanes", num_lanes).withColumn(
        "lane", hash_to_lane(F.col("draw"))
    )
    loads = assigned.groupBy("k", "lane").agg(F.sum("length").alias("overload"))
    assigned = assigned.join(
        materialize_for_join(loads.filter(F.col("overload") > 4 * lane_capacity)),
        ["k", "lane"],
        "left",
    )
    fallback_lane = hash_to_lane(F.xxhash64("serial"))
    return assigned.withColumn(
        "lane", F.when(F.isnull("overload"), F.col("lane")).otherwise(fallback_lane)
    )


def _encode_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    plan: HarmonicPackingPlan,
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, ENCODE_BLOCK_SIZE):
        encoded = encoder.encode(block["text"])
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), doc_offsets[1:], end_id
        )
        doc_tokens = np.diff(doc_offsets).astype(np.int64) + 1
        lengths_by_doc = [
            plan.piece_lengths(num_tokens) for num_tokens in doc_tokens.tolist()
        ]
        doc_indices = np.repeat(
            np.arange(len(lengths_by_doc)), list(map(len, lengths_by_doc))
        )
        piece_offsets = lengths_to_offsets(
            [length for lengths in lengths_by_doc for length in lengths]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": unflatten_bytes(
                    ids, piece_offsets * _TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )
