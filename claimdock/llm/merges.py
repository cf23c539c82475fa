"""BPE merges implemented as a byte-to-token transducer with bounded lookahead.

Later bytes in a word can only affect earlier tokens within a distance determined by the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Words of any length can therefore
be processed with a fixed-size sliding window, emitting tokens as soon as they are stable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from claimdock.llm.batches import flatten_bytes, lengths_to_offsets

_NO_MERGE = np.iinfo(np.uint32).max
#: Target total size of the windows processed in one step; small enough to fit in the CPU cache.
_STEP_BYTES = 1 << 17


def compute_required_lookahead(
    rules: list[tuple[int, int, int]], token_sizes: list[int]
) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Merges apply in list order. The unstable suffix starts at the end of the input, and a rule (left,
    right) extends it over `left` if `right` can start that suffix. `max_suffix_bytes` tracks the longest
    unstable suffix starting with each token. One extra byte accounts for the end-of-word marker.
    """
    max_suffix_bytes = [0] * len(token_sizes)
    for left, right, merged in rules:
        max_suffix_bytes[left] = max(
            max_suffix_bytes[left], max_suffix_bytes[right] + token_sizes[left]
        )
        max_suffix_bytes[merged] = max(max_suffix_bytes[merged], max_suffix_bytes[left])
    return max(max_suffix_bytes, default=0) + 1


class MergeTransducer:
    """Encodes words as token ids in vectorized batches.

    `rules` lists (left, right, merged) ids in priority order; a rule cannot use tokens created by later
    rules. `token_sizes` gives each token's length in bytes. `inner` and `final` map the 256 byte values
    to their ids inside a word and at the end of a word, respectively.
    """

    def __init__(
        self,
        rules: list[tuple[int, int, int]],
        token_sizes: list[int],
        inner: list[int],
        final: list[int],
    ):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        self.lookahead = compute_required_lookahead(rules, token_sizes)
        #: Sized so that a full window always contains a stable token and overlaps little with the next.
        self.window = 64 * self.lookahead + max(token_sizes)
        self.sizes = np.array(token_sizes, np.int32)
        self._pairs = pd.Index(left * len(token_sizes) + right)
        self._merged = merged.astype(np.int32)
        self._inner = np.array(inner, np.int32)
        self._final = np.array(final, np.int32)

    def run(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. All `words` must be complete and non-empty."""
        data, offsets = flatten_bytes(words)
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        word_indices = [np.empty(0, np.int32)]
        tokens = [np.empty(0, np.int32)]
        while len(pending := np.flatnonzero(cursors < ends).astype(np.int32)):
            batch_ids = (
                np.cumsum(np.minimum(ends - cursors, self.window)[pending])
                // _STEP_BYTES
            )
            for batch in np.split(pending, np.flatnonzero(np.diff(batch_ids)) + 1):
                ids, counts, bytes_consumed = self._step(
                    data, cursors[batch], ends[batch], complete=True
                )
                word_indices.append(np.repeat(batch, counts))
                tokens.append(ids)
                cursors[batch] += bytes_consumed
        word_indices = np.concatenate(word_indices)
        ordered_ids = np.concatenate(tokens)[np.argsort(word_indices, kind="stable")]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
            ordered_ids,
        )

    def run_open(self, word_prefix: bytes) -> tuple[list[int], int]:
        """Return the stable token ids of an incomplete word and the number of bytes consumed."""
        data = np.frombuffer(word_prefix, np.uint8)
        tokens = []
        cursor = 0
        while len(data) - cursor > self.lookahead:
            ids, _, bytes_consumed = self._step(
                data, np.array([cursor]), np.array([len(data)]), complete=False
            )
            if not len(ids):
                break
            tokens += ids.tolist()
            cursor += int(bytes_consumed[0])
        return tokens, cursor

    def _step(
        self, data: np.ndarray, cursors: np.ndarray, ends: np.ndarray, complete: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode one window per word, returning stable tokens and their per-word counts and byte totals."""
        widths = np.minimum(ends - cursors, self.window)
        is_final_window = complete & (cursors + widths == ends)
        offsets = lengths_to_offsets(widths)
        window_bytes = data[
            np.arange(offsets[-1]) + np.repeat(cursors - offsets[:-1], widths)
        ]
        symbols = self._inner[window_bytes]
        word_ends = offsets[1:][is_final_window] - 1
        symbols[word_ends] = self._final[window_bytes[word_ends]]

        positions = np.flatnonzero(self._merge(symbols, widths))
        tokens = symbols[positions]
        token_offsets = np.searchsorted(positions, offsets)
        stable_ends = offsets[1:] - np.where(is_final_window, 0, self.lookahead)
        is_stable = positions + self.sizes[tokens] <= np.repeat(
            stable_ends, np.diff(token_offsets)
        )
        bytes_consumed = np.add.reduceat(
            self.sizes[tokens] * is_stable, token_offsets[:-1]
        )
        return (
            tokens[is_stable],
            np.add.reduceat(is_stable, token_offsets[:-1]),
            bytes_consumed,
        )

    def _merge(self, symbols: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Merge each window in place and return a token-start mask. Each token overwrites its first symbol."""
        starts_token = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(widths):
            offsets = lengths_to_offsets(widths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, widths)
            is_active = target_ranks != _NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[positions[merge_indices]] = self._merged[ranks[merge_indices]]
            starts_token[positions[merge_indices + 1]] = is_active[
                merge_indices + 1
            ] = False

            changed = np.zeros(len(positions), bool)
            changed[merge_indices] = changed[merge_indices - 1] = True
            widths = np.add.reduceat(is_active, offsets[:-1])[min_ranks != _NO_MERGE]
            active_indices = np.flatnonzero(is_active)
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_pairs = np.flatnonzero(changed[active_indices[:-1]])
            ranks[stale_pairs] = self._rank(
                symbols[positions[stale_pairs]], symbols[positions[stale_pairs + 1]]
            )
        return starts_token

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get -1, which wraps to `_NO_MERGE`."""
        return self._pairs.get_indexer(
            left.astype(np.int64) * len(self.sizes) + right
        ).astype(np.uint32)


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. "aaaa"), starting with the leftmost."""
    starts_run = np.diff(pair_indices, prepend=-2) > 1
    if starts_run.all():
        return pair_indices
    return pair_indices[
        (pair_indices - np.maximum.accumulate(pair_indices * starts_run)) % 2 == 0
    ]
