"""BPE encoding and decoding of text columns using streaming transducers.

Both are projections, so there is no shuffle and a failed task is simply retried. Apart from its input
and output, a task holds one block of text in memory, regardless of document or word length.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from claimdock.llm.batches import (
    iter_blocks,
    unflatten_bytes,
    flatten_bytes,
    map_blocks,
    sanitize_utf8,
)
from claimdock.llm.vocabulary import Vocabulary

#: Bytes of text encoded per block. Duplicate words within a block are encoded only once.
ENCODE_BLOCK_SIZE = 8 << 20
#: Number of text bytes or token IDs per streaming chunk.
_STREAM_CHUNK_SIZE = 1 << 16
#: A word ending within this many characters of the end of the input may still change: "'r" can become "'re".
_WORD_LOOKAHEAD = 2

# Normalizing text outside the Latin blocks, or with a dotted capital I, depends on the Unicode version
# or changes its length, so such text is normalized and split with the tokenizer's own tables.
_NON_LATIN_PATTERN = r"[^\x00-\x1b\x20-\x{12f}\x{131}-\x{24f}]"
# A segment that is a single lowercase word needs no normalization or splitting.
_SINGLE_WORD_PATTERN = r"^ ?[a-zß-öø-ÿ]+$"
# A character that never composes with the preceding one: anything but a mark or a Hangul vowel or final.
_STARTER_PATTERN = r"(?r)[^\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]"
# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def encode(
    text: str | Column, vocabulary: Vocabulary, block: int = ENCODE_BLOCK_SIZE
) -> Column:
    """Encode the full text as an `array<int>` of token IDs, matching the tokenizers library.

    Null or empty text yields an empty array. Text longer than `block` bytes is streamed, with the same
    result. Added tokens found in the text map to their own IDs. Other rows and columns have no effect.
    """
    return map_blocks(
        sanitize_utf8(text), Encoder(vocabulary, block).encode, "array<int>", block
    )


def decode(ids: str | Column, vocabulary: Vocabulary, readable: bool = False) -> Column:
    """Decode token IDs to text, matching the tokenizers library with special tokens retained.

    If the tokenizer file has no decoder, token names are joined with spaces, unless `readable` is set
    to reconstruct the words. Null and unknown IDs are skipped, a null array yields an empty string,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    return map_blocks(ids, Decoder(vocabulary, readable).decode, "string")


def round_trip(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one pass, returning a struct of the token `ids` and the `decoded` text."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(encoder.encode, iter_blocks(batches, ENCODE_BLOCK_SIZE)):
            for id_block in iter_blocks([ids]):
                yield pa.StructArray.from_arrays(
                    [id_block, decoder.decode(id_block)], ["ids", "decoded"]
                )

    return F.arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
        sanitize_utf8(text)
    )


class Encoder:
    """Normalizes text, splits it into words, and runs each word through the merge transducer."""

    def __init__(self, vocabulary: Vocabulary, block: int = ENCODE_BLOCK_SIZE):
        self._transducer = vocabulary.transducer
        self._folds = vocabulary.folds
        self._block = block
        self._added = vocabulary.added
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._latin_words = regex.compile(vocabulary.word_pattern)
        self._any_words = pre_tokenizers.Split(
            Regex(vocabulary.word_pattern), "removed", invert=True
        )
        self._folding = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        ambiguous_lead_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._added),
        ]
        self._opens_word = ~np.isin(np.arange(256), ambiguous_lead_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text in a block. A text over the block size is streamed in chunks."""
        data, offsets = flatten_bytes(texts)
        if len(texts) == 1 and len(data) > self._block:
            chunks = codecs.iterdecode(
                map(bytes, _iter_chunks(data, min(_STREAM_CHUNK_SIZE, self._block))),
                "utf-8",
            )
            id_chunks = [np.array(ids, np.int32) for ids in self.stream(chunks)]
            return pa.array([np.concatenate(id_chunks)], pa.list_(pa.int32()))
        boundaries = self._resets(data, offsets)
        segments = pc.dictionary_encode(unflatten_bytes(data, boundaries))
        ids = self._encode_stretches(segments.dictionary.cast(pa.string())).take(
            segments.indices
        )
        return _concat_lists(ids, np.searchsorted(boundaries, offsets))

    def stream(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        """Encode one text incrementally, yielding the token IDs finalized by each chunk.

        `raw_buffer` holds a possible added-token prefix and the last character with its combining marks.
        `pending` holds the unfinalized tail of the last words, of which `emitted_bytes` were already emitted.
        """
        raw_buffer, pending, emitted_bytes = "", "", 0
        for chunk, is_final in _with_final_flag(chunks):
            raw_buffer += chunk
            stable_len = len(raw_buffer) if is_final else self._settled(raw_buffer)
            parts = self._added_pattern.split(raw_buffer[:stable_len])
            raw_buffer = raw_buffer[stable_len:]
            ids = []
            for text, added_token in zip(parts[::2], [*parts[1::2], None]):
                stable_ids, pending, emitted_bytes = self._advance(
                    pending + self._fold(text),
                    emitted_bytes,
                    is_final or bool(added_token),
                )
                ids += stable_ids + ([self._added[added_token]] if added_token else [])
            yield ids

    def _settled(self, raw_buffer: str) -> int:
        """Return the length of the prefix whose added-token splits and normalization can no longer change."""
        limit = max(0, len(raw_buffer) - max(map(len, self._added), default=0))
        starter = regex.search(_STARTER_PATTERN, raw_buffer[:limit])
        boundary = starter.start() if starter else 0
        return max(
            [
                boundary,
                *(
                    m.end()
                    for m in self._added_pattern.finditer(raw_buffer)
                    if m.start() < boundary
                ),
            ]
        )

    def _advance(
        self, text: str, emitted_bytes: int, is_final: bool
    ) -> tuple[list[int], str, int]:
        """Return the finalized IDs of normalized `text`, and the updated `pending` and `emitted_bytes`."""
        words = []
        stable_end = len(text) - (0 if is_final else _WORD_LOOKAHEAD)
        prefix_ids, pending = [], ""
        for word, (start, end) in self._any_words.pre_tokenize_str(text):
            if end > stable_end:
                prefix = text[start : max(start, stable_end - 1)].encode()
                prefix_ids, consumed_bytes = self._transducer.run_open(
                    prefix[emitted_bytes:]
                )
                consumed_text = prefix[: emitted_bytes + consumed_bytes].decode(
                    errors="ignore"
                )
                pending = text[start + len(consumed_text) :]
                emitted_bytes = (
                    emitted_bytes + consumed_bytes - len(consumed_text.encode())
                )
                break
            words.append(word.encode()[emitted_bytes:])
            emitted_bytes = 0
        encoded_words = self._transducer.run(pa.array(words, pa.binary()))
        return (
            encoded_words.values.to_numpy().tolist() + prefix_ids,
            pending,
            emitted_bytes,
        )

    def _resets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the encoder state resets, which delimit independent segments.

        These are text boundaries, a space before a word, and a comma or period after a letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = self._opens_word[data[space_offsets + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Return the token IDs of each independent text segment."""
        word_chunks = list(
            map(self._split, iter_blocks([segments], _STREAM_CHUNK_SIZE))
        )
        words = pa.chunked_array(word_chunks, pa.list_(pa.string())).combine_chunks()
        distinct = pc.dictionary_encode(words.values)
        ids = _concat_lists(
            self._transducer.run(distinct.dictionary).take(distinct.indices),
            words.offsets,
        )
        has_added_token = np.zeros(len(segments), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(segments, token).to_numpy(
                zero_copy_only=False
            )
        if not has_added_token.any():
            return ids
        streamed_ids = [
            list(chain(*self.stream([text])))
            for text in segments.filter(has_added_token).to_pylist()
        ]
        return _interleave(
            has_added_token,
            pa.array(streamed_ids, ids.type),
            ids.filter(~has_added_token),
        )

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into normalized words."""
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pc.ascii_ltrim(segments.filter(is_word), " " if self._folds else "")
        single_word_lists = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
        return _interleave(
            is_word,
            single_word_lists,
            self._split_by_pattern(segments.filter(~is_word)),
        )

    def _split_by_pattern(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_numpy(zero_copy_only=False)
        words = list(
            map(
                self._latin_words.findall,
                map(str.lower, texts) if self._folds else texts,
            )
        )
        for i in pc.indices_nonzero(
            pc.match_substring_regex(segments, _NON_LATIN_PATTERN)
        ).to_pylist():
            words[i] = [
                word
                for word, _ in self._any_words.pre_tokenize_str(self._fold(texts[i]))
            ]
        return pa.array(words, pa.list_(pa.string()))

    def _fold(self, text: str) -> str:
        return self._folding.normalize_str(text) if self._folds else text


class Decoder:
    """Decodes token IDs to text, buffering up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._joins_names = not (vocabulary.has_decoder or readable)
        prefixed_names = (
            f" {name}".encode() if name else b"" for name in vocabulary.names
        )
        self._bytes = pa.array(
            prefixed_names if self._joins_names else vocabulary.contents,
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        texts = (
            "".join(self.stream(_iter_chunks(row, _STREAM_CHUNK_SIZE)))
            for row in np.split(ids, end_offsets[:-1])
        )
        return pa.array(texts, pa.string())

    def stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode token IDs incrementally, yielding the characters completed by each chunk."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        leading_space = int(self._joins_names)
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            data, _ = flatten_bytes(
                self._bytes.take(ids[(ids >= 0) & (ids < len(self._bytes))])
            )
            yield utf8_decoder.decode(data[leading_space:].tobytes())
            leading_space = 0 if len(data) else leading_space
        yield utf8_decoder.decode(b"", final=True)


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate consecutive `lists` within each group delimited by `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Take the next value from `if_true` or `if_false` for each element of `mask`."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _with_final_flag(chunks: Iterable[str]) -> Iterator[tuple[str, bool]]:
    for chunk in chunks:
        yield chunk, False
    yield "", True
