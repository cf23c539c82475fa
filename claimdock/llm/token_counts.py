"""Token counts per document field or section, based on token character offsets.

Tokenizing each section separately gives counts that do not sum to the document total, because tokens can
cross section boundaries. Instead, each document is encoded once. Its token spans and sections are both
sorted by offset, so they are merge-joined within the row and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimdock.llm.batches import (
    iter_blocks,
    flatten_bytes,
    lengths_to_offsets,
    sanitize_utf8,
)
from claimdock.llm.bpe import ENCODE_BLOCK_SIZE, Encoder
from claimdock.llm.vocabulary import UnsupportedTokenizerError, load_vocabulary

#: Rules for assigning a token that crosses a boundary: to the section containing its first character,
#: its last character, or the most of its characters (ties go to the earliest section).
ALLOCATION_RULES = ("first", "last", "majority")
#: Matches a sentence or the rest of a line, including trailing whitespace.
SENTENCE_PATTERN = r"[^.!?\n]*+[.!?\n]++\s*+|[^.!?\n]++"

_NUMERIC_COLUMNS = ("section", "start", "end", "n_tokens", "n_crossing", "doc_tokens")

#: Start (inclusive) and end (exclusive) character offsets of each token in a text.
Spans = tuple[np.ndarray, np.ndarray]


def sections_from_pattern(text: str | Column, pattern: str, name: str) -> Column:
    """Build a section called `name` for each match of `pattern`. The matches must cover the whole text."""
    matches = F.regexp_extract_all(sanitize_utf8(text), F.lit(pattern), 0)
    return F.transform(matches, lambda match: _section_struct(name, F.length(match)))


def sections_from_intervals(intervals: str | Column) -> Column:
    """Build sections from an unordered array of (name, start, end) intervals, such as text annotations.

    Gaps between intervals become unnamed sections, and an interval that overlaps the next is truncated
    where the next starts. Intervals that are null, empty or have a negative start are dropped.
    """

    def to_sort_key(interval: Column) -> Column:
        return F.struct(
            *(interval[field].alias(field) for field in ("start", "end", "name"))
        )

    def with_gap(interval: Column, next_interval: Column) -> Column:
        start = interval.start
        end = F.least(interval.end, next_interval.start)
        return F.array(
            _section_struct(interval["name"], end - start),
            _section_struct(None, next_interval.start - end),
        )

    typed = F.coalesce(intervals, F.array()).cast(
        "array<struct<name: string, start: bigint, end: bigint>>"
    )
    valid = F.filter(
        typed, lambda interval: (interval.start >= 0) & (interval.start < interval.end)
    )
    ordered = F.sort_array(F.transform(valid, to_sort_key))
    sentinel = F.expr("named_struct('start', 0L, 'end', 0L, 'name', string(NULL))")
    sections = F.flatten(
        F.zip_with(F.array_prepend(ordered, sentinel), ordered, with_gap)
    )
    return F.filter(sections, lambda section: section.length > 0)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated `separator`-terminated fields and a section per field. Null fields are empty."""
    parts = [sanitize_utf8(F.concat(field, F.lit(separator))) for field in fields]
    return F.concat(*parts), F.array(
        *(_section_struct(name, F.length(part)) for name, part in zip(fields, parts))
    )


def count_tokens(
    docs: DataFrame,
    text: str | Column,
    sections: str | Column,
    tokenizer_path: str,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per document section, with `n_tokens` allocated according to `rule`.

    `sections` is an array of consecutive (name, length) structs starting at offset 0, with lengths in
    characters. The output columns are `doc_id`, `name`, `section` (zero-based), `start`, `end`, `n_tokens`,
    `n_crossing` (allocated tokens that also overlap another section) and `doc_tokens` (the document's
    total `n_tokens`).

    Text after the last section becomes an extra unnamed section, which is the only section if none are
    given. Sections past the end of the text or with a null or negative length are empty. Null text is
    treated as empty. Each row is encoded in full as a separate document, even with a null or duplicate
    `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {ALLOCATION_RULES}")
    sections = F.coalesce(sections, F.array()).cast(
        "array<struct<name: string, length: bigint>>"
    )
    df = docs.select(
        "doc_id", sanitize_utf8(text).alias("text"), sections.alias("sections")
    )
    remainder = "length(text) - aggregate(sections, 0L, (sum, section) -> sum + greatest(section.length, 0))"
    with_remainder = f"array_append(sections, named_struct('name', string(NULL), 'length', {remainder}))"
    df = df.withColumn(
        "sections",
        F.expr(
            f"IF(size(sections) = 0 OR {remainder} > 0, {with_remainder}, sections)"
        ),
    )
    id_type = df.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(
        [
            f"doc_id {id_type}",
            "name string",
            *(f"{name} bigint" for name in _NUMERIC_COLUMNS),
        ]
    )
    return df.mapInArrow(
        partial(
            _count_batch_tokens, spans_of=make_span_extractor(tokenizer_path), rule=rule
        ),
        schema,
    )


def make_span_extractor(tokenizer_path: str) -> Callable[[pa.Array], Iterator[Spans]]:
    """For any `tokenizer.json`, a function that gives the spans of the tokens of each text."""
    with suppress(UnsupportedTokenizerError):
        if not (vocabulary := load_vocabulary(tokenizer_path)).folds:
            return partial(
                _spans_by_size, Encoder(vocabulary), vocabulary.transducer.sizes
            )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_spans_by_alignment, tokenizer)


def allocate_tokens(
    spans: Spans, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether it crosses a boundary. Section i is `bounds[i : i + 2]`."""
    starts, ends = spans
    first = np.searchsorted(bounds[1:-1], starts, "right")
    crossing = ends > bounds[first + 1]
    if rule == "first" or not crossing.any():
        return first, crossing
    starts = starts[crossing]
    ends = ends[crossing]
    section = first[crossing]
    last = np.searchsorted(bounds[1:-1], ends, "left")
    assigned = last.copy()
    max_overlap = np.zeros(len(last), np.int64)
    for _ in range((last - section).max() + 1 if rule == "majority" else 0):
        overlap = np.minimum(ends, bounds[section + 1]) - np.maximum(
            starts, bounds[section]
        )
        assigned = np.where(overlap > max_overlap, section, assigned)
        max_overlap = np.maximum(max_overlap, overlap)
        section = np.minimum(section + 1, last)
    first[crossing] = assigned
    return first, crossing


def _section_struct(name: str | Column | None, length: Column) -> Column:
    return F.struct(F.lit(name).cast("string").alias("name"), length.alias("length"))


def _spans_by_size(
    encoder: Encoder, token_sizes: np.ndarray, texts: pa.Array
) -> Iterator[Spans]:
    """Compute spans from cumulative token byte lengths. The tokens must reproduce the text byte for byte."""
    data, bounds = flatten_bytes(texts)
    for text, ids in zip(np.split(data, bounds[1:-1]), encoder.encode(texts)):
        cumulative_chars = np.cumsum(text & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(token_sizes[ids.values.to_numpy()])
        yield cumulative_chars[byte_offsets[:-1]] - 1, cumulative_chars[
            byte_offsets[1:] - 1
        ]


def _spans_by_alignment(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Spans]:
    """Compute spans with the library's slower offset tracking, for tokenizers that modify the text."""
    for text in texts.to_pylist():
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        yield tuple(np.array(offsets, np.int64).reshape(-1, 2).T)


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], spans_of: Callable, rule: str
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, ENCODE_BLOCK_SIZE):
        names, lengths = block["sections"].flatten().flatten()
        sections_per_doc = block["sections"].value_lengths().to_numpy()
        lengths = np.split(
            lengths.fill_null(0).to_numpy().clip(0), np.cumsum(sections_per_doc)[:-1]
        )
        documents = zip(
            spans_of(block["text"]), lengths, pc.utf8_length(block["text"]).to_numpy()
        )
        stats = [
            _count_section_tokens(spans, lengths_to_offsets(sizes).clip(max=end), rule)
            for spans, sizes, end in documents
        ]
        doc_ids = block["doc_id"].take(
            np.repeat(np.arange(len(block)), sections_per_doc)
        )
        yield pa.record_batch(
            [doc_ids, names, *np.hstack(stats)], ["doc_id", "name", *_NUMERIC_COLUMNS]
        )


def _count_section_tokens(spans: Spans, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Return one document's section statistics, with one array row per entry in `_NUMERIC_COLUMNS`."""
    assignments, crossing = allocate_tokens(spans, bounds, rule)
    sections = np.arange(len(bounds) - 1)
    counts = (
        np.bincount(indices, minlength=len(sections))
        for indices in (assignments, assignments[crossing])
    )
    return np.array(
        [
            sections,
            bounds[:-1],
            bounds[1:],
            *counts,
            np.full_like(sections, len(assignments)),
        ]
    )
