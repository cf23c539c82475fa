from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from claimdock.llm import queries, token_counts
from claimdock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from claimdock.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    get_executed_plan,
    random_text,
    tokenizers,
    write_documents,
)
from tests.support.compare import assert_same_rows

SECTION_ASSIGNMENT_RULES = {
    "first": min,
    "last": max,
    "majority": lambda section_ids: max(sorted(section_ids), key=section_ids.count),
}


def reference_token_counts(doc_id, text, sections, tokenizer_name, rule):
    """Yield the expected rows, using a character-to-section mapping and offsets from the tokenizers library."""
    text, sections = text or "", [
        (label, max(length or 0, 0)) for label, length in sections or []
    ]
    if not sections or sum(length for _, length in sections) < len(text):
        sections.append((None, len(text)))
    char_to_section = [
        i for i, (_, length) in enumerate(sections) for _ in range(length)
    ][: len(text)]
    offsets = (
        tokenizers(tokenizer_name)[1].encode(text, add_special_tokens=False).offsets
    )
    n_tokens = Counter()
    n_crossing = Counter()
    section_lengths = Counter(char_to_section)
    section_start = 0
    for start, end in offsets:
        section_id = SECTION_ASSIGNMENT_RULES[rule](char_to_section[start:end])
        n_tokens[section_id] += 1
        n_crossing[section_id] += char_to_section[start] != char_to_section[end - 1]
    for i, (label, _) in enumerate(sections):
        yield doc_id, label, i, section_start, section_start + section_lengths[
            i
        ], n_tokens[i], n_crossing[i], len(offsets)
        section_start += section_lengths[i]


@pytest.mark.parametrize(
    "name, rule",
    [
        (WORD_TOKENIZER, "majority"),
        *((BYTE_TOKENIZER, rule) for rule in SECTION_ASSIGNMENT_RULES),
    ],
)
def test_token_counts_match_reference_for_random_sections(spark, name, rule):
    rng = random.Random(0)
    texts = [
        random_text(n, rng.randint(0, 12), "theinaÉ中🙂\n") + " understanding"
        for n in range(80)
    ]
    lengths = [None, -1, 0, 1, 1, 2, 3, 5, 20]
    rows = [
        (key, text, [(f"s{n}", rng.choice(lengths)) for n in range(rng.randint(0, 25))])
        for key, text in [
            *enumerate(texts),
            *((row["doc_id"], row["text"]) for row in EDGE_CASE_DOCS),
        ]
    ] + [(99, "no sections", None)]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, body string, parts array<struct<tag: string, n: int>>"
    )
    counts_df = token_counts.count_tokens(
        add_conflicting_columns(docs_df),
        "body",
        "parts",
        resolve_tokenizer_path(name),
        rule,
    )
    assert_same_rows(
        counts_df,
        (
            expected_row
            for row in rows
            for expected_row in reference_token_counts(*row, name, rule)
        ),
    )


def test_tokens_of_concatenated_text_are_counted_per_field(spark):
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, 'Hello' AS title, string(NULL) AS lead, 'world' AS body"
    )
    text, sections = token_counts.concat_fields_with_sections(
        ["title", "lead", "body"], " "
    )
    counts_df = token_counts.count_tokens(
        docs_df, text, sections, resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    expected = [("title", 0, 6, 1, 0), ("lead", 6, 6, 0, 0), ("body", 6, 12, 2, 1)]
    assert_same_rows(
        counts_df.select("name", "start", "end", "n_tokens", "n_crossing"), expected
    )


def test_count_sentence_tokens_matches_reference_without_shuffle(
    spark, sample_docs, tmp_path
):
    docs, expected = sample_docs + EDGE_CASE_DOCS, []
    for row in docs:
        matches = re.findall(token_counts.SENTENCE_PATTERN, row["text"] or "")
        sentences = [("sentence", len(sentence)) for sentence in matches]
        assert sum(length for _, length in sentences) == len(row["text"] or "")
        expected += reference_token_counts(
            row["doc_id"], row["text"], sentences, BYTE_TOKENIZER, "majority"
        )
    result_df = queries.count_sentence_tokens(
        spark, write_documents(spark, docs, tmp_path)
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(result_df, expected)


def test_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_tokens(
            create_documents_df(spark, []),
            "text",
            "parts",
            resolve_tokenizer_path(BYTE_TOKENIZER),
            "half",
        )


def test_counts_tokens_in_unsorted_intervals_and_gaps(spark):
    text = "one two three four five six"
    intervals = [
        ("late", 18, 23),
        ("early", 3, 15),
        None,
        ("over", 7, 13),
        ("open", 2, None),
        ("before", -4, 2),
    ]
    rows = [
        (1, text, intervals),
        (2, text, None),
        (3, None, [("beyond", 0, 9), ("empty", 4, 4)]),
    ]
    schema = "doc_id bigint, text string, marks array<struct<name: string, start: int, end: int>>"
    sections = token_counts.sections_from_intervals("marks")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    counts_df = token_counts.count_tokens(
        spark.createDataFrame(rows, schema), "text", sections, tokenizer_path
    )
    expected = [
        (1, None, 0, 3, 1),
        (1, "early", 3, 7, 1),
        (1, "over", 7, 13, 1),
        (1, None, 13, 18, 1),
        (1, "late", 18, 23, 1),
        (1, None, 23, 27, 1),
        (2, None, 0, 27, 6),
        (3, "beyond", 0, 0, 0),
    ]
    assert_same_rows(
        counts_df.select("doc_id", "name", "start", "end", "n_tokens"), expected
    )
