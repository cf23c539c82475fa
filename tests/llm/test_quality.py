from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimdock.llm import quality, queries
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

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(row):
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_symbol_heavy_text(seed, num_words=100):
    return random_text(seed, num_words).replace(" ", "* ", num_words // 2)


def test_text_stats_match_reference(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.assess_quality(spark, sample_dir).select(*BASE_COLUMNS),
        map(plain_counts, sample_docs),
    )


def test_assess_handles_edge_cases_and_base_rule_boundaries(strained):
    repeated_text = random_text("half", 15)
    docs = [
        *EDGE_CASE_DOCS,
        doc(1, random_text(1, 49)),
        doc(2, random_text(2, 50)),
        doc(3, f"{repeated_text} {random_text(3, 30)} {repeated_text}"),
        doc(4, f"{repeated_text} {random_text(4, 29)} {repeated_text}"),
        doc(5, "a\n\na\r\na\n \n \na"),
    ]
    assessed_rows = quality.assess(
        add_conflicting_columns(create_documents_df(strained, docs))
    ).collect()
    assert_same_rows(
        [tuple(row[name] for name in BASE_COLUMNS) for row in assessed_rows],
        map(plain_counts, docs),
    )
    kept_counts = Counter(row.doc_id for row in assessed_rows if row.kept)
    assert kept_counts == {2: 1, 1007: 1, 1009: 1, None: 1, -5: 2, 1010: 2}


def test_thresholds_are_computed_per_language_and_source(spark):
    long_words = {"word_length": (9, 13)}
    docs = [
        *(doc(n, random_text(n, 100)) for n in range(60)),
        *(doc(n, make_symbol_heavy_text(n), source="manuals") for n in range(100, 160)),
        *(doc(n, random_text(n, 100, **long_words), "de") for n in range(200, 260)),
        *(doc(n, make_symbol_heavy_text("flood")) for n in range(1000, 1300)),
        doc(900, make_symbol_heavy_text(900)),
        doc(901, random_text(901, 100, **long_words)),
        doc(902, random_text(902, 100), "de"),
        doc(903, random_text(903, 100), "de", "too small"),
        doc(904, random_text(904, 100, **long_words), "de", "too small"),
        doc(905, random_text(905, 100, word_length=(50, 60)), "rare", "too small"),
    ]
    rejected_df = quality.assess(create_documents_df(spark, docs)).filter("NOT kept")
    failed_rules = dict(rejected_df.select("doc_id", "failed_rules").collect())
    word_length_failures = dict.fromkeys([901, 902, 903, 905], ["word_length"])
    assert failed_rules == word_length_failures | dict.fromkeys(
        [900, *range(1000, 1300)], ["symbols"]
    )


def test_sketches_are_mergeable_with_quartiles_within_one_percent(spark, sample_docs):
    stats_df = quality.compute_text_stats(
        create_documents_df(spark, ({**row, "source": "all"} for row in sample_docs))
    ).cache()
    partial_sketches = [
        quality.build_sketches(stats_df.filter(f"pmod(text_hash, 2) = {bucket}"))
        for bucket in range(2)
    ]
    thresholds_df = quality.compute_thresholds(
        partial_sketches[0].union(partial_sketches[1]), fence=0
    )
    assert_same_rows(
        thresholds_df,
        quality.compute_thresholds(quality.build_sketches(stats_df), fence=0).collect(),
    )

    counts = {
        plain_counts({**row, "doc_id": row["text"]})
        for row in sample_docs
        if row["lang"] == "en"
    }
    mean_word_lengths = [
        word_chars / n_words
        for _, n_words, word_chars, *_, base_failed in counts
        if not base_failed
    ]
    bounds = thresholds_df.filter("lang = 'en' AND rule = 'word_length'").first()
    assert [bounds.low, bounds.high] == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75]), rel=0.011
    )


def test_assessment_agrees_with_quality_labels(spark, sample_dir):
    label_columns = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    assessed_rows = (
        queries.assess_quality(spark, sample_dir).filter("NOT base_failed").collect()
    )
    kept_by_label = {
        label: [row.kept for row in assessed_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.05


def test_filter_preserves_input_columns(spark):
    valid_docs = [doc(n, random_text(n, 80)) for n in range(8)] + [
        doc(None, random_text("no id", 80), None, None)
    ] * 2
    filtered_df = quality.keep_good(
        add_conflicting_columns(
            create_documents_df(
                spark, [*valid_docs, doc(0, make_symbol_heavy_text(0)), doc(9, None)]
            )
        )
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(filtered_df),
        (tuple(row.values()) for row in valid_docs),
    )
