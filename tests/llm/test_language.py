from __future__ import annotations

from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from claimdock.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    create_documents_df,
    get_executed_plan,
    random_text,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_same_rows

#: Ten synthetic languages, so the Bloom filters span more than one byte. Adjacent alphabets overlap by half.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüαβγδ"[3 * n : 3 * n + 6] for n in range(10)
}


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        doc(n, random_text(n, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(6)
    ]
    unusable_docs = [
        doc(7, None, "l0"),
        doc(8, random_text(8, 50, "жзий"), None),
        doc(9, "123", "l1"),
    ]
    return language.train(
        add_conflicting_columns(create_documents_df(spark, docs + unusable_docs))
    )


def test_identifies_held_out_documents(spark, sample_dir, sample_docs):
    predictions = {
        row.doc_id: row
        for row in queries.identify_languages(spark, sample_dir).collect()
    }
    assert len(predictions) == len(sample_docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [row for row in sample_docs if predictions[row["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_training_excludes_held_out_labels(spark, sample_docs):
    docs = [
        row if crc32(b"%d" % row["doc_id"]) % 5 else {**row, "lang": "xx"}
        for row in sample_docs[:200]
    ]
    assert sorted(
        queries.train_language_model(create_documents_df(spark, docs)).languages
    ) == ["de", "en", "es", "fr"]


def test_distinguishes_languages_with_overlapping_alphabets(spark, model):
    docs = [
        doc(n, random_text("new", 30, ALPHABETS[lang]).upper(), "wrong")
        for n, lang in enumerate(ALPHABETS)
    ]
    predictions_df = language.identify(create_documents_df(spark, docs), model).filter(
        "score > 0.5"
    )
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(ALPHABETS))


def test_score_is_corrected_for_false_positives(model):
    noise = np.random.default_rng(0).random(model.planes.shape[1]) < 0.85
    planes = model.planes.copy()
    rates = model.false_positive_rates.copy()
    planes[0] |= noise
    rates[0] = np.mean(planes[0] & 1) ** 3
    saturated_model = replace(model, planes=planes, false_positive_rates=rates)
    assert (
        rates[0] > 0.6
        and saturated_model.coverage(random_text(0, 2000, "абвгдежзийклмн"))[0] < 0.05
    )


def test_long_text_is_scored_in_full_regardless_of_stride(model, monkeypatch):
    text = f"{random_text(1, 12_000, ALPHABETS['l0'])} 1, 2 {random_text(2, 20_000, ALPHABETS['l5'])}"
    coverage = model.coverage(text)
    assert model.languages[coverage.argmax()] == "l5"
    monkeypatch.setattr(language, "_STRIDE", 997)
    assert model.coverage(text).tolist() == coverage.tolist()


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.identify(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS)), model
    )
    expected = [
        (row["doc_id"], not any(map(str.isalpha, row["text"] or "")))
        for row in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und' AND score = 0"), expected
    )


def test_model_without_labels_predicts_undetermined(spark):
    docs = create_documents_df(spark, [doc(1, "some words", None)])
    assert_same_rows(language.identify(docs, language.train(docs)), [(1, "und", 0.0)])


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    expected_docs = [doc(None, random_text(1, 40, ALPHABETS["l2"]), None)] * 2
    texts = [
        random_text(2, 40, ALPHABETS["l7"]),
        random_text(3, 40, "жзий"),
        None,
        "1 2",
    ]
    rejected_docs = [doc(n, text) for n, text in enumerate(texts)]
    filtered_df = language.keep_identified(
        add_conflicting_columns(
            create_documents_df(spark, expected_docs + rejected_docs)
        ),
        model,
        languages=["l1", "l2"],
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        check_and_drop_conflicting_columns(filtered_df),
        (tuple(row.values()) for row in expected_docs),
    )
