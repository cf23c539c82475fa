from __future__ import annotations

import json
import random
import tracemalloc
from hashlib import sha256
from itertools import chain, repeat
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimdock.llm import bpe, queries
from claimdock.llm.merges import MergeTransducer
from claimdock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from claimdock.llm.vocabulary import (
    UnsupportedTokenizerError,
    load_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    reference_token_ids,
    get_executed_plan,
    random_text,
    tokenizers,
    write_documents,
)
from tests.support.compare import assert_same_rows

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])

FRAGMENTS = [
    *"aeiSTrl'!.,7 \n\t<|>ȩ́́İΣ中🙂  \u0085\x1c각",
    *(
        "'re",
        "'ll",
        "  ",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "ab" * 90,
        "-" * 170,
    ),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=40
)


def split_into_chunks(sequence, size):
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]


@both_tokenizers
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
@settings(max_examples=150, deadline=None)
def test_batch_encoding_matches_reference(name, texts):
    encoded = bpe.Encoder(tokenizers(name)[0]).encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(name, text) for text in texts]


@both_tokenizers
@given(text=tricky_texts, size=st.integers(1, 60))
@settings(max_examples=100, deadline=None)
def test_streaming_encoding_matches_reference_for_any_chunk_size(name, text, size):
    emitted = bpe.Encoder(tokenizers(name)[0]).stream(split_into_chunks(text, size))
    assert list(chain(*emitted)) == reference_token_ids(name, text)


@both_tokenizers
def test_latin_normalization_and_pretokenization_match_reference(name):
    texts = [
        f"A{character}1{character} {character}{character}!"
        for character in map(chr, range(0x300))
    ]
    encoded = bpe.Encoder(tokenizers(name)[0]).encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(name, text) for text in texts]


@both_tokenizers
@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshé中"])
def test_word_longer_than_window_matches_reference(name, letters):
    vocabulary = tokenizers(name)[0]
    word = "".join(
        random.Random(1).choices(letters, k=2 * vocabulary.transducer.window + 1)
    )
    for block_size in (bpe.ENCODE_BLOCK_SIZE, 5000):
        encoded = bpe.Encoder(vocabulary, block_size).encode(pa.array([word]))
        assert encoded.to_pylist() == [reference_token_ids(name, word)]


def test_lookahead_covers_backward_cascading_merges():
    # Each merge has higher priority than the one to its left, so the last byte determines all earlier pairs.
    rules = [
        (left, left + 1, 256 + rank) for rank, left in enumerate(reversed(range(20)))
    ]
    transducer = MergeTransducer(
        rules, [1] * 256 + [2] * 20, list(range(256)), list(range(256))
    )
    shorter, longer = transducer.run(
        pa.array([bytes(range(20)), bytes(range(21))])
    ).to_pylist()
    assert shorter[0] != longer[0]
    assert transducer.lookahead == 21
    assert transducer.run_open(b"\xff" * 5 + bytes(range(20))) == ([255] * 4, 4)


@both_tokenizers
@pytest.mark.parametrize("part", ["ab" * 500, " " * 1000, "'" * 1000, "中" * 500])
def test_unbounded_word_streams_in_constant_memory(name, part):
    def measure_peak_memory(num_parts: int) -> int:
        encoder = bpe.Encoder(tokenizers(name)[0])
        tracemalloc.start()
        max_output_length = max(map(len, encoder.stream(repeat(part, num_parts))))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert max_output_length <= 2 * len(part.encode())
        return peak_bytes

    assert 1.5 * measure_peak_memory(4) > measure_peak_memory(40)


@both_tokenizers
@given(
    ids=st.lists(st.integers(90, 260) | st.integers(0, 51_000), max_size=30),
    size=st.integers(1, 5),
)
@settings(max_examples=40, deadline=None)
def test_streaming_decoding_matches_reference_for_any_chunk_size(name, ids, size):
    vocabulary, reference_tokenizer = tokenizers(name)
    decoded = "".join(bpe.Decoder(vocabulary).stream(split_into_chunks(ids, size)))
    assert decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_decoder_buffers_incomplete_utf8_sequence():
    ids = reference_token_ids(BYTE_TOKENIZER, "🙂")
    emitted = list(
        bpe.Decoder(tokenizers(BYTE_TOKENIZER)[0]).stream(split_into_chunks(ids, 1))
    )
    assert len(ids) > 1 and emitted == [""] * (len(ids) - 1) + ["🙂", ""]


def test_edge_case_texts_round_trip(spark):
    vocabulary = tokenizers(BYTE_TOKENIZER)[0]
    docs = add_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    encoded_df = docs.withColumn("ids", bpe.encode("text", vocabulary, block=50_000))
    expected = [
        (d["doc_id"], reference_token_ids(BYTE_TOKENIZER, d["text"]), d["text"] or "")
        for d in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", bpe.decode("ids", vocabulary)), expected
    )


def test_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = tokenizers(WORD_TOKENIZER)[0]
    ids = reference_token_ids(WORD_TOKENIZER, "Wonderfulness café")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, *ids, 10**6],)], "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode("ids", vocabulary, readable=True))
    assert_same_rows(decoded_df, [("",), ("",), ("wonderfulness café ",)])
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text").select(
        bpe.encode("text", vocabulary)
    )
    assert_same_rows(invalid_utf8_df, [(reference_token_ids(WORD_TOKENIZER, "a�b"),)])


@pytest.mark.parametrize("change", ["normalizer", "merges"])
def test_rejects_unsupported_tokenizer_file(tmp_path, change):
    spec = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    if change == "normalizer":
        spec["normalizer"] = {"type": "NFKC"}
    else:
        spec["model"]["merges"].reverse()
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(UnsupportedTokenizerError):
        load_vocabulary(str(tmp_path / "tokenizer.json"))


def test_query_digests_match_reference(spark, sample_docs, tmp_path):
    docs = [
        *sample_docs,
        *EDGE_CASE_DOCS,
        {"doc_id": 0, "text": random_text(1, 300, "aé中 \n'")},
    ]
    expected = []
    for row in docs:
        ids = reference_token_ids(WORD_TOKENIZER, row["text"])
        texts = " ".join(map(str, ids)), tokenizers(WORD_TOKENIZER)[1].decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    result = queries.encode_and_decode(spark, write_documents(spark, docs, tmp_path))
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, expected)
