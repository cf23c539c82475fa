from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from claimdock.llm import queries
from claimdock.llm.__main__ import main
from claimdock.runtime import spill
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    create_documents_df,
    reference_token_ids,
    random_text,
    check_and_drop_conflicting_columns,
)

PIECES_SCHEMA = (
    "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint"
)
SCHEMAS = {
    queries.archive_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint,"
        "segments:int,status:string"
    ),
    queries.identify_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.encode_and_decode: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.deduplicate_lines: (
        "doc_id:bigint,text:string,n_lines:bigint,removed_lines:bigint,"
        "removed_spans:array<struct<start:int,stop:int>>"
    ),
    queries.near_duplicate_documents: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.pack_documents: PIECES_SCHEMA,
    queries.assess_quality: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,failed_rules:array<string>"
    ),
    queries.count_sentence_tokens: (
        "doc_id:bigint,name:string,section:bigint,start:bigint,end:bigint,n_tokens:bigint,"
        "n_crossing:bigint,doc_tokens:bigint"
    ),
    queries.shard_documents: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert (
        result_df.schema.simpleString() == f"struct<{SCHEMAS[query]}>"
        and result_df.collect() == []
    )


def test_each_stage_removes_expected_documents(spark):
    shared_passage = "\n".join(random_text(("shared", line), 20) for line in range(3))
    long_text = random_text("essay", 4000)
    docs = [
        *(doc(n, random_text(n, 200)) for n in range(30)),
        *EDGE_CASE_DOCS,
        doc(40, random_text(40, 200).replace(" ", " | ")),
        doc(41, random_text(41, 200, "абвгдежзий"), lang=None),
        doc(42, shared_passage),
        doc(43, f"{random_text(43, 60)}\n{shared_passage}"),
        doc(44, shared_passage),
        doc(45, long_text),
        doc(46, f"{long_text} postscript"),
    ]
    removed_ids_by_stage = [
        {40, 1001, 1002, 1003, 1004, 1005, 1006, 1008},
        {41},
        {44},
        {46},
    ]
    df = add_conflicting_columns(create_documents_df(spark, docs))
    remaining_ids = {row["doc_id"] for row in docs}
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        df = spill(stage(spark, df, "unused"))
        output_rows = check_and_drop_conflicting_columns(df).collect()
        assert remaining_ids - {row.doc_id for row in output_rows} == removed_ids
        remaining_ids -= removed_ids
    assert [row.text for row in output_rows if row.doc_id == 43] == [
        random_text(43, 60)
    ]
    assert [row.doc_id for row in output_rows].count(-5) == 1

    pieces = corpus_pipeline.STAGES[-1][1](spark, df, "unused").collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids
    expected_token_count = sum(
        len(reference_token_ids(queries.WORD_TOKENIZER, row.text)) + 1
        for row in output_rows
    )
    assert sum(piece.length for piece in pieces) == expected_token_count


def test_pipeline_deduplicates_sample_and_retains_most_documents(
    spark, sample_dir, sample_docs
):
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    packed_ids = {piece.doc_id for piece in pieces}
    texts = [row["text"] for row in sample_docs if row["doc_id"] in packed_ids]
    assert len(texts) == len(set(texts)) > 0.65 * len(sample_docs)

    checksums = []
    for sequence in corpus_pipeline.training_sequences(spark, sample_dir).collect():
        *parts, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.piece_lengths)
        )
        assert len(sequence.ids) == 4 * 4096 and set(padding) <= {
            queries.END_OF_DOCUMENT_ID
        }
        checksums += map(crc32, parts)
    assert sorted(checksums) == sorted(piece.ids_crc32 for piece in pieces)


def test_cli_writes_query_result(spark, sample_dir, sample_docs, tmp_path):
    assert {*queries.QUERIES, corpus_pipeline.run} == set(SCHEMAS)
    main(["shard_documents", "--data", sample_dir, "--output", f"{tmp_path}/shards"])
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(sample_docs)
