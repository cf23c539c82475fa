"""Queries that run each corpus operator with production settings on a directory of `<table>.parquet`.

Where an operator returns full texts or token ids, the query returns digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.llm import (
    bpe,
    language,
    line_dedup,
    packing,
    quality,
    search,
    sharding,
    simhash,
    token_counts,
    warc,
)
from claimdock.llm.batches import to_utf8_bytes
from claimdock.llm.rows import repartition_small_scan
from claimdock.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from claimdock.runtime import new_shared_path
from claimdock.session import apply_sql_settings

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying the library's SQL settings to the session as a side effect."""
    return repartition_small_scan(
        apply_sql_settings(spark).read.parquet(
            f"{str(data_dir).rstrip('/')}/{name}.parquet"
        )
    )


def is_held_out() -> Column:
    """Return a predicate for the language model's 20% holdout set. Evaluates to null for a null `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_language_model(docs: DataFrame) -> language.LanguageFilter:
    """Train language filters on documents that have a non-null id and are not held out."""
    return language.train(docs.filter(~is_held_out()))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 4096-token sequences and a checksum of its token ids."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    pieces = packing.split_into_pieces(docs, vocabulary, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build training-ready sequences, padded with the end-of-document id."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    pieces = packing.split_into_pieces(docs, vocabulary, END_OF_DOCUMENT_ID)
    return packing.build_sequences(packing.pack(pieces), END_OF_DOCUMENT_ID)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to segmented WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_shared_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.read_captures(spark, archive_dir)
    metadata = captures.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    ).drop("payload", "url")
    return warc.resolve_revisits(metadata, ["payload_bytes", "payload_digest"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "status",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    ).selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that already occur earlier in the corpus from each document."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality results, using thresholds per language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def count_sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per sentence in each document, assigning each token to the sentence it overlaps most."""
    sentences = token_counts.sections_from_pattern(
        "text", token_counts.SENTENCE_PATTERN, "sentence"
    )
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, "text", sentences, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one more shard were added."""
    size = F.length(to_utf8_bytes("text")).cast("bigint") + 1
    checksum = F.crc32(to_utf8_bytes("text"))
    docs = read_table(spark, data_dir, "documents")
    metadata = docs.select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(metadata, "doc_id", NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


QUERIES = (
    archive_round_trip,
    identify_languages,
    encode_and_decode,
    nearest_embeddings,
    deduplicate_lines,
    near_duplicate_documents,
    pack_documents,
    assess_quality,
    count_sentence_tokens,
    shard_documents,
)
