"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimdock.llm.vocabulary import Vocabulary, load_vocabulary, resolve_tokenizer_path

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PYTHON_NODE_PATTERN = re.compile(r"Python|Pandas|Arrow")

#: Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash counts n_words kept base_failed limits rule found score spans emptied start first"
    " fingerprint leader shared count key length k lane draw serial sections name vector copies digest a.b"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "aeioulmnrst", word_length=(3, 7)
) -> str:
    """Generate a line of random words, deterministic for the given arguments."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(*word_length)))
        for _ in range(num_words)
    )


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return dict(
        zip(
            DOCUMENTS.names,
            (doc_id, text, lang, source, None if text is None else len(text)),
        )
    )


#: Nulls in every column, empty and very long texts, unusual characters, and duplicate IDs and rows.
EDGE_CASE_DOCS = [
    doc(1001, None),
    doc(1002, ""),
    doc(1003, " \n\t\r\n"),
    doc(1004, "12 345 !? 6.7"),
    doc(1005, "a"),
    doc(1006, "İstanbul ΟΔΟΣ café 中文，字 🙂 x y\x1cz\x00 it's <|endoftext|>\x0bEND"),
    doc(1007, "\n".join(random_text(("long", line), 40) for line in range(1500))),
    doc(1008, "q" * 70_000),
    doc(1009, random_text(1009, 80), lang=None, source=None),
    doc(None, random_text("no id", 80)),
    doc(None, None, None, None),
    doc(-5, random_text("repeated row", 80)),
    doc(-5, random_text("repeated row", 80)),
    doc(1010, random_text("one id", 80)),
    doc(1010, random_text("two texts", 80)),
]


def create_documents_df(spark: SparkSession, docs: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(docs), DOCUMENTS)
    ).repartition(3)


def write_documents(spark: SparkSession, docs: Iterable[dict], output_dir: Path) -> str:
    """Write `docs` as one file per core to mimic a large table, and return the output directory."""
    num_files = spark.sparkContext.defaultParallelism
    create_documents_df(spark, docs).repartition(num_files).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS` that `df` does not already have."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Assert that the extra columns are unchanged, and return only the document columns."""
    assert df.columns == [*DOCUMENTS.names, *CONFLICTING_COLUMNS]
    is_unchanged = F.array_distinct(
        F.array(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == F.array(F.lit("extra"))
    return df.where(F.assert_true(is_unchanged).isNull()).select(*DOCUMENTS.names)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def tokenizers(name: str) -> tuple[Vocabulary, Tokenizer]:
    """Load a tokenizer file with both this library and the reference `tokenizers` library."""
    return load_vocabulary(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids
