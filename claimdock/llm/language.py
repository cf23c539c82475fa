"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are stored
together, one bit per language in every cell, so ANDing an n-gram's cells gives a bitmask of the languages
that contain it. A language's coverage is the fraction of a text's n-grams that match its filter,
corrected for false positives. The language with the highest coverage is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimdock.llm.batches import iter_blocks, map_blocks, sanitize_utf8
from claimdock.runtime import spill

UNDETERMINED = "und"
#: Maximum number of distinct labels. Exceeding it is treated as bad input and raises an error.
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (2, 3, 4, 5)
#: An n-gram's cell indices are `_PROBES` bit fields of its 64-bit hash, each `_CELL_BITS` wide.
_PROBES, _CELL_BITS = 3, 20
_NUM_CELLS = 1 << _CELL_BITS
_PROBE_SHIFTS = tuple(64 - _CELL_BITS * probe for probe in range(1, _PROBES + 1))
#: Number of characters hashed per chunk.
_STRIDE = 1 << 16
#: Bytes of training text per n-gram counting block. Counting uses about 100 times this much memory.
_COUNTED_BYTES = 1 << 17
#: 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(int)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters, using 1 MB per eight languages regardless of corpus size."""

    #: Sorted by descending number of training texts. This order also breaks ties between scores.
    languages: tuple[str, ...]
    #: Bit b of `planes[p, cell]` belongs to language 8p + b.
    planes: np.ndarray
    #: Per-language probability that the filter matches an n-gram that was never inserted.
    false_positive_rates: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """Return a struct of `lang_pred` and `score`, the predicted language's coverage of the full text.

        The result is `und` with score 0 if the text is null or has no letters, or if the model is empty.
        """
        return map_blocks(
            sanitize_utf8(text), self._predict_block, "lang_pred string, score double"
        )

    def coverage(self, text: str) -> np.ndarray | None:
        """Estimate the fraction of the text's n-grams in each language. Return None if it has no letters."""
        hits = np.zeros(len(self.languages), int)
        total = 0
        for hashes in _hash_ngrams(text):
            cells = ((hashes >> shift) & (_NUM_CELLS - 1) for shift in _PROBE_SHIFTS)
            masks = np.bitwise_and.reduce(
                [self.planes.take(cell, axis=1) for cell in cells]
            )
            hits += _popcounts(masks)[: len(hits)]
            total += len(hashes)
        if not total:
            return None
        return np.clip(
            (hits / total - self.false_positive_rates)
            / (1 - self.false_positive_rates),
            0,
            1,
        )

    def _predict_block(self, texts: pa.Array) -> pa.StructArray:
        labels, scores = [], []
        for text in texts.to_pylist():
            coverage = self.coverage(text) if self.languages else None
            labels.append(
                UNDETERMINED if coverage is None else self.languages[coverage.argmax()]
            )
            scores.append(0.0 if coverage is None else coverage.max())
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train(
    labeled_df: DataFrame,
    texts_per_language: int = 2_000,
    min_freq: float = 1e-5,
    max_freq_ratio: float = 8.0,
) -> LanguageFilter:
    """Train filters on the `text` and `lang` columns, ignoring rows where either is null.

    About `texts_per_language` distinct texts are sampled by hash to bound the cost. Each language keeps
    n-grams with a relative frequency of at least `min_freq` (so at most 1 / `min_freq`), except those over
    `max_freq_ratio` times as frequent in another language. This filters out quotations and label noise.
    """
    labeled_df = labeled_df.select("lang", "text").dropna()
    text_counts = labeled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    text_counts = text_counts.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")

    strata = [
        (lang, bit, texts_per_language / max(count, 1))
        for bit, (lang, count) in enumerate(text_counts)
    ]
    planes = np.zeros((-(-len(text_counts) // 8), _NUM_CELLS), np.uint8)
    if strata:
        sample_fraction = F.create_map(
            *(F.lit(x) for lang, _, fraction in strata for x in (lang, fraction))
        )[F.col("lang")]
        bit_index = F.create_map(
            *(F.lit(x) for lang, bit, _ in strata for x in (lang, bit))
        )[F.col("lang")]
        sample_df = labeled_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < sample_fraction * (1 << 52)
        )
        sample_df = sample_df.select(
            bit_index.alias("language"), sanitize_utf8("text").alias("text")
        ).distinct()
        words = _build_filter_words(
            _select_typical_ngrams(sample_df, min_freq, max_freq_ratio)
        ).toArrow()
        planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()
    fill_ratios = _popcounts(planes)[: len(text_counts)] / _NUM_CELLS
    return LanguageFilter(
        tuple(lang for lang, _ in text_counts), planes, fill_ratios**_PROBES
    )


def identify(docs_df: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return each row's `doc_id` with the `lang_pred` and `score` from `LanguageFilter.predict`.

    Predictions use the full `text` and ignore other columns. Rows with a null or duplicate `doc_id`
    are all preserved, and empty input produces no rows.
    """
    return docs_df.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def keep_identified(
    docs_df: DataFrame,
    model: LanguageFilter,
    min_score: float = 0.3,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` with at least `min_score`, preserving all columns.

    `languages` defaults to all languages in the model. Rows predicted as `und` are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = model.predict("text")
    return docs_df.filter(
        prediction.lang_pred.isin(allowed_languages) & (prediction.score >= min_score)
    )


def _select_typical_ngrams(
    sample_df: DataFrame, min_freq: float, max_freq_ratio: float
) -> DataFrame:
    """Select the `ngram` hashes to insert into the filter of each `language`."""
    counts_df = sample_df.mapInArrow(
        _count_ngrams, "language int, ngram bigint, n bigint"
    )
    counts_df = spill(counts_df.groupBy("language", "ngram").agg(F.sum("n").alias("n")))
    language_totals_df = F.broadcast(
        counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    )
    freq_df = counts_df.join(language_totals_df, "language").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    freq_df = freq_df.filter(F.col("rate") >= min_freq)
    freq_ratio = F.max("rate").over(Window.partitionBy("ngram")) / F.col("rate")
    return freq_df.withColumn("contrast", freq_ratio).filter(
        F.col("contrast") <= max_freq_ratio
    )


def _build_filter_words(ngrams_df: DataFrame) -> DataFrame:
    """Pack the planes into 64-bit words, returning the index (`word`) and `bits` of each nonzero word."""
    cells = F.array(
        *(
            F.shiftright("ngram", shift).bitwiseAND(_NUM_CELLS - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    probes_df = ngrams_df.select("language", F.explode(cells).alias("cell"))
    positions_df = probes_df.selectExpr(
        f"8 * ((language DIV 8) * {_NUM_CELLS} + cell) + language % 8 AS place"
    )
    bits = F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    return positions_df.groupBy(F.expr("place DIV 64 AS word")).agg(bits)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within each block of (language, text) rows before the shuffle."""
    for batch in batches:
        for language in batch["language"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["language"], language))
            for texts in iter_blocks([language_texts], _COUNTED_BYTES):
                if hashes := [
                    chunk for text in texts.to_pylist() for chunk in _hash_ngrams(text)
                ]:
                    ngrams, counts = np.unique(
                        np.concatenate(hashes), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(counts)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes per chunk, normalizing to lowercase letters with one space around each word."""
    space = np.uint64(ord(" "))
    normalized = np.array([space])
    for start in range(0, len(text), _STRIDE):
        chunk = text[start : start + _STRIDE].lower() + " " * (
            start + _STRIDE >= len(text)
        )
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        follows_letter = np.concatenate([normalized[-1:] != space, is_letter[:-1]])
        context = normalized[1 - max(_NGRAM_ORDERS) :]
        normalized = np.concatenate(
            [
                context,
                np.where(is_letter, code_points, space)[is_letter | follows_letter],
            ]
        )
        hashes = normalized * _HASH_MULTIPLIER
        hashes_by_order = []
        for order in range(2, max(_NGRAM_ORDERS) + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 32) ^ normalized[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in _NGRAM_ORDERS:
                hashes_by_order.append(hashes[max(0, len(context) - order + 1) :])
        yield np.concatenate(hashes_by_order).view(np.int64)


def _popcounts(masks: np.ndarray) -> np.ndarray:
    """Count the set bits for each language, given one row of masks per plane."""
    return np.ravel(
        [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in masks]
    )
