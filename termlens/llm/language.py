"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored slot by slot, one bit per language, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it. A text is assigned the language with the most hits, after correcting for
each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from termlens.errors import BadDataError
from termlens.llm.batches import lengths_to_offsets, slices, with_batch_columns
from termlens.sources.workspace import materialize

UNDETERMINED = "und"
# Limits the size of the filter sent to the executors (128 kB per language by default).
MAX_LANGUAGES = 2048
PROBES = 3

_WINDOW = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters, with ``languages[i]`` in bit ``i % 8`` of ``planes[i // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes
        ]
        return (
            np.ravel(set_bits)[: len(self.languages)] / self.planes.shape[1]
        ) ** PROBES

    def bitmasks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of possibly matching languages for each plane and n-gram hash."""
        slots = self.planes.shape[1]
        shifts = np.arange(PROBES)[:, None] * (slots.bit_length() - 1)
        return np.bitwise_and.reduce(
            self.planes.take(hashes >> shifts & slots - 1, axis=1), axis=1
        )


def train_language_filter(
    labelled: DataFrame,
    docs_per_language: int | None = 5_000,
    orders: tuple[int, ...] = (2, 3, 4),
    slot_bits: int = 20,
    min_frequency: float = 2e-6,
    min_frequency_ratio: float = 0.2,
) -> LanguageFilter:
    """Train a language filter on the rows that have both ``text`` and ``lang``.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by
    hashing ``doc_id`` and text; ``None`` disables sampling. An n-gram is added to a language's
    filter if its relative frequency there is at least ``min_frequency`` and at least
    ``min_frequency_ratio`` times its highest frequency in any language. This filters out noise from
    quotations and mislabelled rows. N-grams are counted on the cluster, and only the filter of
    ``2 ** slot_bits`` slots is collected to the driver.
    """
    if not 3 <= slot_bits <= 64 // PROBES:
        raise ValueError(f"slot_bits must be from 3 to {64 // PROBES}")
    docs = labelled.select(
        "doc_id", col("lang").cast("string"), _valid_text().alias("text")
    )
    docs = docs.filter(col("lang").isNotNull())
    doc_counts = dict(
        docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise BadDataError(f"lang has more than {MAX_LANGUAGES} different values")

    lang_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    docs = docs.withColumn("language", lang_index.cast("int"))
    if docs_per_language is not None:
        doc_count = lit(list(doc_counts.values())).cast("array<long>")[col("language")]
        docs = docs.filter(
            pmod(xxhash64("doc_id", "text"), doc_count) < docs_per_language
        )
    counts = docs.select("language", "text").mapInArrow(
        partial(_count_ngrams, orders), "language long, ngram long, uses long"
    )
    ngrams = _select_characteristic_ngrams(counts, min_frequency, min_frequency_ratio)
    return LanguageFilter(
        tuple(doc_counts), orders, _build_bit_planes(ngrams, len(doc_counts), slot_bits)
    )


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted solely from the full, untruncated ``text``.

    The score estimates the fraction of the text's n-grams that belong to the language, excluding
    false positives. Ties go to the language that sorts first, and a language with an empty filter
    is never predicted. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model learned no languages. All rows are preserved, including duplicates, and empty
    input gives empty output. Other columns may be null and pass through unchanged, but existing
    columns with the output names are overwritten.
    """
    predict = partial(
        _predict, model, model.false_positive_rates(), _build_letter_table()
    )
    return with_batch_columns(
        docs, _valid_text(), "lang_pred string, score double", predict
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose predicted language scores at least ``min_score``.

    If the model learned no languages, only texts without letters are dropped.
    """
    if not model.planes.any():
        return docs.filter(_valid_text().rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _select_characteristic_ngrams(
    counts: DataFrame, min_frequency: float, min_frequency_ratio: float
) -> DataFrame:
    counts = materialize(
        counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))
    )
    # Safe to broadcast: one row per language, and the language count has already been validated.
    totals = broadcast(counts.groupBy("language").agg(F.sum("uses").alias("total")))
    freqs = counts.join(totals, "language").withColumn(
        "frequency", col("uses") / col("total")
    )
    frequent = freqs.filter(col("frequency") >= min_frequency)
    with_max = frequent.withColumn(
        "highest", F.max("frequency").over(Window.partitionBy("ngram"))
    )
    return with_max.filter(col("frequency") >= min_frequency_ratio * col("highest"))


def _build_bit_planes(
    ngrams: DataFrame, n_languages: int, slot_bits: int
) -> np.ndarray:
    """Compute the Bloom filter bits on the cluster and collect them as 64-bit words."""
    slots = 1 << slot_bits
    probes = [
        shiftright("ngram", i * slot_bits).bitwiseAND(slots - 1) for i in range(PROBES)
    ]
    probed_slots = ngrams.select("language", explode(array(probes)).alias("slot"))
    bits = probed_slots.selectExpr(
        f"((language DIV 8) * {slots} + slot) * 8 + language % 8 AS bit"
    )
    words = bits.groupBy(expr("bit DIV 64").alias("index")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
    )
    planes = np.zeros((-(-n_languages // 8), slots), np.uint8)
    word_table = words.toArrow()
    planes.reshape(-1).view("<i8")[word_table["index"].to_numpy()] = word_table[
        "word"
    ].to_numpy()
    return planes


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_table()
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                hashes = np.concatenate(
                    [chunk for _, chunk in _hash_ngrams(texts, orders, is_letter)]
                )
                ngrams, counts = np.unique(hashes, return_counts=True)
                languages = np.full(len(ngrams), language)
                yield pa.record_batch(
                    {"language": languages, "ngram": ngrams, "uses": counts}
                )


def _predict(
    model: LanguageFilter, by_chance: np.ndarray, is_letter: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    n_ngrams = np.zeros((len(texts), 1), np.int64)
    hits = np.zeros((len(texts), len(model.planes), 8), np.int64)
    for text_ids, hashes in _hash_ngrams(texts, model.orders, is_letter):
        if len(text_ids):
            first = text_ids[0]
            span = text_ids[-1] - text_ids[0] + 1
            n_ngrams[first : first + span, 0] += np.bincount(text_ids - first)
            for plane, masks in enumerate(model.bitmasks(hashes)):
                mask_counts = np.bincount(
                    (text_ids - first) << 8 | masks, minlength=256 * span
                )
                hits[first : first + span, plane] += (
                    mask_counts.reshape(span, 256) @ _BITS_OF_BYTE
                )

    hit_rates = hits.reshape(len(texts), -1)[:, : len(model.languages)] / np.maximum(
        n_ngrams, 1
    )
    corrected_rates = (hit_rates - by_chance) / np.maximum(1 - by_chance, 1e-9)
    corrected_rates[:, by_chance == 0] = -np.inf
    # Column 0 represents UNDETERMINED and is selected only when no language can be scored.
    scores = np.hstack([np.where(n_ngrams > 0, -np.inf, 0), corrected_rates])
    labels = np.array([UNDETERMINED, *model.languages], object)
    return [labels[scores.argmax(axis=1)], scores.max(axis=1).clip(0, 1)]


def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_ngrams(
    texts: pa.Array, orders: tuple[int, ...], is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and 64-bit hash of every n-gram, one window at a time.

    Letters are lowercased. Each run of non-letters, and each end of a text, becomes a single
    boundary symbol.
    """
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    letter_mask = is_letter[code_points]
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    starts = lengths_to_offsets(lengths)[:-1]
    keep_mask[starts] = np.logical_or.reduceat(letter_mask, starts)
    code_points = (code_points * letter_mask)[keep_mask]
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)[keep_mask]

    for start in range(0, len(code_points) + 1, _WINDOW):
        window = slice(start, start + _WINDOW + max(orders) - 1)
        symbols = code_points[window].astype(np.uint64)
        window_text_ids = text_ids[window]
        hashes = np.ones(len(symbols) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = (hashes[:-1] + symbols[order - 1 :]) * _MULTIPLIER
            hashes ^= hashes >> 32
            if order in orders:
                end_text_ids = window_text_ids[order - 1 :][:_WINDOW]
                same_text = window_text_ids[: len(end_text_ids)] == end_text_ids
                yield end_text_ids[same_text], hashes[:_WINDOW][same_text].view(
                    np.int64
                )
