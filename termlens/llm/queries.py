"""Corpus queries with production settings. Each takes a SparkSession and a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log1p,
    transform,
    when,
)

from termlens.llm import language, mixing, pieces
from termlens.llm.license_templates import KEY_PHRASES
from termlens.llm.licenses import scan_licenses
from termlens.llm.multiprobe import approximate_neighbours
from termlens.llm.pivot_search import exact_neighbours
from termlens.llm.sharding import plan_shards
from termlens.llm.simhash import simhash_groups
from termlens.llm.tables import read_documents, read_embeddings
from termlens.llm.token_counts import count_tokens
from termlens.llm.unigram import load_vocabulary
from termlens.sources.workspace import materialize

SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score, and full list of matches.

    ``n_base``, ``base_labels``, ``first_word`` and ``last_word`` cover key phrase matches only.
    """

    def format_labels(license_matches: Column) -> Column:
        return array_join(array_sort(array_distinct(license_matches["label"])), ",")

    matches = col("licenses")
    key_phrase_matches = F.filter(
        matches,
        lambda match: match.template.isin([phrase.name for phrase in KEY_PHRASES]),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(key_phrase_matches).cast("long").alias("n_base"),
        array_min(key_phrase_matches["start_word"]).alias("first_word"),
        array_max(key_phrase_matches["start_word"]).alias("last_word"),
        format_labels(key_phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        "licenses",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, by language, source and length."""
    dimensions = ["lang", "source", log1p("n_chars")]
    return plan_shards(read_documents(spark, data_dir), dimensions, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    encoded = pieces.encode(
        read_documents(spark, data_dir), load_vocabulary(), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a data mix 1.5 times the corpus size."""
    size = mixing.word_count(col("text")).alias("size")
    doc_sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.plan_mix(doc_sizes, weights, MIX_BUDGET, MAX_COPIES).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.train_language_filter(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    embeddings = read_embeddings(spark, data_dir)
    return approximate_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def top_quantized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 inner products for every 50th vector, quantized in steps of 1/256."""

    def quantize(component: Column) -> Column:
        return when(F.abs(component) < math.inf, floor(256 * component))

    quantized_vector = transform(col("embedding").cast("array<double>"), quantize)
    embeddings = read_embeddings(spark, data_dir).select(
        "vec_id", quantized_vector.alias("embedding")
    )
    return exact_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pre-token count, SentencePiece token count, and log score."""
    token_counts = count_tokens(read_documents(spark, data_dir), load_vocabulary())
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_score")
