"""Corpus preprocessing pipeline: language filtering, near-deduplication, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage consumes the full output of the previous one and is materialized as Parquet in the shared
checkpoint directory, so losing an executor never triggers recomputation of a completed stage.

No stage truncates text, and all return an empty DataFrame for empty input. The first three only
filter or replicate rows: all columns pass through unchanged, regardless of name or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termlens.llm import language, mixing, pieces, queries, simhash
from termlens.llm.tables import read_documents
from termlens.llm.unigram import load_vocabulary
from termlens.session import create_session_builder
from termlens.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language filter on the labelled documents and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are also dropped; if no document is labelled,
    only those are dropped. A missing label or a tie between languages does not exclude a document.
    Duplicate rows are treated identically.
    """
    return language.filter_by_language_score(docs, language.train_language_filter(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null ids sort last, and duplicate rows are kept once. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep the original id.

    A null source is treated as its own source. Rows with null or empty text are kept exactly once,
    and duplicate rows are treated identically.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_COPIES)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, verified by a round-trip decode.

    Null text yields null ids and empty text yields an empty array. Segmentation ties go to the
    longer final piece. All rows are kept; of the input columns, only id, label and source remain.
    """
    encoded_df = pieces.encode(docs, load_vocabulary(), verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = create_session_builder("termlens-corpus").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
