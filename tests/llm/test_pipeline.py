"""Test each stage of the corpus pipeline. All documents are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from termlens.llm import pieces
from termlens.llm.unigram import load_vocabulary
from termlens.sources.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def test_each_stage_applies_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    clean = [
        {
            "text": generate_text(rng, 60, lang),
            "lang": lang,
            "source": ["a", "b", None][n % 3],
        }
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    clean += [{"text": generate_text(rng, 50_000), "source": "b"}]
    duplicates = [
        clean[0],
        {"text": clean[4]["text"].upper()},
        {"text": clean[-1]["text"] + " the"},
    ]
    bad_id_duplicates = [clean[1] | {"doc_id": 1}, clean[2] | {"doc_id": None}]
    rejected = [None, "", "404 ***", "γραφή άγνωστη"]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean + duplicates + bad_id_duplicates + rejected)
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered_df, deduped_df, mixed_df, encoded_df = results
    assert filtered_df.dtypes == deduped_df.dtypes == mixed_df.dtypes == docs.dtypes
    assert_same_rows(rows_of(filtered_df), rows_of(docs)[: -len(rejected)])
    assert_same_rows(rows_of(deduped_df), rows_of(docs)[: len(clean)])

    assert set(rows_of(mixed_df)) <= set(rows_of(deduped_df))
    words_by_source = Counter()
    for row in mixed_df.collect():
        words_by_source[row.source] += len(row.text.split())
    assert words_by_source["a"] == words_by_source[None] == 2 * 40 * 60
    assert abs(words_by_source["b"] - (1.5 * 57_200 - 9_600)) <= 50_000 / 2

    assert encoded_df.filter("NOT round_trip").isEmpty()
    decoded_df = pieces.decode(encoded_df, load_vocabulary())
    assert_same_rows(
        *(rows_of(df.select("doc_id", "text")) for df in (decoded_df, mixed_df))
    )


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
