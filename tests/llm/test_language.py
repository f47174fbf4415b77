"""Test language identification by held-out accuracy, using texts generated from syllables."""

import random
import zlib

import numpy as np
import pytest

from termlens.errors import BadDataError
from termlens.llm import language, queries
from termlens.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_filter,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows_of


def make_labelled_documents(seed: int, count: int, num_words: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {"text": generate_text(rng, num_words, lang), "lang": lang}
        for lang in [*SYLLABLES] * count
    ]


def predict_languages(spark, model, texts) -> list[tuple]:
    return rows_of(
        identify_language(make_documents_df(spark, texts), model).select(
            "lang_pred", "score"
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    noise = [
        {"text": "no label"},
        {"lang": "en"},
        {"text": "é" * 9, "lang": "de", "doc_id": None},
    ]
    docs = make_documents_df(spark, make_labelled_documents(1, 20, 200) + noise)
    return train_language_filter(with_conflicting_columns(docs))


def test_identifies_short_unseen_texts(spark, model):
    unseen = make_labelled_documents(2, 50, 5)
    predictions = predict_languages(
        spark, model, [row["text"].title() for row in unseen]
    )
    assert [lang for lang, _ in predictions] == [row["lang"] for row in unseen]


def test_score_is_known_ngram_fraction_and_ties_break_alphabetically(spark):
    rows = [
        {"text": "abc", "lang": "z"},
        {"text": "abc", "lang": "m"},
        {"text": "q", "lang": "a"},
    ]
    bigram_model = train_language_filter(make_documents_df(spark, rows), orders=(2,))
    predictions = predict_languages(spark, bigram_model, ["ABC!", "12 ab", "abc, q"])
    assert [lang for lang, _ in predictions] == ["m", "m", "m"]
    assert [score for _, score in predictions] == pytest.approx(
        [1, 2 / 3, 4 / 6], abs=1e-6
    )


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(3)

    def generate_letters(first_code_point: int, alphabet_size: int, count: int) -> str:
        return "".join(
            chr(first_code_point + rng.randrange(alphabet_size)) for _ in range(count)
        )

    rows = [
        {"text": generate_letters(0x4E00, 2000, 4000), "lang": "full"},
        {"text": generate_letters(ord("a"), 18, 4000), "lang": "sparse"},
    ]
    small_model = train_language_filter(
        make_documents_df(spark, rows), orders=(2,), slot_bits=12
    )
    fp_rates = small_model.false_positive_rates()
    random_hashes = np.random.default_rng(0).integers(2**63, size=50_000)
    assert (small_model.bitmasks(random_hashes)[0] & 1).mean() == pytest.approx(
        fp_rates[0], abs=0.01
    )
    ((lang, score),) = predict_languages(
        spark, small_model, [generate_letters(ord("a"), 26, 20_000)]
    )
    assert (lang, score) == ("sparse", pytest.approx((18 / 26) ** 2, abs=0.03))
    assert fp_rates[0] > score


def test_supports_more_than_eight_languages_and_enforces_maximum(spark):
    rows = [{"text": chr(0x3B1 + n) * 5, "lang": f"l{n:02}"} for n in range(19)]
    wide_model = train_language_filter(
        make_documents_df(spark, rows), docs_per_language=None
    )
    predictions = predict_languages(spark, wide_model, [row["text"] for row in rows])
    assert [lang for lang, _ in predictions] == [row["lang"] for row in rows]
    over_limit_rows = [{"lang": str(n)} for n in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(BadDataError):
        train_language_filter(make_documents_df(spark, over_limit_rows))


def test_handles_edge_case_texts_and_long_mixed_language_text(spark, model):
    rng = random.Random(4)
    long_text = (
        generate_text(rng, 60_000, "en") + " " + generate_text(rng, 200_000, "ru")
    )
    *edge_case_preds, long_pred = predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, long_text]
    )
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, edge_case_preds):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert long_pred[0] == "ru"


def test_filter_drops_low_scoring_rows_and_preserves_the_rest(spark, model):
    valid_row = {"doc_id": 1, "text": generate_text(random.Random(5), 30, "fr")}
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [valid_row, valid_row, None, "", "404", "γραφή άγνωστη"]
        )
    )
    assert rows_of(filter_by_language_score(docs, model)) == rows_of(docs)[:2]
    assert identify_language(docs, model).columns.count("score") == 1


def test_no_usable_training_data(spark):
    docs = make_documents_df(
        spark, ["unlabelled", {"text": "42", "lang": "x"}, {"lang": "y"}]
    )
    empty_model = train_language_filter(docs)
    assert predict_languages(spark, empty_model, ["text", None]) == [("und", 0.0)] * 2
    assert [
        row.text for row in filter_by_language_score(docs, empty_model).collect()
    ] == ["unlabelled"]
    assert predict_languages(spark, empty_model, []) == []


def test_query_excludes_held_out_rows_from_training(spark, tmp_path):
    folds = [zlib.crc32(str(n).encode()) % 4 for n in range(40)]
    held_out_row = {"text": "zzz", "lang": "unseen"}
    training_row = {"text": "a", "lang": "x"}
    rows = [held_out_row if fold == 2 else training_row for fold in folds]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = sorted(rows_of(queries.predicted_languages(spark, str(tmp_path))))
    assert [row[1:3] for row in predictions] == [(fold == 2, "x") for fold in folds]


def test_held_out_accuracy_on_full_corpus(spark, typical_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(typical_data, "documents")
    }
    actual = queries.predicted_languages(spark, typical_data).collect()
    assert len(actual) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.99
    )
