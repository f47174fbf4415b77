"""Test SentencePiece encoding, decoding and token counts against reference tokenizers."""

import itertools
import math
import os
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from termlens.llm import pieces, queries, unigram
from termlens.llm.double_array import NO_VALUE, ROOT, DoubleArrayTrie
from termlens.llm.token_counts import build_trie, count_batch_tokens, count_tokens
from termlens.llm.unigram import SCORE_UNIT, Vocabulary, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import generate_all_strings, rows_of

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
search = settings(max_examples=40, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigram.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def make_small_vocabulary(scores: dict[str, float]) -> Vocabulary:
    return Vocabulary.build([*scores, *BYTE_PIECES], dict(enumerate(scores.values())))


def encode_to_lists(vocabulary, texts) -> list:
    return pieces.encode_texts(vocabulary, pa.array(texts, pa.string())).to_pylist()


@search
@given(
    keys=st.sets(st.binary(min_size=1, max_size=5)),
    other=st.binary(min_size=1, max_size=5),
)
def test_double_array_trie_contains_exactly_the_inserted_keys(keys, other):
    entries = {key: value for value, key in enumerate(keys)}
    trie = DoubleArrayTrie.build(entries)
    for key in [
        *keys,
        other,
        *(key[:-1] for key in keys),
        *(key + other for key in keys),
    ]:
        state = np.array([ROOT])
        for byte in key:
            state = trie.step(state, np.array([byte], np.uint8))
        assert trie.value[state[0]] == entries.get(key, NO_VALUE)


def test_segmentation_is_optimal_and_ties_prefer_longer_last_piece():
    scores = {
        "▁": -1,
        "a": -2,
        "b": -2,
        "aa": -3,
        "ab": -4,
        "▁a": -2,
        "b▁b": -1.5,
        "aba": -5.5,
    }

    def iter_segmentations(text: str):
        if not text:
            yield []
        for piece in filter(text.startswith, scores):
            yield from (
                [piece, *rest] for rest in iter_segmentations(text[len(piece) :])
            )

    def sort_key(parts: list[str]):
        return sum(map(scores.get, parts)), [len(part) for part in reversed(parts)]

    texts = generate_all_strings("ab ", 7)[1:]
    small_vocab = make_small_vocabulary(scores)
    best = [
        max(iter_segmentations("▁" + text.replace(" ", "▁")), key=sort_key)
        for text in texts
    ]
    assert [
        [list(scores)[id_] for id_ in ids]
        for ids in encode_to_lists(small_vocab, texts)
    ] == best
    _, counts, log_scores = count_batch_tokens(small_vocab, pa.array(texts))
    assert list(zip(counts, log_scores)) == [
        (len(parts), sort_key(parts)[0]) for parts in best
    ]


def test_token_ids_match_reference_unigram_tokenizer(vocabulary, library):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 300, lang) + "\n  x = 1.5;\r\n😀 ꙮ"
        for lang in ("en", "de", "fr", "ru")
    ]
    is_byte = library.is_byte(list(range(len(library))))
    scores = np.where(is_byte, 0.0, vocabulary.scores * SCORE_UNIT)
    reference = Unigram(
        [(library.id_to_piece(i), score) for i, score in enumerate(scores)], 0, True
    )
    expected = [
        [token.id for token in reference.tokenize("▁" + t.replace(" ", "▁"))]
        for t in texts
    ]
    assert encode_to_lists(vocabulary, texts) == expected
    assert library.decode(expected) == texts


def test_converts_merge_ranks_to_log_probabilities(vocabulary, library):
    log_probs = vocabulary.scores[library.piece_to_id("<0xFF>") + 1 :] * SCORE_UNIT
    assert math.isclose(np.exp(log_probs).sum(), 1, rel_tol=1e-5)
    common, rare = (
        vocabulary.scores[library.piece_to_id(piece)] for piece in ("in", "isArray")
    )
    assert common > rare


def test_unknown_characters_and_literal_space_marker_fall_back_to_bytes():
    small_vocab = make_small_vocabulary({"▁": -1, "é": -9})
    assert encode_to_lists(small_vocab, ["éè▁"]) == [
        [0, 1, *(2 + byte for byte in "è▁".encode())]
    ]
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary.build(["a"], {0: -1.0})


@search
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁a\n"), max_size=20))
def test_any_text_round_trips_with_consistent_token_counts(vocabulary, texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    ids = pieces.encode_texts(vocabulary, array)
    assert pieces.decode_ids(vocabulary, ids).to_pylist() == texts
    assert count_batch_tokens(vocabulary, array)[1].tolist() == [
        len(x or []) for x in ids.to_pylist()
    ]


@search
@given(
    words=st.sets(st.text("abé", min_size=1, max_size=6).map(str.encode), min_size=1)
)
def test_trie_stores_each_shared_prefix_once(words):
    trie, terminals = build_trie(pa.array(sorted(words)))
    prefixes = [b""]
    for parent, label in zip(trie.parent[1:], trie.label[1:]):
        prefixes.append(prefixes[parent] + bytes([label]))
    assert sorted(prefixes) == sorted(
        {word[:n] for word in words for n in range(len(word) + 1)}
    )
    assert [prefixes[node] for node in terminals] == sorted(words)


def test_handles_pre_token_longer_than_lattice(vocabulary):
    texts = pa.array(["thereabouts" * 9 + " " * 70 + "=" * 99, "thereupon therefore"])
    expected = pieces.encode_texts(vocabulary, texts)
    with mock.patch.object(unigram, "LATTICE_BYTES", 7):
        assert pieces.encode_texts(vocabulary, texts) == expected
        assert count_batch_tokens(vocabulary, texts)[1].tolist() == list(
            map(len, expected)
        )


def test_handles_edge_case_long_and_duplicate_rows(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 70_000,
        generate_text(random.Random(2), 2_000) * 800,
    ]
    docs = make_documents_df(spark, [*texts, *[{"doc_id": None, "text": "twice"}] * 2])
    docs = with_conflicting_columns(docs)
    encoded = pieces.encode(docs, vocabulary, verify=True).toArrow()
    assert (
        all(encoded["round_trip"].to_pylist())
        and encoded["a.b"].to_pylist() == ["extra"] * 16
    )
    assert encoded["token_ids"][:2].to_pylist() == [None, []]
    assert library.eos_id() not in itertools.chain(
        *encoded["token_ids"][1:12].to_pylist()
    )
    counts_df = count_tokens(docs, vocabulary).select(
        "n_pre_tokens", "n_tokens", "log_score"
    )
    assert [row[1] for row in rows_of(counts_df)] == encoded["n_tokens"].to_pylist()
    assert rows_of(counts_df)[:2] == [(0, 0, 0.0)] * 2


def test_decodes_stored_token_ids(spark, vocabulary, library):
    hello_ids = library.encode("Hello  world")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        None,
        [lead_byte_id],
        [*hello_ids, 0, None, -1, 10**9],
    ]
    df = spark.createDataFrame(
        [(x, "old") for x in ids], "token_ids array<int>, text string"
    )
    expected = ["Hello  world"] * 2 + ["", None, "\ufffd", "Hello  world" + " ⁇ " * 4]
    assert [row.text for row in pieces.decode(df, vocabulary).collect()] == expected


def test_handles_empty_input_and_avoids_shuffle(spark, vocabulary):
    empty_df = make_documents_df(spark, [])
    assert (
        pieces.decode(pieces.encode(empty_df, vocabulary), vocabulary).collect() == []
    )
    for df in (
        pieces.encode(empty_df, vocabulary, verify=True),
        count_tokens(empty_df, vocabulary),
    ):
        assert df.collect() == []
        assert (
            "Exchange" not in get_physical_plan(df)
            and get_physical_plan(df).count("computed(") == 1
        )


def test_encoding_and_token_count_queries_agree_on_full_corpus(
    spark, typical_data, library
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(typical_data, "documents")
    }
    encoded = queries.encoded_documents(spark, typical_data).collect()
    assert {row.doc_id: library.decode(row.token_ids) for row in encoded} == texts
    counts_df = queries.document_token_counts(spark, typical_data).select(
        "doc_id", "n_tokens"
    )
    assert dict(rows_of(counts_df)) == {
        row.doc_id: len(row.token_ids) for row in encoded
    }
