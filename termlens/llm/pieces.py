"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of the pieces.

Both operations run in a single pass without a shuffle. Only the vocabulary, about 2 MB for 32,000
pieces, is sent to the executors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termlens.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    slices,
    to_bytes,
    with_batch_columns,
)
from termlens.llm.unigram import (
    LATTICE_BYTES,
    TEXT_BYTES,
    UNKNOWN_SURFACE,
    PrefixTrie,
    Vocabulary,
    pre_tokenize,
    viterbi,
)

_DECODE_BATCH_SIZE = 1 << 16


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids`` (its best segmentation) and ``n_tokens``.

    With ``verify``, also add ``round_trip``: whether the ids decode to the original text.

    Out-of-vocabulary characters use byte fallback. So does a literal U+2581, which would otherwise
    decode as a space. A literal ``</s>`` is treated as ordinary text. Ties between segmentations
    are broken in favour of the longer last piece. Empty text yields an empty array and null text
    yields null; both have 0 tokens. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = encode_texts(vocabulary, texts)
        columns = [token_ids, pc.list_value_length(token_ids).fill_null(0)]
        if verify:
            columns.append(
                pc.equal(decode_ids(vocabulary, token_ids), texts).fill_null(True)
            )
        return columns

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_batch_columns(
        docs, col("text").cast("string"), output_schema, encode_batch, TEXT_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting it if present.

    Whitespace markers become spaces, and the leading marker added by encoding is removed. Control
    ids are skipped, null and unknown ids decode to U+2047 surrounded by spaces, and invalid UTF-8
    decodes to U+FFFD. An empty array yields an empty string, and a null array yields null.
    """
    token_ids = col("token_ids").cast("array<long>")
    return with_batch_columns(
        df, token_ids, "text string", lambda batch: [decode_ids(vocabulary, batch)]
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, segmenting each distinct pre-token only once."""
    distinct_pre_tokens, pre_token_indices, offsets = pre_tokenize(vocabulary, texts)
    segmented = [
        _segment(vocabulary, batch)
        for batch in slices(distinct_pre_tokens, LATTICE_BYTES)
    ]
    ordered_ids = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(pre_token_indices)
    )
    id_offsets = ordered_ids.offsets.take(offsets)
    return pa.ListArray.from_arrays(
        id_offsets, ordered_ids.values, mask=texts.is_null()
    )


def _segment(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.ListArray:
    """Run Viterbi on each pre-token, then backtrack to recover its best segmentation."""
    data, offsets = to_bytes(pre_tokens)
    nodes = np.arange(len(data) + 1)
    prefix_lengths = nodes - np.insert(np.repeat(offsets[:-1], np.diff(offsets)), 0, 0)
    parents = np.where(prefix_lengths > 1, nodes - 1, 0)
    paths = viterbi(
        vocabulary, PrefixTrie(parents, np.insert(data, 0, 0), prefix_lengths)
    )

    is_piece_end = np.zeros(len(nodes), bool)
    positions = offsets[1:]
    while len(positions):
        is_piece_end[positions] = True
        positions = paths.before[positions]
        positions = positions[positions > 0]
    return pa.ListArray.from_arrays(
        np.cumsum(is_piece_end)[offsets], paths.piece[is_piece_end]
    )


def decode_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to a string."""
    texts = [
        _decode(vocabulary, batch) for batch in slices(token_ids, _DECODE_BATCH_SIZE)
    ]
    return pa.chunked_array(texts, pa.string()).combine_chunks()


def _decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    flat_ids = token_ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.surfaces))
    )
    surfaces = vocabulary.surfaces.take(pc.if_else(in_vocabulary, flat_ids, None))
    data, offsets = to_bytes(surfaces.fill_null(UNKNOWN_SURFACE))
    token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    byte_strings = from_bytes(
        data, offsets[lengths_to_offsets(token_counts)]
    ).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings]
    return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)
