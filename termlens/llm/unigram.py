"""The unigram model of a SentencePiece vocabulary (Kudo, 2018).

A text's best segmentation is the sequence of pieces with the highest sum of log scores. Encoding
and token counting both find it with the Viterbi pass in this module.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from termlens.errors import SourceError
from termlens.llm.batches import from_bytes, lengths_to_offsets, prepend_space, to_bytes
from termlens.llm.double_array import DEAD_END, NO_VALUE, ROOT, DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
# Log scores are stored as fixed-point multiples of this unit, so sums and ties are exact.
SCORE_UNIT = 2.0**-20
# A character that falls back to bytes scores this much less than the rarest piece.
FALLBACK_PENALTY = 10.0
# Batch sizes in bytes for pre-token deduplication and lattice scoring, respectively.
TEXT_BYTES, LATTICE_BYTES = 4 << 20, 128 << 10


@dataclass(frozen=True)
class Vocabulary:
    """The surface form and score of each piece id, with lookup structures for matching pieces.

    The ``trie`` stores pieces reversed, so a backward traversal from any text position finds all
    pieces that end there. ``joined`` flags the byte pairs that are adjacent in at least one piece.
    """

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArrayTrie
    joined: np.ndarray

    @classmethod
    def build(
        cls, pieces: Sequence[str], log_scores: Mapping[int, float]
    ) -> "Vocabulary":
        """Build a vocabulary from all pieces in id order and the scores of those that match text.

        The other pieces are the required byte pieces ``<0x00>`` to ``<0xFF>``, ``<unk>``, and
        control symbols such as ``</s>``, which no text can produce and which decode to empty bytes.
        """
        special_ids = {
            piece: id_ for id_, piece in enumerate(pieces) if id_ not in log_scores
        }
        byte_ids = [special_ids.get(f"<0x{byte:02X}>") for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary lacks the 256 pieces for byte fallback")

        surfaces = [UNKNOWN_SURFACE if piece == "<unk>" else b"" for piece in pieces]
        scores = np.zeros(len(pieces))
        fallback_score = min(log_scores.values(), default=0.0) - FALLBACK_PENALTY
        for byte, id_ in enumerate(byte_ids):
            is_continuation = 0x80 <= byte < 0xC0
            surfaces[id_], scores[id_] = bytes([byte]), (
                0.0 if is_continuation else fallback_score
            )
        joined = np.zeros((256, 256), bool)
        for id_, score in log_scores.items():
            surfaces[id_], scores[id_] = (
                pieces[id_].replace(SPACE_MARKER, " ").encode(),
                score,
            )
            for pair in pairwise(surfaces[id_]):
                joined[pair] = True

        trie = DoubleArrayTrie.build(
            {surfaces[id_][::-1]: id_ for id_ in [*byte_ids, *log_scores]}
        )
        quantized_scores = np.rint(scores / SCORE_UNIT).astype(np.int64)
        return cls(
            pa.array(surfaces, pa.large_binary()),
            quantized_scores,
            trie,
            joined.ravel(),
        )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    A unigram model's log scores are used as is. A BPE model stores merge ranks instead, which are
    converted to log probabilities using Zipf's law. Its ids then decode as usual, but the
    segmentation may differ from true BPE. The model's normalisation is never applied.
    """
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise SourceError("name a SentencePiece model, or its folder in TOKENIZER_DIR")
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return _parse_model(path.read_bytes())


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array([model.get_score(id_) for id_ in ids])
    if np.array_equal(scores, np.rint(scores)):
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    pieces = [model.id_to_piece(id_) for id_ in range(len(model))]
    return Vocabulary.build(pieces, dict(zip(ids, scores.tolist())))


class PreTokens(NamedTuple):
    """Text ``i`` consists of ``distinct[j]`` for ``j`` in ``uses[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray


def pre_tokenize(vocabulary: Vocabulary, texts: pa.Array) -> PreTokens:
    """Prepend the standard leading space and split each text at boundaries no piece can span.

    Every segmentation includes these boundaries, so pre-tokens can be segmented independently
    without changing the result. They are mostly words with their leading space.
    """
    data, text_offsets = to_bytes(prepend_space(texts))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_bytes(data, boundaries).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        boundaries.searchsorted(text_offsets),
    )


class PrefixTrie(NamedTuple):
    """A trie in which each node extends its ``parent`` by one byte, ``label``. Node 0 is empty."""

    parent: np.ndarray
    label: np.ndarray
    length: np.ndarray


class BestPaths(NamedTuple):
    """The best ``score``, last ``piece`` and backpointer (``before``) for each prefix."""

    score: np.ndarray
    piece: np.ndarray
    before: np.ndarray


def viterbi(vocabulary: Vocabulary, prefixes: PrefixTrie) -> BestPaths:
    """Score all prefixes, shortest first, breaking ties by the longest last piece.

    Parents are numbered before their children, so the lattice is built for one chunk of nodes at a
    time, and stays small even for a multi-megabyte pre-token.
    """
    n_nodes = len(prefixes.parent)
    score = np.full(n_nodes, np.iinfo(np.int64).min)
    score[0] = 0
    paths = BestPaths(score, np.zeros(n_nodes, np.int32), np.zeros(n_nodes, np.int64))
    for chunk_start in range(1, n_nodes, LATTICE_BYTES):
        nodes = np.arange(chunk_start, min(chunk_start + LATTICE_BYTES, n_nodes))
        start, end, piece = _build_lattice(vocabulary.trie, prefixes, nodes)
        level = prefixes.length[nodes] - prefixes.length[nodes].min()
        level = level.astype(np.min_scalar_type(level.max()))[end - chunk_start]
        order = np.argsort(level, kind="stable")
        start = start[order]
        end = end[order]
        piece = piece[order]
        edge_score = vocabulary.scores.take(piece)
        for low, high in pairwise(lengths_to_offsets(np.bincount(level))):
            np.maximum.at(
                score, end[low:high], score[start[low:high]] + edge_score[low:high]
            )

        best_edges = np.flatnonzero(score[start] + edge_score == score[end])
        selected_edges = np.zeros(len(nodes), np.int64)
        np.maximum.at(selected_edges, end[best_edges] - chunk_start, best_edges)
        paths.piece[nodes], paths.before[nodes] = (
            piece[selected_edges],
            start[selected_edges],
        )
    return paths


def _build_lattice(
    trie: DoubleArrayTrie, prefixes: PrefixTrie, nodes: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and id of every piece ending at one of ``nodes``, shortest first."""
    start = end = nodes
    state = np.full(len(end), ROOT)
    edges = []
    while len(end):
        state = trie.step(state, prefixes.label[start])
        start = prefixes.parent[start]
        piece = trie.value.take(state)
        matched = np.flatnonzero(piece != NO_VALUE)
        edges.append((start[matched], end[matched], piece[matched]))
        active = np.flatnonzero((state != DEAD_END) & (start != 0))
        start = start[active]
        end = end[active]
        state = state[active]
    return [np.concatenate(column) for column in zip(*edges)]
