"""Word-level automata compiled from templates in SPDX markup.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so
punctuation, comment markers and line breaks are ignored. A template's words are required, except:

``<<beginOptional>>...<<endOptional>>``
    may be omitted as a whole, and may be nested.
``<<var;name="...";original="...";match="...">>``
    is replaceable. If ``match`` lists plain phrases, such as ``licence|license``, one of them must
    appear. Any other pattern is treated as a wildcard for a bounded number of words, including
    zero if it matches the empty string.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termlens.llm.batches import from_bytes, lengths_to_offsets, concat_ranges

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TAG_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:"[^"]*"|[^">])*)>>')
_MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="([^"]*)"')
_PHRASES_PATTERN = re.compile(r"[\w\s,'|-]*")
_START_STATE = 0
_ANY_WORD = 0
_OTHER_WORD = 1
_FIRST_KNOWN_WORD = 2
# Maps each byte to its lower-case form, or to zero if it is a word separator.
_CASE_FOLD_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 0
    for byte in bytes(range(256)).lower()
)


class Matches(NamedTuple):
    """Each match's ``template`` index, word span ``[start, end)`` and literal word count."""

    template: np.ndarray
    start: np.ndarray
    end: np.ndarray
    literal_words: np.ndarray


@dataclass(frozen=True)
class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) for all templates, with a state per template word.

    Transition ``i`` maps the state and word encoded in ``keys[i]`` to ``targets[i]``. ``accepts``
    holds the index of the template each state accepts, or -1, and ``fullest`` holds each
    template's maximum literal word count.
    """

    words: pa.Array
    keys: np.ndarray
    targets: np.ndarray
    accepts: np.ndarray
    fullest: np.ndarray

    @classmethod
    def compile(
        cls, markups: Sequence[str], max_replaced_words: int
    ) -> "TemplateAutomaton":
        """Compile templates. Raise ``ValueError`` if one is unbalanced or has no required word."""
        builder = _AutomatonBuilder(max_replaced_words)
        accepting_states = [builder.add_template(markup) for markup in markups]
        accepts = np.full(len(builder.most_literal), -1)
        for template, states in enumerate(accepting_states):
            accepts[list(states)] = template
        max_literals = [
            max(builder.most_literal[state] for state in states)
            for states in accepting_states
        ]
        keys, targets = (
            np.array(sorted(builder.transitions), np.int64).reshape(-1, 2).T.copy()
        )
        words = pa.array(list(builder.symbols), pa.large_binary())
        return cls(words, keys, targets, accepts, np.array(max_literals))

    def read_words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize UTF-8 text and return each word's symbol and start and end byte offsets."""
        folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        in_word = folded != 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_ids = pc.index_in(
            from_bytes(folded[in_word], lengths_to_offsets(ends - starts)), self.words
        )
        return (
            pc.add(word_ids, _FIRST_KNOWN_WORD).fill_null(_OTHER_WORD).to_numpy(),
            starts,
            ends,
        )

    def find(self, symbols: np.ndarray, text_offsets: np.ndarray) -> Matches:
        """Find matches from all start positions at once, without crossing text boundaries.

        Among a template's matches with the same start or the same end, keep the one with the most
        literal words, breaking ties by shortest span.
        """
        start = np.flatnonzero(
            np.isin(
                symbols, self.keys[self.keys < _transition_key(_START_STATE + 1, 0)]
            )
        )
        limit = text_offsets[text_offsets.searchsorted(start, "right")]
        state = np.full(len(start), _START_STATE)
        n_literals = np.zeros(len(start), np.int64)
        accepted, length = [np.empty((4, 0), np.int64)], 0
        while len(start):
            word = symbols[start + length]
            keys = np.concatenate(
                [_transition_key(state, word), _transition_key(state, _ANY_WORD)]
            )
            low = self.keys.searchsorted(keys)
            high = self.keys.searchsorted(keys, "right")
            is_wildcard, run_idx = np.divmod(
                np.repeat(np.arange(len(keys)), high - low), len(start)
            )
            start = start[run_idx]
            limit = limit[run_idx]
            n_literals = n_literals[run_idx] + 1 - is_wildcard
            state = self.targets[concat_ranges(low, high)]
            length = length + 1

            template = self.accepts[state]
            accepted.append(
                np.stack([template, start, start + length, n_literals])[
                    :, template >= 0
                ]
            )
            active = _argmin_per_group([start, state], [-n_literals])
            active = active[start[active] + length < limit[active]]
            start = start[active]
            limit = limit[active]
            state = state[active]
            n_literals = n_literals[active]

        matches = np.hstack(accepted)
        for endpoint in ("start", "end"):
            candidates = Matches(*matches)
            sort_keys = [-candidates.literal_words, candidates.end - candidates.start]
            matches = matches[
                :,
                _argmin_per_group(
                    [getattr(candidates, endpoint), candidates.template], sort_keys
                ),
            ]
        return Matches(*matches[:, np.lexsort(matches[:2])])


def _transition_key(state, symbol):
    return state << 32 | symbol


def _argmin_per_group(
    group_keys: list[np.ndarray], sort_keys: list[np.ndarray]
) -> np.ndarray:
    """Return the index of the first row in each group when ordered by ``sort_keys``."""
    order = np.lexsort([*group_keys, *sort_keys][::-1])
    return order[np.diff(np.stack(group_keys)[:, order], prepend=-1).any(axis=0)]


class _AutomatonBuilder:
    """Glushkov NFA builder. ``tails`` are the possible end states of the markup parsed so far."""

    def __init__(self, max_replaced_words: int):
        self.max_replaced_words = max_replaced_words
        self.symbols: dict[bytes, int] = {}
        self.transitions: list[tuple[int, int]] = []
        self.most_literal = [0]

    def add_template(self, markup: str) -> set[int]:
        text, *rest = _TAG_PATTERN.split(markup)
        tails = self._add_words({_START_STATE}, text)
        optional_stack = []
        for tag, attributes, text in zip(rest[::3], rest[1::3], rest[2::3]):
            if tag == "var":
                match_attr = _MATCH_ATTRIBUTE_PATTERN.search(attributes)
                tails = self._add_replaceable(
                    tails, match_attr[1] if match_attr else ".+"
                )
            elif tag == "beginOptional":
                optional_stack.append(tails)
            elif optional_stack:
                tails = tails | optional_stack.pop()
            else:
                raise ValueError(
                    f"an optional region ends before it begins: {markup!r}"
                )
            tails = self._add_words(tails, text)
        if optional_stack:
            raise ValueError(f"an optional region never ends: {markup!r}")
        if _START_STATE in tails:
            raise ValueError(f"a template needs a mandatory word: {markup!r}")
        return tails

    def _add_words(self, tails: set[int], text: str) -> set[int]:
        for word in _WORD_PATTERN.findall(text.encode().lower()):
            symbol = self.symbols.setdefault(
                word, _FIRST_KNOWN_WORD + len(self.symbols)
            )
            tails = self._add_state(tails, symbol)
        return tails

    def _add_replaceable(self, tails: set[int], pattern: str) -> set[int]:
        if _PHRASES_PATTERN.fullmatch(pattern):
            return set().union(
                *(self._add_words(tails, phrase) for phrase in pattern.split("|"))
            )
        # Wildcard words before the first literal word are excluded from the match.
        exit_states = (
            set(tails) if re.fullmatch(pattern, "") else tails & {_START_STATE}
        )
        if tails := tails - {_START_STATE}:
            for _ in range(self.max_replaced_words):
                tails = self._add_state(tails, _ANY_WORD)
                exit_states |= tails
        return exit_states

    def _add_state(self, tails: set[int], symbol: int) -> set[int]:
        state = len(self.most_literal)
        self.transitions += [(_transition_key(tail, symbol), state) for tail in tails]
        max_literals = max(self.most_literal[tail] for tail in tails)
        self.most_literal.append(max_literals + (symbol != _ANY_WORD))
        return {state}
