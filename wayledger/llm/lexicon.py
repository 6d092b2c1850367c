"""Fuzzy lexicon matching that uses a trie and Levenshtein automata to find exact and misspelled terms."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayledger.llm.arrays import bytes_and_offsets, lengths_to_offsets

# Automaton states are packed into a 32-bit integer: one bit per letter of the word, plus the start state.
MAX_TERM_LETTERS = 28
_MAX_WORD_LETTERS = 31
_MASK_TABLE_CELLS = 8 << 20
# Leetspeak substitutions used to evade filters. They match the original letter at zero edit cost.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "e": "3",
    "i": "1!",
    "l": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}


class Term(NamedTuple):
    """A lowercase word with a weight from 0 to 1. A stem matches any longer word that has it as a prefix."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance for a match. Short terms allow no edits, to avoid false positives."""
        return (
            0 if self.is_stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2
        )


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)
    max_edits: int = 0


class Lexicon:
    """A trie of terms, with an allowlist of `ordinary` words that resemble a term but are not misspellings of it."""

    def __init__(self, terms: Iterable[Term], ordinary: Iterable[str] = ()):
        self.terms = sorted(terms)
        self.ordinary = sorted(ordinary)
        self._letters = sorted({letter for term in self.terms for letter in term.text})
        self._root = _Node()
        for term in self.terms:
            if not 0 < len(term.text) <= MAX_TERM_LETTERS:
                raise ValueError(
                    f"A term has 1 to {MAX_TERM_LETTERS} letters: {term.text!r}"
                )
            node = self._root
            for letter in term.text:
                node = node.children.setdefault(letter, _Node())
                node.max_edits = max(node.max_edits, term.max_edits)
            node.terms.append(term)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best match weight (halved per edit, 0 if unmatched) and that match's edit distance."""
        weights = np.zeros(len(words))
        edits = np.zeros(len(words), np.int8)
        batch_size = _MASK_TABLE_CELLS // (len(self._letters) + 16)
        for start in range(0, len(words), batch_size):
            batch = slice(start, start + batch_size)
            self._intersect(words[batch], weights[batch], edits[batch])
        is_allowlisted = pc.is_in(words, pa.array(self.ordinary, words.type)).to_numpy(
            zero_copy_only=False
        )
        weights[is_allowlisted & (edits > 0)] = 0
        edits[is_allowlisted] = 0
        return weights, edits

    def _intersect(
        self, words: pa.Array, weights: np.ndarray, edits: np.ndarray
    ) -> None:
        """Traverse the trie with the automata of all words at once, pruning branches where none is active.

        Bit i of `states[e]` is set if the current trie path is within e edits of the word's first i letters
        (Wu and Manber, "Fast text searching allowing errors", 1992).
        """
        lengths = pc.utf8_length(words).to_numpy()
        masks = _build_letter_masks(words, lengths, self._letters)
        initial_states = [
            np.full(len(words), (2 << distance) - 1, np.uint32) for distance in range(3)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active, states = stack.pop()
            for term in node.terms:
                for distance in range(term.max_edits + 1):
                    matched = active[_accepts(term, states[distance], lengths[active])]
                    improved = matched[weights[matched] < term.weight / 2**distance]
                    weights[improved], edits[improved] = (
                        term.weight / 2**distance,
                        distance,
                    )
            for letter, child in node.children.items():
                next_states = _advance_states(
                    states[: child.max_edits + 1], masks[letter][active]
                )
                still_active = np.flatnonzero(next_states[-1] != 0)
                if len(still_active) == len(active):
                    stack.append((child, active, next_states))
                elif len(still_active):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [state[still_active] for state in next_states],
                        )
                    )


def _advance_states(
    states: list[np.ndarray], letter_mask: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one trie letter. An insertion, substitution or deletion costs one edit."""
    next_states = [(states[0] << 1) & letter_mask]
    for lower_cost_state, state in zip(states, states[1:]):
        next_states.append(
            (state << 1) & letter_mask
            | lower_cost_state
            | (lower_cost_state | next_states[-1]) << 1
        )
    return next_states


def _accepts(term: Term, state: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if term.is_stem:
        return (state != 0) & (lengths > len(term.text))
    return (lengths <= _MAX_WORD_LETTERS) & (
        state >> np.minimum(lengths, _MAX_WORD_LETTERS) & 1 == 1
    )


def _build_letter_masks(
    words: pa.Array, lengths: np.ndarray, letters: list[str]
) -> dict[str, np.ndarray]:
    """Map each letter to one bitmask per word, with bit i set if the word's i-th character matches that letter."""
    characters = sorted({*letters, *"".join(_LEET_SUBSTITUTIONS.values())})
    row_by_code_point = np.zeros(ord(characters[-1]) + 2, np.int32)
    row_by_code_point[list(map(ord, characters))] = np.arange(1, len(characters) + 1)
    code_points = np.frombuffer(
        bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    rows = row_by_code_point.take(code_points, mode="clip")
    offsets = lengths_to_offsets(lengths)

    table = np.zeros((len(characters) + 1, len(words)), np.uint32)
    for position in range(_MAX_WORD_LETTERS):
        word_indices = np.flatnonzero(lengths > position)
        table[rows[offsets[word_indices] + position], word_indices] |= 2 << position
    variants = {
        letter: [
            ord(character) for character in letter + _LEET_SUBSTITUTIONS.get(letter, "")
        ]
        for letter in letters
    }
    return {
        letter: np.bitwise_or.reduce(table[row_by_code_point[codes]])
        for letter, codes in variants.items()
    }
