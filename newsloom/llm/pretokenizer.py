r"""Pre-tokenization for byte-level BPE, implemented without regular expressions.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to an input symbol based on its class and a two-character lookahead. Each
symbol defines a transition function of a small finite automaton. Function composition is
associative, so a prefix scan computes the state after every character in O(log n) array operations.
"""

from itertools import product

import numpy as np

from newsloom.llm.batches import Texts
from newsloom.llm.characters import letters, numbers, white_space

# Input symbols. The last whitespace character before a word has separate symbols, because a space
# there belongs to the word. Apostrophes are distinguished by the length of the contraction suffix.
LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_ONE, QUOTE_TWO = (
    _SYMBOLS
) = range(8)
# States 0-3 mean the automaton is in a run of the corresponding symbol. These are the other states.
AFTER_SPACE, CLOSED, OWES_ONE, OWES_TWO = range(4, 8)
_STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a new pre-token starts at this character."""
    if state in (OWES_ONE, OWES_TWO):
        return (OWES_ONE if state == OWES_TWO else CLOSED), False
    if symbol in (QUOTE_ONE, QUOTE_TWO):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return (OWES_ONE if symbol == QUOTE_ONE else OWES_TWO), True
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE if symbol == LAST_SPACE else CLOSED), True
    return symbol, state not in (symbol, AFTER_SPACE)


def _composition_table(generators: list[tuple]) -> tuple[dict[tuple, int], np.ndarray]:
    """Return IDs for all compositions of ``generators``, and their flattened composition table.

    Entry ``(f, g)`` is the ID of the function that applies ``f`` and then ``g``.
    """
    functions = list(dict.fromkeys(generators))
    function_ids = {function: i for i, function in enumerate(functions)}
    for first in functions:
        for second in generators:
            if (
                composed := tuple(second[state] for state in first)
            ) not in function_ids:
                function_ids[composed] = len(functions)
                functions.append(composed)
    table = [
        function_ids[tuple(g[state] for state in f)]
        for f, g in product(functions, repeat=2)
    ]
    return function_ids, np.array(table, np.int32)


class Pretokenizer:
    """Automaton-based pre-tokenizer whose lookup tables are built once and sent to the tasks."""

    def __init__(self):
        class_masks = [letters(), numbers(), white_space()]
        self._classes = np.select(class_masks, [LETTER, NUMBER, BLANK], OTHER).astype(
            np.uint8
        )
        transitions = [
            tuple(_step(state, symbol)[0] for state in _STATES) for symbol in _SYMBOLS
        ]
        # Reset the state at the first character of each text so the previous text has no effect.
        initial_transitions = [
            (function[CLOSED],) * len(_STATES) for function in transitions
        ]
        function_ids, self._then = _composition_table(transitions + initial_transitions)
        self._within, self._opening = (
            np.array([function_ids[f] for f in functions], np.int32)
            for functions in (transitions, initial_transitions)
        )
        self._functions = len(function_ids)
        self._cuts = np.array(
            [_step(f[CLOSED], s)[1] for f, s in product(function_ids, _SYMBOLS)]
        )

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        symbols = self._classes.take(code_points)
        is_whitespace = symbols == BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_start[1 : len(code_points)]
        )
        symbols[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, character in enumerate(contraction, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(character)]
            symbols[matches] = QUOTE_ONE if len(contraction) == 1 else QUOTE_TWO
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose ``functions`` with an in-place inclusive prefix scan, in O(n) total work."""
        if len(functions) > 1:
            left = functions[:-1:2]
            right = functions[1::2]
            rest = functions[2::2]
            right[:] = self._scan(self._then.take(left * self._functions + right))
            rest[:] = self._then.take(right[: len(rest)] * self._functions + rest)
        return functions

    def boundaries(self, texts: Texts) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the final end offset.

        ``texts`` must be valid UTF-8.
        """
        code_points, byte_offsets = texts.code_points()
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True
        symbols = self._symbols(code_points, is_text_start)
        start_mask = is_text_start[:-1]
        functions = self._within.take(symbols)
        functions[start_mask] = self._opening[symbols[start_mask]]
        prefix_functions = self._scan(functions)[:-1]
        start_mask[1:] |= self._cuts.take(
            prefix_functions * len(_SYMBOLS) + symbols[1:]
        )
        return np.append(byte_offsets[start_mask], len(texts.raw))
