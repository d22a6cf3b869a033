"""Match texts against templates with fixed, optional and replaceable regions.

A template is plain text with two kinds of markup:

- ``[[ ... ]]`` is an optional region. Regions can be nested.
- ``<<a|b c>>`` is a replaceable region that matches one of the listed alternatives, and ``<<1-8>>`` is a wildcard
  that matches any one to eight words.

All templates are compiled into one automaton with a state per template word (Glushkov's construction). Matching
ignores case, punctuation and whitespace, but words must otherwise match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from joblens.llm.batches import concat_ranges, find_run_starts, translate
from joblens.llm.words import Words

# A word is a run of ASCII letters, digits and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_MARKUP_PATTERN = re.compile(r"(<<\d+-\d+>>|<<|>>|\[\[|\]\]|\|)")
_START_STATE = 0
_ANY_WORD, _UNKNOWN_WORD = 0, 1


def extract_normalized_words(texts: pa.Array) -> Words:
    return Words.of(translate(texts, _NORMALIZATION_TABLE))


class TemplateAutomaton:
    def __init__(self, templates: Sequence[str]):
        self._symbols = {" any": _ANY_WORD, " unknown": _UNKNOWN_WORD}
        self._expects, self._edges, accepting = [_UNKNOWN_WORD], [], {}
        for template_id, template in enumerate(templates):
            end_states, delimiter = self._compile(
                iter(_MARKUP_PATTERN.split(template)), {_START_STATE}
            )
            if delimiter or _START_STATE in end_states:
                raise ValueError(
                    f"Unbalanced markup or no mandatory wording in: {template}"
                )
            accepting |= dict.fromkeys(end_states, template_id)

        self._vocabulary = pa.array(list(self._symbols))
        self._accepts = np.array(
            [accepting.get(state, -1) for state in range(len(self._expects))]
        )
        self._is_fixed = np.array(self._expects) != _ANY_WORD
        transitions = sorted(
            (self._key(source, self._expects[target]), target)
            for source, target in self._edges
        )
        self._step_keys, self._step_targets = (
            np.array(transitions, np.int64).reshape(-1, 2).T
        )

    def find(self, words: Words) -> dict[str, np.ndarray]:
        """Return the ``text``, ``template``, ``first_word``, ``last_word`` and ``fixed_words`` count of every match.

        Matches are sorted by position. If matches of a template share a first or last word, only the longest is kept.
        """
        matches = np.hstack([np.empty((4, 0), np.int64), *self._accepted(words)])
        for endpoint_row in (1, 2):
            template, first, last, fixed_count = matches
            matches = matches[
                :,
                np.lexsort(
                    (-fixed_count, first - last, template, matches[endpoint_row])
                ),
            ]
            matches = matches[
                :,
                find_run_starts(
                    matches[endpoint_row] * len(self._accepts) + matches[0]
                ),
            ]
        template, first, last, fixed_count = matches[:, np.lexsort(matches[:2])]
        text_index = words.owners()[first]
        text_start = (np.cumsum(words.counts) - words.counts)[text_index]
        return dict(
            text=text_index,
            template=template,
            first_word=first - text_start,
            last_word=last - text_start,
            fixed_words=fixed_count,
        )

    def _accepted(self, words: Words) -> Iterator[np.ndarray]:
        """Yield matches by starting an NFA thread at each word that can begin a template and advancing in lockstep."""
        symbols = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()[words.ids]
        )
        is_start_symbol = np.isin(np.arange(len(self._symbols)), self._step_keys)
        first = np.flatnonzero(is_start_symbol[symbols] | is_start_symbol[_ANY_WORD])
        text_ends = np.cumsum(words.counts)
        state = np.full_like(first, _START_STATE)
        fixed_count = np.zeros_like(first)
        offset = 0
        while len(first):
            keys = np.concatenate(
                [self._key(state, symbols[first + offset]), self._key(state, _ANY_WORD)]
            )
            low, high = (
                np.searchsorted(self._step_keys, keys, side)
                for side in ("left", "right")
            )
            thread = np.repeat(np.arange(len(keys)) % len(first), high - low)
            state = self._step_targets[concat_ranges(low, high - low)]
            first = first[thread]
            fixed_count = fixed_count[thread] + self._is_fixed[state]
            yield np.stack([self._accepts[state], first, first + offset, fixed_count])[
                :, self._accepts[state] >= 0
            ]

            offset += 1
            priority_order = np.lexsort((-fixed_count, state, first))
            active = priority_order[
                find_run_starts((first * len(self._accepts) + state)[priority_order])
            ]
            active = active[
                first[active] + offset
                < text_ends[np.searchsorted(text_ends, first[active], "right")]
            ]
            first = first[active]
            state = state[active]
            fixed_count = fixed_count[active]

    def _key(
        self, state: np.ndarray | int, symbol: np.ndarray | int
    ) -> np.ndarray | int:
        return state * len(self._symbols) + symbol

    def _compile(
        self, tokens: Iterator[str], end_states: set[int]
    ) -> tuple[set[int], str | None]:
        """Extend ``end_states`` with tokens up to a closing delimiter. Return the new end states and the delimiter."""
        for token in tokens:
            if token in ("]]", ">>", "|"):
                return end_states, token
            if token == "[[":
                end_states = end_states | self._compile_choices(
                    tokens, end_states, "]]"
                )
            elif token == "<<":
                end_states = self._compile_choices(tokens, end_states, ">>")
            elif wildcard := re.fullmatch(r"<<(\d+)-(\d+)>>", token):
                states_by_length = [end_states]
                for _ in range(int(wildcard[2])):
                    states_by_length.append(
                        self._add_state(states_by_length[-1], _ANY_WORD)
                    )
                end_states = set().union(*states_by_length[int(wildcard[1]) :])
            else:
                for word in token.encode().translate(_NORMALIZATION_TABLE).split():
                    end_states = self._add_state(
                        end_states,
                        self._symbols.setdefault(word.decode(), len(self._symbols)),
                    )
        return end_states, None

    def _compile_choices(
        self, tokens: Iterator[str], start_states: set[int], closing_delimiter: str
    ) -> set[int]:
        end_states, delimiter = set(), "|"
        while delimiter == "|":
            choice_end_states, delimiter = self._compile(tokens, start_states)
            end_states |= choice_end_states
        if delimiter != closing_delimiter:
            raise ValueError(
                f"A region of a template lacks its closing {closing_delimiter}"
            )
        return end_states

    def _add_state(self, sources: set[int], symbol: int) -> set[int]:
        self._edges += [(source, len(self._expects)) for source in sources]
        self._expects.append(symbol)
        return {len(self._expects) - 1}
