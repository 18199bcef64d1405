"""A word-level generalised suffix automaton that recognises every substring of its inputs."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.arrays import sizes_to_offsets, concat_ranges
from mansard.llm.kernels.words import Words

ROOT = 0


class Matches(NamedTuple):
    """Matching statistics: the longest match ending at each word position in ``places``."""

    places: np.ndarray
    lengths: np.ndarray
    states: np.ndarray


class SuffixAutomaton:
    """A suffix automaton over word sequences, with at most two states per word.

    Each state represents substrings with the same set of end positions. ``longest`` is the length
    of a state's longest substring, and ``link`` is its suffix link: the state of the longest suffix
    with more end positions. ``paths`` holds the state after each word of each sequence.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.paths: list[list[int]] = []
        token_ids: dict[bytes, int] = {}
        for sequence in sequences:
            state, path = ROOT, []
            for word in sequence:
                state = self._extend(state, token_ids.setdefault(word, len(token_ids)))
                path.append(state)
            self.paths.append(path)
        self.vocabulary = pa.array(list(token_ids), pa.large_binary())

    def _add_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state(self.longest[last] + 1, ROOT, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Follow ``token`` from ``state``, cloning the target if it holds longer substrings."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(length, self.link[target], dict(self.moves[target]))
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors, excluding the root."""
        while state > ROOT:
            yield state
            state = self.link[state]

    def match(self, words: Words, min_length: int) -> Matches:
        """Return the longest match ending at each word, if it has at least ``min_length`` words.

        Matches cannot span out-of-vocabulary words, so shorter in-vocabulary runs are skipped.
        """
        tokens = pc.fill_null(pc.index_in(words.values, self.vocabulary), -1).to_numpy()
        starts, sizes = _find_known_runs(tokens >= 0, words.offsets, min_length)
        positions = concat_ranges(starts, sizes)
        bounds = sizes_to_offsets(sizes).tolist()
        stream = tokens[positions].tolist()
        moves = self.moves
        link = self.link
        longest = self.longest
        matches = []
        for start, end in zip(bounds, bounds[1:]):
            state = length = 0
            for pos in range(start, end):
                while (target := moves[state].get(stream[pos])) is None:
                    state = link[state]
                    length = longest[state]
                state, length = target, length + 1
                if length >= min_length:
                    matches += pos, length, state
        stream_indices, lengths, states = np.array(matches, np.int64).reshape(-1, 3).T
        return Matches(positions[stream_indices], lengths, states)


def _find_known_runs(
    in_vocab: np.ndarray, text_offsets: np.ndarray, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(in_vocab) + 1, bool)
    continues_run[1:-1] = in_vocab[:-1] & in_vocab[1:]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
    sizes = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1 - starts
    return starts[sizes >= min_size], sizes[sizes >= min_size]


class WindowMatcher:
    """Find the sliding windows that are suffixes of a match.

    Windows of sequence ``i`` have ``sizes[i]`` words. Each is keyed by ``(state, size)``, and
    ``holders`` maps that key to the indices of the sequences containing the window.
    """

    def __init__(self, automaton: SuffixAutomaton, sizes: Sequence[int]):
        self._link = link = automaton.link
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        self._sizes: dict[int, set[int]] = defaultdict(set)
        for sequence_idx, (path, size) in enumerate(
            zip(automaton.paths, sizes, strict=True)
        ):
            window_states: dict[int, int] = {}
            for prefix_state in path[size - 1 :]:
                state = prefix_state
                while automaton.longest[link[state]] >= size:
                    state = window_states.get(state, link[state])
                window_states[prefix_state] = state
                self.holders[state, size].add(sequence_idx)
                self._sizes[state].add(size)
        self._nearest = [ROOT] * len(link)
        for state in np.argsort(automaton.longest)[1:].tolist():
            self._nearest[state] = (
                state if state in self._sizes else self._nearest[link[state]]
            )

    def ending_with(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the windows that are suffixes of a match of ``length`` words."""
        while state := self._nearest[state]:
            yield from ((state, size) for size in self._sizes[state] if size <= length)
            state = self._link[state]
