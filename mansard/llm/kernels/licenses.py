"""Detect licence templates in a batch of texts using suffix automaton matching statistics."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import struct_array
from mansard.llm.kernels.automaton import Matches, SuffixAutomaton, WindowMatcher
from mansard.llm.kernels.words import ALPHANUMERIC, split_words

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("first_word", pa.int64()),
            ("end_word", pa.int64()),
            ("template", pa.string()),
            ("label", pa.string()),
            ("coverage", pa.float64()),
        ]
    )
)


class Template(NamedTuple):
    """One text variant of the licence identified by ``label``."""

    name: str
    label: str
    text: str


class Finding(NamedTuple):
    """A text span and the fraction of a template's words that it matches in order."""

    first_word: int
    end_word: int
    template: str
    label: str
    coverage: float


class _MatchChain(NamedTuple):
    """One or more matches that occur in the same order in a text and a template."""

    end_word: int
    template_end: int
    first_word: int
    n_covered: int


def _find_best_chains(anchors: list[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each anchor. Anchors must be sorted by end."""
    chains: list[_MatchChain] = []
    for anchor in anchors:
        best = anchor
        for chain in reversed(chains):
            if chain.end_word < anchor.first_word - max_gap:
                break
            template_delta = anchor.template_end - chain.template_end
            gain = min(
                anchor.n_covered, template_delta, anchor.end_word - chain.end_word
            )
            if gain > 0 and chain.n_covered + gain > best.n_covered:
                best = anchor._replace(
                    first_word=chain.first_word, n_covered=chain.n_covered + gain
                )
        chains.append(best)
    return chains


def _deduplicate_findings(findings: list[Finding], n_words: int) -> Iterator[Finding]:
    """Deduplicate findings that mostly overlap, keeping the one with the highest coverage."""
    is_covered = np.zeros(n_words, bool)
    for finding in sorted(findings, key=lambda finding: (-finding.coverage, finding)):
        span = is_covered[finding.first_word : finding.end_word]
        if span.mean() < 0.5:
            span[:] = True
            yield finding


class LicenseScanner:
    """Scan texts for licence templates, returning ``n_words`` and ``findings`` for each text."""

    def __init__(
        self,
        templates: Sequence[Template],
        max_phrase_words: int,
        min_match_words: int,
        max_gap_words: int,
        min_coverage: float,
    ):
        texts = pa.array([template.text for template in templates], pa.string())
        sequences = split_words(texts, ALPHANUMERIC).lists()
        self._templates = list(templates)
        self._sizes = [len(words) for words in sequences]
        self._is_phrase = [size <= max_phrase_words for size in self._sizes]
        self._min_match = min_match_words
        self._max_gap = max_gap_words
        self._min_coverage = min_coverage
        self._automaton = SuffixAutomaton(sequences)
        self._wholes = WindowMatcher(self._automaton, self._sizes)
        self._template_ends: dict[int, list[tuple[int, int]]] = {}
        for template_idx, path in enumerate(self._automaton.paths):
            for end, end_state in enumerate(
                [] if self._is_phrase[template_idx] else path, start=1
            ):
                for state in self._automaton.suffix_states(end_state):
                    self._template_ends.setdefault(state, []).append(
                        (template_idx, end)
                    )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        matches = self._automaton.match(
            words, min([self._min_match, *filter(None, self._sizes)])
        )
        bounds = np.searchsorted(matches.places, words.offsets)
        counts = words.counts
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(bounds)):
            positions, lengths, states = (
                column[bounds[i] : bounds[i + 1]] for column in matches
            )
            row_matches = Matches(positions - words.offsets[i], lengths, states)
            findings[i] = sorted(
                [*self._phrases(row_matches), *self._notices(row_matches, counts[i])]
            )
        return struct_array(n_words=counts, findings=pa.array(findings, _FINDINGS_TYPE))

    def _finding(
        self, template_idx: int, first_word: int, end_word: int, n_covered: int
    ) -> Finding:
        name, label, _ = self._templates[template_idx]
        return Finding(
            first_word, end_word, name, label, n_covered / self._sizes[template_idx]
        )

    def _phrases(self, matches: Matches) -> Iterator[Finding]:
        for last, length, state in zip(*(column.tolist() for column in matches)):
            for template_state, size in self._wholes.ending_with(state, length):
                for template_idx in self._wholes.holders[template_state, size]:
                    if self._is_phrase[template_idx]:
                        yield self._finding(
                            template_idx, last + 1 - size, last + 1, size
                        )

    def _notices(self, matches: Matches, n_words: int) -> Iterator[Finding]:
        starts = matches.places + 1 - matches.lengths
        is_anchor = (matches.lengths >= self._min_match) & (
            starts != np.append(starts[1:], -1)
        )
        anchors: dict[int, list[_MatchChain]] = defaultdict(list)
        for last, length, state in zip(
            *(column[is_anchor].tolist() for column in matches)
        ):
            for template_idx, end in self._template_ends.get(state, ()):
                anchors[template_idx].append(
                    _MatchChain(last + 1, end, last + 1 - length, length)
                )
        candidates = [
            self._finding(
                template_idx, chain.first_word, chain.end_word, chain.n_covered
            )
            for template_idx, template_anchors in anchors.items()
            for chain in _find_best_chains(template_anchors, self._max_gap)
            if chain.n_covered >= self._min_coverage * self._sizes[template_idx]
        ]
        return _deduplicate_findings(candidates, n_words)
