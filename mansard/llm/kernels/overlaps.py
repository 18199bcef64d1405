"""Find overlapping passages between a batch of texts and one block of test items."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa

from mansard.llm.kernels.arrays import struct_array
from mansard.llm.kernels.automaton import SuffixAutomaton, WindowMatcher
from mansard.llm.kernels.words import ALPHANUMERIC, split_words

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS]))

Span = tuple[int, int, int, int]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge any that overlap or are adjacent."""
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span[0] > merged[-1][1]:
            merged.append(span)
        elif span[1] > merged[-1][1]:
            merged[-1] = (merged[-1][0], span[1], merged[-1][2], span[3])
    return merged


class OverlapScanner:
    """Match each row's ``text`` against test items, extending its ``spans`` and ``items``."""

    def __init__(
        self,
        ids: Sequence[str | None],
        texts: pa.Array,
        min_words: int,
        min_coverage: float,
    ):
        items = split_words(texts, ALPHANUMERIC).lists()
        sizes = [min(min_words, math.ceil(min_coverage * len(item))) for item in items]
        self._ids = list(ids)
        self._automaton = SuffixAutomaton(items)
        self._windows = WindowMatcher(self._automaton, sizes)
        self._min_size = min(filter(None, sizes), default=min_words)

    def __call__(self, rows: pa.StructArray) -> pa.Array:
        words = split_words(rows.field("text"), ALPHANUMERIC)
        spans = [
            [tuple(span.values()) for span in row]
            for row in rows.field("spans").to_pylist()
        ]
        items = rows.field("items").to_pylist()
        matches = self._automaton.match(words, self._min_size)
        windows_by_row: dict[int, set[tuple[int, int]]] = defaultdict(set)
        columns = (words.text_of(matches.places), *matches)
        for row_idx, last, length, state in zip(
            *(column.tolist() for column in columns)
        ):
            if windows := list(self._windows.ending_with(state, length)):
                windows_by_row[row_idx].update(windows)
                first = last + 1 - max(size for _, size in windows)
                offset = words.offsets[row_idx]
                span = (
                    first - offset,
                    last + 1 - offset,
                    words.starts[first],
                    words.ends[last],
                )
                spans[row_idx][-1:] = _merge_spans([*spans[row_idx][-1:], span])
        for row_idx, windows in windows_by_row.items():
            matched = set().union(
                *(self._windows.holders[window] for window in windows)
            )
            items[row_idx] = sorted(
                {*items[row_idx], *(self._ids[i] for i in matched)} - {None}
            )
            spans[row_idx] = _merge_spans(spans[row_idx])
        return struct_array(
            n_words=words.counts,
            spans=pa.array(spans, _SPANS_TYPE),
            items=pa.array(items, pa.list_(pa.string())),
        )
