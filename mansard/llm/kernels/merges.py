"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. A cheap greedy tokenisation can therefore be validated pair by pair, and the
merge loop skipped if it passes.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from mansard.llm.kernels.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Speculation almost always fails on longer words, which would also stall the rest of the batch.
_MAX_SPECULATED_SYMBOLS = 40


class _PairHashTable:
    """A hash table mapping integer pairs to integers, with vectorised lookups."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [left << 32 | right for left, right in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), default])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or the default if the pair is missing."""
        return self._values[self._keys.get_indexer(left << 32 | right)]


class MergeRules:
    """A BPE vocabulary and its ranked merges. ``word_suffix`` marks the last symbol of a word."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], word_suffix: str
    ):
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        self._rank_table = _PairHashTable(self._ranks, _NO_MERGE_RANK)

        # The rank and two inputs of the merge that produces each token; -1 for base symbols.
        self._born, self._left, self._right = np.full((3, max(ids.values()) + 1), -1)
        lefts, rights = np.array(list(self._ranks), np.int64).reshape(-1, 2).T
        ranks = np.arange(len(merges))
        self._born[self._products] = ranks
        all_unique = len(np.unique(self._products)) == len(merges)
        if (
            not all_unique
            or (np.maximum(self._born[lefts], self._born[rights]) >= ranks).any()
        ):
            raise ValueError(
                "Every token must come from one merge, ranked after its parts"
            )
        self._left[self._products], self._right[self._products] = lefts, rights

        alphabet = [token for token in ids if len(token) == 1]
        self._symbols = np.full((2, max(map(ord, alphabet)) + 1), -1)
        for character in alphabet:
            self._symbols[:, ord(character)] = (
                ids[character],
                ids[character + word_suffix],
            )
        self._build_trie(self._compatible(lefts, rights, before=ranks))

    def _build_trie(self, reachable_mask: np.ndarray) -> None:
        """Build a trie of tokens that encode to themselves; no others can appear in the output."""
        token_symbols = {
            symbol: (symbol,) for symbol in self._symbols[self._symbols >= 0].tolist()
        }
        for (left, right), token, is_reachable in zip(
            self._ranks, self._products, reachable_mask
        ):
            if is_reachable and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        children: dict[tuple[int, int], int] = {}
        nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = children.setdefault((node, symbol), len(children) + 1)
            nodes.append(node)
        self._children = _PairHashTable(children, -1)
        self._token_at = np.full(len(children) + 1, -1)
        self._token_at[nodes] = list(token_symbols)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and word offsets. Words must be non-empty.

        The tokenisation steps return one entry per symbol: the token starting there, or -1.
        """
        symbols, offsets = self.spell(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_long = sizes > _MAX_SPECULATED_SYMBOLS
        tokens = self.speculate(symbols, starts[~is_long], offsets[1:][~is_long])
        failed = self.refuted(tokens, offsets)
        positions = concat_ranges(starts[failed], sizes[failed])
        tokens[positions] = self.merge_together(
            symbols[positions], sizes_to_offsets(sizes[failed])
        )
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            tokens[start:end] = self.merge_one(symbols[start:end].tolist())
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], np.searchsorted(positions, offsets)

    def spell(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened base symbol IDs and word offsets."""
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        is_last = np.zeros(len(codepoints), np.intp)
        is_last[offsets[1:] - 1] = 1
        return self._symbols[is_last, codepoints], offsets

    def speculate(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Tokenise by greedy left-to-right longest match, vectorised across the given words."""
        tokens, token_end = np.full((2, len(symbols)), -1)
        pos, node = start, np.zeros(len(start), np.int64)
        while len(start):
            node, pos = self._children.get(node, symbols[pos]), pos + 1
            is_token = (node >= 0) & (self._token_at[node] >= 0)
            tokens[start[is_token]] = self._token_at[node[is_token]]
            token_end[start[is_token]] = pos[is_token]
            match_ended = (node < 0) | (pos == end)
            start = np.where(match_ended, token_end[start], start)
            pos, node = np.where(match_ended, start, pos), np.where(
                match_ended, 0, node
            )
            if not (is_active := start < end).all():
                start, end, pos, node = (
                    array[is_active] for array in (start, end, pos, node)
                )
        return tokens

    def refuted(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        ids = tokens[tokens >= 0]
        word_idx = parent_indices(offsets)[tokens >= 0]
        pairs = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_valid = self._compatible(
            ids[pairs], ids[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        failed = word_idx[pairs[~is_valid]]
        return failed[run_starts(failed)]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with rank < ``before`` crosses its boundary.

        Merges on both sides of the boundary are undone, latest first. The two tokens that become
        adjacent must not merge earlier than the merge just undone. Ties are broken left to right.
        """
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._rank_table.get(left, right) < before
            compatible[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._born[left] > self._born[right]
            before = np.where(left_is_later, self._born[left], self._born[right] + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return compatible

    def merge_together(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run exact BPE on a batch, applying each word's lowest-ranked, leftmost merge per pass."""
        tokens, word_idx, pos = (
            symbols.copy(),
            parent_indices(offsets),
            np.arange(len(symbols)),
        )

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            adjacent = (word_idx[left] == word_idx[right]) & (left < right)
            return np.where(
                adjacent,
                self._rank_table.get(tokens[left], tokens[right]),
                _NO_MERGE_RANK,
            )

        ranks = get_ranks(pos, np.roll(pos, -1))
        while len(pos):
            starts = run_starts(word_idx[pos])
            best = np.minimum.reduceat(ranks[pos] << 32 | np.arange(len(pos)), starts)
            is_active = best >> 32 < _NO_MERGE_RANK
            rank, idx = np.divmod(best[is_active], 1 << 32)
            before, merged, removed, after = (
                pos[(idx + i) % len(pos)] for i in range(-1, 3)
            )
            tokens[merged], tokens[removed] = self._products[rank], -1
            ranks[before], ranks[merged] = get_ranks(before, merged), get_ranks(
                merged, after
            )
            keep_mask = np.repeat(is_active, np.diff(starts, append=len(pos)))
            keep_mask[idx + 1] = False
            pos = pos[keep_mask]
        return tokens

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one long word, using a priority queue of candidate merges."""
        get_rank, tokens = self._ranks.get, [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        ranks = map(get_rank, pairwise(symbols))
        queue = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank is not None
        )
        while queue:
            rank, pos = heapq.heappop(queue)
            removed = next_pos[pos]
            if get_rank((tokens[pos], tokens[removed])) != rank:
                continue
            tokens[pos], tokens[removed] = self._products.item(rank), -1
            before, after = prev_pos[pos], next_pos[removed]
            next_pos[pos], prev_pos[after] = after, pos
            for left, right in ((before, pos), (pos, after)):
                if (rank := get_rank((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(queue, (rank, left))
        return tokens[:-1]
