"""Split a batch of texts into words, operating directly on UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import binary_array, flatten_bytes, sizes_to_offsets

# Lookup tables of the bytes allowed in a word. Both allow all non-ASCII characters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Flattened words of a batch. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def lists(self) -> list[list[bytes]]:
        """Return one list of words per text."""
        values = self.values.to_pylist()
        return [values[start:end] for start, end in zip(self.offsets, self.offsets[1:])]


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Return ASCII-lowercased words with their start and end byte offsets within each text."""
    content, text_offsets = flatten_bytes(texts)
    lowered = content.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(word_bytes), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = binary_array(
        np.frombuffer(lowered, np.uint8)[in_word], sizes_to_offsets(ends - starts)
    )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return Words(values, offsets, starts - text_starts, ends - text_starts)
