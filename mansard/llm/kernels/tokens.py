"""Encode and decode text with the byte-level BPE model from a ``tokenizer.json`` file."""

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mansard.llm.kernels.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    struct_array,
)
from mansard.llm.kernels.merges import MergeRules

# Each worker clears its cache of encoded chunks once it exceeds this size.
_CACHE_BYTES = 64 * 1024 * 1024
_CACHE_ENTRY_BYTES = 128

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_PUNCTUATION = ".,:;!?"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Sample text used to check that chunk boundaries align with the tokenizer's word boundaries.
_PROBE_TEXT = f"It's 12  words.\nOr more,\n\né! {_LETTERS} "


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks and return them with per-text chunk offsets.

    Chunks repeat often, so only a few need encoding. Splits occur at guaranteed word boundaries:
    before a space adjacent to a visible ASCII character, between a Latin letter and punctuation,
    and around a newline between visible characters.
    """
    content, text_offsets = flatten_bytes(texts)

    def match_bytes(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(content.tobytes().translate(table), bool)

    is_visible = (content > 32) & (content < 127)
    is_space = match_bytes(" ")
    is_newline = match_bytes("\n")
    is_letter_end = match_bytes(string.ascii_letters).copy()
    # 0xC3 is the UTF-8 lead byte of accented Latin letters, but also of × and ÷, so exclude those.
    is_letter_end[1:] |= match_bytes("\xc3")[:-1] & ~match_bytes("\x97\xb7")[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[1:-1] |= is_boundary[:-2] & is_newline[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter_end[:-1] & match_bytes(_PUNCTUATION)[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(content, boundaries), np.searchsorted(boundaries, text_offsets)


class _PreTokenizer:
    """Split a chunk into words using the tokenizer's own normalizer and pre-tokenizer.

    As a fast path, a chunk of only Latin letters is treated as a single word and translated with
    a lookup table precomputed from those two steps.
    """

    def __init__(self, config: dict):
        empty_model = {**config["model"], "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"added_tokens": [], "model": empty_model})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): "".join(self._split(letter)) for letter in _LETTERS
        }
        self._spelling[ord(" ")] = "".join(self._split(" a")).removesuffix("a")
        chunks = (
            _split_into_chunks(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        )
        if [word for chunk in chunks for word in self(chunk)] != self._split(
            _PROBE_TEXT
        ):
            raise ValueError(
                "Only tokenizers that split at spaces and punctuation are supported"
            )

    def __call__(self, chunk: str) -> list[str]:
        if _PLAIN_WORD.fullmatch(chunk):
            return [chunk.translate(self._spelling)]
        return self._split(chunk)

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class Encoder:
    """Encode each text as a list of token ids."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(
                re.search(rf"[\s{_PUNCTUATION}]", token["content"])
                for token in added_tokens
            )
        ):
            raise ValueError(
                "Only plain byte-level BPE with plain added tokens is supported"
            )
        self._words = _PreTokenizer(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.rules = MergeRules(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            token["content"]: np.int32(token["id"]).tobytes() for token in added_tokens
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        packed_ids = pa.array(
            self._recall(dict_encoded.dictionary.to_pylist()), pa.large_binary()
        )
        content, offsets = flatten_bytes(packed_ids.take(dict_encoded.indices))
        ids = content.view(np.int32)
        return list_array(ids, offsets[chunk_offsets] // ids.itemsize)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pc.list_value_length(self(texts)).cast(pa.int64())

    def _recall(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's packed token ids from the worker's cache, encoding on a miss."""
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        packed_ids = list(map(self._memo.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encode(
            [chunks[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, encoded):
            packed_ids[i] = self._memo[chunks[i]] = ids
            self._memo_bytes += len(chunks[i]) + len(ids) + _CACHE_ENTRY_BYTES
        return packed_ids

    def _encode(self, chunks: list[str]) -> list[bytes]:
        if not self._any_added.search(" ".join(chunks)):
            return self._encode_ordinary(chunks)
        split_chunks = list(map(self._any_added.split, chunks))
        ordinary = iter(
            self._encode_ordinary(
                [part for parts in split_chunks for part in parts[::2]]
            )
        )
        return [
            b"".join(
                self._added[part] if i % 2 else next(ordinary)
                for i, part in enumerate(parts)
            )
            for parts in split_chunks
        ]

    def _encode_ordinary(self, chunks: list[str]) -> list[bytes]:
        words = list(map(self._words, chunks))
        tokens, offsets = self.rules.encode(list(chain.from_iterable(words)))
        ids = tokens.astype(np.int32)
        word_offsets = sizes_to_offsets(list(map(len, words)))
        return binary_array(
            ids.view(np.uint8), offsets[word_offsets] * ids.itemsize
        ).to_pylist()


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are unchanged; the rest start at U+0100."""
    alphabet = sorted(ByteLevel.alphabet())
    visible = [ord(character) for character in alphabet if ord(character) < 256]
    return dict(zip(alphabet, [*visible, *sorted(set(range(256)) - set(visible))]))


class Decoder:
    """Decode each list of token ids to text."""

    def __init__(self, config: dict):
        kind = (config["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {kind} is not supported")
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | added_tokens
        byte_decoder = _build_byte_decoder()
        tokens: list[bytes | None] = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = kind is not None and set(token) <= byte_decoder.keys()
            tokens[token_id] = (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._separator = b" " if kind is None else b""

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        valid_tokens = list_array(tokens.drop_null(), valid_offsets[offsets])
        joined = pc.binary_join(valid_tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def there_and_back(encoder: Encoder, decoder: Decoder, texts: pa.Array) -> pa.Array:
    """Round-trip each text, returning its ``token_ids`` and the ``decoded`` text."""
    token_ids = encoder(texts)
    return struct_array(token_ids=token_ids, decoded=decoder(token_ids))
