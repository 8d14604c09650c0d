"""Tokenization that encodes each distinct word once and exactly matches the tokenizer library.

BPE merges never cross a pre-token boundary. A block of texts is therefore split into *chunks* at
positions guaranteed to be such boundaries, and only chunks missing from the task's cache are
passed to the library.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BLOCK_BYTES = 1 << 21
ID_BYTES = 4

_MAX_REMEMBERED_BYTES = 24 << 20

# Tokenizer steps for which the split points below are guaranteed to be pre-token boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHUNK_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters, none of which combine with each other under NFC.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _can_cut(tokenizer: Tokenizer) -> bool:
    steps = []
    for component in (tokenizer.normalizer, tokenizer.pre_tokenizer):
        if component is not None:
            step = json.loads(component.__getstate__())
            steps += step.get("normalizers") or step.get("pretokenizers") or [step]

    def matches_any(step: dict, configs: tuple[dict, ...]) -> bool:
        return any(config.items() <= step.items() for config in configs)

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        any(matches_any(step, _SUPPORTED_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _SUPPORTED_PRE_TOKENIZERS + _CHUNK_SAFE_NORMALIZERS)
            for step in steps
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens
        )
    )


class Chunker:
    """Splits texts into independently encodable chunks. Unsupported tokenizers get whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._any_special = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        )
        self._specials = [token.encode() for token in special_tokens]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._can_cut = _can_cut(tokenizer)
        self._spelling = self._letter_spellings() if self._can_cut else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        byte = np.arange(256)
        letter = np.isin(byte, list(string.ascii_letters.encode()))
        space = np.isin(byte, list(string.whitespace.encode()))
        visible = (byte > 32) & (byte < 127)
        # Lookup table indexed by adjacent byte pair: true where a word ends or whitespace begins.
        self._ends = (
            np.outer(letter, ~letter & (byte < 128)) | np.outer(visible, space)
        ).ravel()
        ambiguous_bytes = [
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token[0] for token in self._specials),
        ]
        self._takes_space = (byte > 32) & ~np.isin(byte, ambiguous_bytes)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct chunks, each chunk's dictionary index, and per-text chunk offsets."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = self._inner_cuts(joined, text_offsets)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(joined)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        return (
            chunks.dictionary,
            chunks.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """Return a chunk's pre-tokens in vocabulary form, or None if it has a special token."""
        if self._plain_word.fullmatch(chunk) and not self._any_special.search(chunk):
            return [chunk.translate(self._spelling)]
        return self._split(chunk)

    def _split(self, chunk: str) -> list[str] | None:
        normalized = (
            chunk if self._normalizer is None else self._normalizer.normalize_str(chunk)
        )
        if self._splitter is None or self._any_special.search(chunk + normalized):
            return None
        return [
            pre_token for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _letter_spellings(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to vocabulary form."""
        without_space = self._split("a")
        with_space = self._split(" a")
        if not without_space or not with_space:
            return {}
        translation_table = {ord(" "): with_space[0].removesuffix(without_space[0])}
        for letter in _PLAIN_LETTERS:
            if len(pre_tokens := self._split(f"a{letter}a") or ()) == 1:
                translation_table[ord(letter)] = pre_tokens[0][1:-1]
        return translation_table

    def _inner_cuts(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._can_cut:
            return is_boundary
        # A space starts a pre-token if it is followed by non-whitespace in the same text.
        spaces = np.flatnonzero((data[1:-1] == 32) & (data[:-2] >= 128)) + 1
        is_boundary[spaces] = self._takes_space[data[spaces + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= self._ends[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for special_token in self._specials:
            start = joined.find(special_token)
            while start >= 0:
                is_boundary[start + 1 : start + len(special_token)] = False
                start = joined.find(special_token, start + 1)
        return is_boundary


class _ChunkCache:
    """Memoizes a function per chunk, clearing the cache when it exceeds the size limit.

    Entries are stored in two Arrow arrays, which use a sixth of the memory of a ``dict``.
    """

    def __init__(self, compute: Callable[[str], object], result_type: pa.DataType):
        self._compute = compute
        self._nothing = pa.array([], pa.large_string()), pa.array([], result_type)
        self._known = self._nothing

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        chunks, results = self._known
        query_indices = pc.index_in(chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )

        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(chunks) + np.arange(len(misses))
        computed = pa.array(
            [*map(self._compute, misses.to_numpy(zero_copy_only=False))], results.type
        )
        chunks = pa.concat_arrays([chunks, misses])
        results = pa.concat_arrays([results, computed])
        within_limit = chunks.nbytes + results.nbytes <= _MAX_REMEMBERED_BYTES
        self._known = (chunks, results) if within_limit else self._nothing
        return results.take(cache_indices)


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Return the vocabulary entries that the model encodes as exactly their own token id."""
    tokenizer = load_tokenizer(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    vocab = tokenizer.get_vocab(with_added_tokens=False).items()
    return frozenset(
        token for token, idx in vocab if [t.id for t in tokenize(token)] == [idx]
    )


def token_counter(
    tokenizer_json: str, single_tokens: frozenset[str]
) -> Callable[[pa.Array], pa.Array]:
    """Build a token counter that skips BPE for pre-tokens in ``single_tokens``, counting 1 each."""
    tokenizer = load_tokenizer(tokenizer_json)
    chunker = Chunker(tokenizer)
    tokenize = tokenizer.model.tokenize

    def count_chunk_tokens(chunk: str) -> int:
        if (pre_tokens := chunker.pre_tokens(chunk)) is None:
            return len(tokenizer.encode(chunk, add_special_tokens=False))
        return sum(
            [1 if part in single_tokens else len(tokenize(part)) for part in pre_tokens]
        )

    cached_count = _ChunkCache(count_chunk_tokens, pa.int64())

    def count_tokens(texts: pa.Array) -> pa.Array:
        distinct, indices, chunk_offsets = chunker.cut(texts)
        token_counts = cached_count(distinct).to_numpy()[indices]
        return pa.array(
            np.diff(np.concatenate([[0], np.cumsum(token_counts)])[chunk_offsets])
        )

    return count_tokens


def token_encoder(tokenizer_json: str, eos_id: int) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder that packs each text's token ids plus ``eos_id`` as little-endian uint32."""
    tokenizer = load_tokenizer(tokenizer_json)
    chunker = Chunker(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> bytes:
        if (pre_tokens := chunker.pre_tokens(chunk)) is None:
            return array(
                "I", tokenizer.encode(chunk, add_special_tokens=False).ids
            ).tobytes()
        return array(
            "I", [token.id for part in pre_tokens for token in tokenize(part)]
        ).tobytes()

    cached_encode = _ChunkCache(encode_chunk, pa.binary())
    encoded_eos = pa.array([eos_id.to_bytes(ID_BYTES, "little")])

    def encode(texts: pa.Array) -> pa.Array:
        distinct, indices, chunk_offsets = chunker.cut(texts)
        ids = pa.concat_arrays([cached_encode(distinct), encoded_eos])
        _, offsets, data = ids.take(
            np.insert(indices, chunk_offsets[1:], len(distinct))
        ).buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            chunk_offsets + np.arange(len(chunk_offsets))
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(bounds), data]
        )

    return encode
