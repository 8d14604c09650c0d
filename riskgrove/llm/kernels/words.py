"""Vectorized tokenization of a block of texts into lowercase words and their hashes."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa

# Kana and ideographs are written without spaces, so each counts as a word.
_UNSPACED_SCRIPTS = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 31)
_MARKS = range(0x300, 0x1F000)

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER


class Words:
    """Offsets and hashes of a block's words (runs of letters, marks and digits), in text order."""

    def __init__(self, codes: np.ndarray, text_start: np.ndarray, powers: np.ndarray):
        in_word = codes != 0
        is_single_char = codes >= _SINGLE_CHAR_WORD_FLAG
        is_boundary = (
            (in_word[1:] != in_word[:-1]) | is_single_char[1:] | is_single_char[:-1]
        )
        self.start = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.end = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.text_start = text_start
        self.first_word = np.searchsorted(self.start, text_start)
        self.text_no = np.repeat(
            np.arange(len(text_start) - 1), np.diff(self.first_word)
        )
        self._sums = np.cumsum(codes * powers[0, : len(codes)])
        self._inverse_powers = powers[1]
        self.hashes = self.hash_spans(self.start, self.end)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial hashes of the given character spans."""
        return mix_hashes(
            (self._sums[end - 1] - self._sums[start - 1]) * self._inverse_powers[start]
        )


class WordTokenizer:
    """Splits texts into words using character lookup tables that are built once per task."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        in_word = np.char.isalnum(characters)
        in_word[[cp for cp in _MARKS if unicodedata.category(chr(cp))[0] == "M"]] = True
        case_folded = code_points.copy()
        uppercase = np.flatnonzero(np.char.istitle(characters))
        case_folded[uppercase] = [ord(chr(cp).lower()[0]) for cp in uppercase]
        case_folded[ord("ς")] = ord("σ")
        for start, stop in _UNSPACED_SCRIPTS:
            case_folded[start:stop] |= _SINGLE_CHAR_WORD_FLAG
        self._folded = case_folded * in_word
        self._powers = np.empty((2, 0), np.uint64)

    def cut(self, texts: pa.Array) -> Words:
        codes, text_start = self._fold(texts)
        if self._powers.shape[1] < len(codes):
            bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
            self._powers = np.cumprod(
                np.broadcast_to(bases, (2, len(codes) * 9 // 8)), axis=1
            )
        return Words(codes, text_start, self._powers)

    def plain_texts(self, texts: pa.Array) -> list[str]:
        """Normalize texts to lowercase words, with one space after each run of word characters."""
        codes, text_start = self._fold(texts)
        in_word = codes != 0
        codes[1:][in_word[:-1] & ~in_word[1:]] = ord(" ")
        nonzero_idx = np.flatnonzero(codes)
        joined = (
            (codes[nonzero_idx] & ~_SINGLE_CHAR_WORD_FLAG).tobytes().decode("utf-32-le")
        )
        offsets = np.searchsorted(nonzero_idx, text_start).tolist()
        return [joined[start:end] for start, end in zip(offsets, offsets[1:])]

    def _fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return case-folded code points (0 outside words and around texts) and text offsets."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        return self._folded[code_points], np.cumsum(
            [1, *(len(string) + 1 for string in strings)]
        )


class HashIndex:
    """Index of sorted distinct hashes, with a prefilter that rejects most misses in one lookup."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = min(26, len(hashes).bit_length() + 7)
        self._hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._sieve = np.zeros(1 << prefix_bits, bool)
        self._sieve[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in the input and in the index."""
        candidates = np.flatnonzero(self._sieve[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self._hashes[:-1], hashes[candidates])
        is_match = self._hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
