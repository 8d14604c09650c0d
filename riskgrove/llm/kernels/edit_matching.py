"""Approximate matching of benchmark items in texts by word-level edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from riskgrove.llm.kernels.words import HashIndex, WordTokenizer, Words, mix_hashes

_FIELDS = "item_id: bigint, distance: bigint, start: bigint, end: bigint"
GRADED_MATCH_TYPE = f"array<struct<{_FIELDS}, is_proof: boolean>>"
_MATCH = dict.fromkeys(("item_id", "distance", "start", "end"), pa.int64())
_MATCHES = pa.list_(pa.struct(_MATCH))
_GRADED_MATCHES = pa.list_(pa.struct(_MATCH | {"is_proof": pa.bool_()}))

# Longer segments are looked up by prefix, which can add candidates but never misses a match.
_MAX_NGRAM_WORDS = 8


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end of the substring that best matches the pattern.

    Uses Myers' bit-parallel algorithm: each column of the distance matrix is encoded as two bit
    vectors that mark the rows with positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _iter_ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, hashes of all word n-grams)`` for each n from 1 to ``max_n``."""
    ngram_hashes = word_hashes
    for n in range(1, max_n + 1):
        if n > 1:
            ngram_hashes = mix_hashes(ngram_hashes[:-1]) + word_hashes[n - 1 :]
        yield n, ngram_hashes


class ItemMatcher:
    """Fuzzy matcher for benchmark items that finds candidates with a pigeonhole filter.

    An item that allows k edits is split into k + 1 segments, so any match contains at least one
    segment unchanged. Items with fewer than ``min_words`` words must match exactly.
    """

    def __init__(self, items: pa.Table, max_edit_ratio: float, min_words: int):
        self._cutter = WordTokenizer()
        words = self._cutter.cut(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._first_word = words.first_word
        sizes = np.diff(words.first_word)
        self._is_long = sizes >= min_words
        self._budgets = np.where(
            self._is_long, sizes * max_edit_ratio + 1e-9, 0
        ).astype(np.int64)

        counts = np.where(sizes > 0, self._budgets + 1, 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        segment_idx = np.arange(len(item)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        start, end = (
            idx * sizes[item] // counts[item] for idx in (segment_idx, segment_idx + 1)
        )
        key_lengths = np.minimum(end - start, _MAX_NGRAM_WORDS)
        self._key_lengths = set(key_lengths.tolist())
        keys = np.zeros(len(item), np.uint64)
        for n, ngram_hashes in _iter_ngram_hashes(
            words.hashes, max(self._key_lengths, default=0)
        ):
            mask = key_lengths == n
            keys[mask] = ngram_hashes[(words.first_word[item] + start)[mask]]

        # Maximum number of words a match can extend before and after the start of a segment.
        before = start + self._budgets[item]
        after = sizes[item] - start + self._budgets[item]
        order = np.argsort(keys)
        distinct_keys, segment_offsets = np.unique(keys[order], return_index=True)
        self._keys = HashIndex(distinct_keys)
        self._first_piece = np.append(segment_offsets, len(keys))
        self._pieces = np.column_stack([item, before, after])[order]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every item found within its edit budget."""
        return self.graded(texts).cast(_MATCHES)

    def graded(self, texts: pa.Array) -> pa.Array:
        """Return the matches, with ``is_proof`` set for items of at least ``min_words`` words."""
        words = self._cutter.cut(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, hits in groupby(
            self._hits(words), lambda hit: words.text_no[hit[0]]
        ):
            text_start = words.text_start[text_idx]
            lo, hi = words.first_word[text_idx : text_idx + 2].tolist()
            for item, windows in self._windows(hits, lo, hi).items():
                if best_match := self._verify(item, words.hashes, windows):
                    distance, start, end = best_match
                    span = (
                        words.start[start] - text_start,
                        words.end[end - 1] - text_start,
                    )
                    is_proof = bool(self._is_long[item])
                    matches[text_idx].append(
                        (self._ids[item], distance, *span, is_proof)
                    )
        return pa.array(matches, _GRADED_MATCHES)

    def _hits(self, words: Words) -> list[tuple[int, int]]:
        """Return sorted (word position, key index) pairs for all occurrences of segment keys."""
        hits = []
        for n, ngram_hashes in _iter_ngram_hashes(
            words.hashes, max(self._key_lengths, default=0)
        ):
            if n in self._key_lengths:
                positions, key_indices = self._keys.find(ngram_hashes)
                hits += zip(positions.tolist(), key_indices.tolist())
        return sorted(hits)

    def _windows(
        self, hits: Iterator, lo: int, hi: int
    ) -> dict[int, list[tuple[int, int]]]:
        """Return candidate windows per item, merging overlaps so no word is scanned twice."""
        windows = defaultdict(list)
        for position, key_idx in hits:
            segments = self._pieces[
                self._first_piece[key_idx] : self._first_piece[key_idx + 1]
            ]
            for item, before, after in segments.tolist():
                start = max(lo, position - before)
                end = min(hi, position + after)
                item_windows = windows[item]
                while item_windows and item_windows[-1][1] >= start:
                    previous = item_windows.pop()
                    start = min(start, previous[0])
                    end = max(end, previous[1])
                item_windows.append((start, end))
        return windows

    def _verify(
        self, item: int, hashes: np.ndarray, windows: list
    ) -> tuple[int, int, int] | None:
        pattern = self._words[
            self._first_word[item] : self._first_word[item + 1]
        ].tolist()
        results = (
            (find_best_match_end(pattern, hashes[lo:hi].tolist()), lo)
            for lo, hi in windows
        )
        distance, end, start = min(
            (edits, lo + offset, lo) for (edits, offset), lo in results
        )
        if distance > self._budgets[item]:
            return None
        start = max(start, end - len(pattern) - distance)
        _, length = find_best_match_end(pattern[::-1], hashes[start:end][::-1].tolist())
        return distance, end - length, end
