"""Feature extraction for the toxicity model: word unigrams, prefixes and bigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskgrove.llm.kernels.blocks import iter_text_blocks
from riskgrove.llm.kernels.words import HashIndex, WordTokenizer, Words, mix_hashes

# Prefixes approximate stemming, so all inflections of a word can share one weight.
_STEM_LENGTHS = (4, 5, 6, 7)
# A feature's presence value is constant. Its density is 0.5 at one occurrence per typical gap.
_PRESENCE_WEIGHT = 0.25
_TYPICAL_GAP = 50

VALUES_PER_FEATURE = 3
VECTOR_TYPE = "array<struct<column: bigint, value: double>>"


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all feature occurrences, one feature type at a time."""
    yield words.text_no, words.hashes
    same_text = words.text_no[1:] == words.text_no[:-1]
    yield words.text_no[1:][same_text], (
        mix_hashes(words.hashes[:-1]) + words.hashes[1:]
    )[same_text]
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(words.end - words.start >= length)
        start = words.start[word_indices]
        yield words.text_no[word_indices], ~words.hash_spans(start, start + length)


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per block, both overall and among toxic texts."""
    tokenizer = WordTokenizer()
    for batch in batches:
        for rows in iter_text_blocks(batch["text"]):
            words = tokenizer.cut(batch["text"][rows])
            text_idx, hashes = map(
                np.concatenate, zip(*_iter_feature_occurrences(words))
            )
            _, first_idx = np.unique(
                hashes + text_idx.view(np.uint64), return_index=True
            )
            features, feature_idx = np.unique(
                hashes[first_idx].view(np.int64), return_inverse=True
            )
            is_toxic = batch["toxic"][rows].to_numpy()[text_idx[first_idx]] == 1
            toxic_counts = np.bincount(feature_idx[is_toxic], minlength=len(features))
            counts = {
                "feature": features,
                "texts": np.bincount(feature_idx),
                "toxic": toxic_counts,
            }
            yield pa.record_batch(counts)


class Vectorizer:
    """Encodes each known feature of a text as three values: presence, density and repetition.

    Repetition is 0 for a single occurrence, which may be noise, and is independent of text length.
    """

    def __init__(self, features: np.ndarray):
        self._cutter = WordTokenizer()
        self._index = HashIndex(features)
        self._count = len(features)

    def vectors(self, texts: pa.Array) -> pa.Array:
        text_idx, column, value = self._entries(texts)
        entries = pa.StructArray.from_arrays([column, value], ["column", "value"])
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    def dot(self, texts: pa.Array, weights: np.ndarray) -> pa.Array:
        text_idx, column, value = self._entries(texts)
        return pa.array(
            np.bincount(text_idx, weights[column] * value, len(texts)), pa.float64()
        )

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, flat_idx = self._cutter.cut(texts), []
        for text_idx, hashes in _iter_feature_occurrences(words):
            matched, feature_idx = self._index.find(hashes)
            flat_idx.append(text_idx[matched] * self._count + feature_idx)
        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        text_idx, feature_idx = np.divmod(flat_idx, self._count)
        density = counts / (counts + np.diff(words.first_word)[text_idx] / _TYPICAL_GAP)
        columns = VALUES_PER_FEATURE * feature_idx[:, None] + np.arange(
            VALUES_PER_FEATURE
        )
        values = np.column_stack(
            [np.full(len(flat_idx), _PRESENCE_WEIGHT), density, 1 - 1 / counts]
        )
        return np.repeat(text_idx, VALUES_PER_FEATURE), columns.ravel(), values.ravel()
