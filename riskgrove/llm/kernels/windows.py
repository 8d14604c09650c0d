"""Sequence packing of one shard's document pieces into context windows of several sizes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLACEMENT_COLUMNS = ("sequence_id", "offset", "window", "step_id")

# Sequence and step ids hold the shard id in the high bits and a per-shard index in the low bits.
_SHARD_SHIFT = 32


class _PiecePool:
    """Pool of unplaced pieces. Bit ``n`` of ``lengths`` is set if a piece of length n remains."""

    def __init__(self, lengths: Sequence[int]):
        self._pieces: dict[int, list[int]] = defaultdict(list)
        for piece_idx, length in enumerate(lengths):
            self._pieces[length].append(piece_idx)
        self.lengths = sum(1 << length for length in self._pieces)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            self.lengths ^= 1 << length
        return self._pieces[length].pop()

    def best_fill(self, capacity: int) -> list[int]:
        """Return the lengths that best fill ``capacity`` (subset sum), trying the longest first."""
        capacity_mask = (2 << capacity) - 1
        short_lengths = self.lengths & (2 << capacity // 2) - 1
        # Bit n is set if a subset of the pieces tried so far sums to n. Only one long piece fits.
        reachable_sums = 1 | self.lengths & capacity_mask ^ short_lengths
        history = []
        while short_lengths and not reachable_sums >> capacity:
            length = short_lengths.bit_length() - 1
            short_lengths ^= 1 << length
            for _ in range(min(len(self._pieces[length]), capacity // length)):
                history.append((length, reachable_sums))
                reachable_sums |= reachable_sums << length & capacity_mask
        total = reachable_sums.bit_length() - 1
        selected = []
        for length, previous_sums in reversed(history):
            if not previous_sums >> total & 1:
                selected.append(length)
                total -= length
        return [total, *selected] if total else selected


def pack_windows(
    lengths: Sequence[int], windows: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Pack pieces into sequences, yielding (window size, piece indices) for each.

    The longest remaining piece starts a sequence in the smallest window that fits it, and other
    pieces fill the remaining capacity. A window that cannot be filled exactly is promoted to the
    next size, so only the largest size is padded.
    """
    pool = _PiecePool(lengths)
    while pool.lengths:
        max_length = pool.lengths.bit_length() - 1
        first_piece = pool.take(max_length)
        for window in (size for size in windows if size >= max_length):
            fill_lengths = pool.best_fill(window - max_length)
            if max_length + sum(fill_lengths) == window:
                break
        yield window, [first_piece, *map(pool.take, fill_lengths)]


def assign_balanced_steps(
    windows: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Group sequences of equal size and similar cost into steps to avoid straggler devices."""
    steps = np.zeros(len(windows), np.int64)
    next_step = 0
    for window in np.unique(windows):
        indices = np.flatnonzero(windows == window)
        by_cost = indices[np.argsort(-costs[indices], kind="stable")]
        steps[by_cost] = next_step + np.arange(len(indices)) // (step_tokens // window)
        next_step = steps[by_cost[-1]] + 1
    return steps


def place_shard(
    shard: int, pieces: pa.Table, windows: Sequence[int], step_tokens: int
) -> pa.Table:
    """Pack a shard's pieces and return them in sequence order with ``PLACEMENT_COLUMNS`` added."""
    sort_keys = pieces.select(["doc_id", "start", "length"])
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    order = order.to_numpy()
    sizes, sequences = zip(
        *pack_windows(sort_keys["length"].to_numpy()[order].tolist(), windows)
    )
    packed = pieces.take(order[np.concatenate(sequences)])

    sizes = np.array(sizes)
    counts = np.array([len(sequence) for sequence in sequences])
    seq_idx = np.repeat(np.arange(len(counts)), counts)
    first_piece = np.cumsum(counts) - counts
    lengths = packed["length"].to_numpy()
    shard_offsets = np.cumsum(lengths) - lengths
    # Attention does not cross piece boundaries, so its cost scales with the sum of squared lengths.
    steps = assign_balanced_steps(
        sizes, np.add.reduceat(lengths**2, first_piece), step_tokens
    )
    base_id = shard << _SHARD_SHIFT
    offsets = shard_offsets - shard_offsets[first_piece][seq_idx]
    columns = base_id + seq_idx, offsets, sizes[seq_idx], base_id + steps[seq_idx]
    for name, values in zip(PLACEMENT_COLUMNS, columns):
        packed = packed.append_column(name, pa.array(values))
    return packed
