"""Block-wise execution of text kernels, so memory use scales with block size, not batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 19

BlockFunction = Callable[[pa.Array], pa.Array]


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each at most ``block_bytes`` excluding its first text."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    text: Column,
    kernel_factory: Callable[[], BlockFunction],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each non-null text to one result, using a kernel initialised once per task."""

    @arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            yield from (
                kernel(texts[block]) for block in iter_text_blocks(texts, block_bytes)
            )
        # Release memory, since the worker process may be reused for another operator's task.
        kernel = texts = None
        pa.default_memory_pool().release_unused()

    return process_blocks(text)
