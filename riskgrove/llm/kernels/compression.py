"""Compressed text sizes, using a sample of each language as a zstandard dictionary."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import zstandard

from riskgrove.llm.kernels.words import WordTokenizer

# In longer frames, zstandard also back-references the text itself and entropy-codes its literals.
# Neither depends on the language, and together they can make an irrelevant dictionary score best.
_FRAME_CHARS = 60
# Pad frames because poorly compressible ones are stored raw, hiding the differences on short texts.
_ZERO_PADDING = bytes(32)


def _make_compressor(sample: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(14, len(sample).bit_length() + 1),
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def make_compressed_size_fn(
    dictionaries: Sequence[bytes],
) -> Callable[[pa.Array], pa.Array]:
    """Build a function returning each text's compressed size per dictionary, summed over frames."""
    tokenizer = WordTokenizer()
    compressors = [_make_compressor(sample) for sample in dictionaries]

    def compute_text_sizes(text: str) -> list[int]:
        starts = range(0, len(text), _FRAME_CHARS)
        frames = [
            text[start : start + _FRAME_CHARS].encode() + _ZERO_PADDING
            for start in starts
        ]
        return [sum(map(len, map(compress, frames))) for compress in compressors]

    def compute_block_sizes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_text_sizes, tokenizer.plain_texts(texts)), pa.list_(pa.int64())
        )

    return compute_block_sizes
