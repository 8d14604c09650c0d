"""Exact token counting with a fast path for whole tokens.

A vocabulary entry does not always encode to a single token, because the BPE merges may split it
differently. ``whole_tokens`` checks this once per entry. Tasks then count each pre-token in that
set as one token and run the merges only on the rest. No shuffle is required.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.llm.kernels.pre_tokens import BLOCK_BYTES
from riskgrove.llm.vocabularies import get_tokenizer_backend, read_definition


@lru_cache(maxsize=4)
def whole_tokens(definition: str | bytes) -> frozenset[str]:
    """Return the vocabulary entries that the tokenizer's merges encode as that same single token."""
    return get_tokenizer_backend(definition).whole_tokens(definition)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, token_limit: int = 512
) -> DataFrame:
    """Add or overwrite the columns ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts match ``tokenizers`` for a .json file and SentencePiece for a .model file, with no added
    tokens, truncation or padding. A special token appearing in the text counts as one token with
    ``tokenizers`` and as ordinary text with SentencePiece. Null and empty texts have a count of 0,
    long texts are counted in full, and each row is counted independently.
    """
    definition = read_definition(tokenizer_path)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(definition))
    )
    text = text_or_empty()
    token_counter = get_tokenizer_backend(definition).token_counter
    n_tokens = map_texts(
        text, lambda: token_counter(*tokenizer_bc.value), "bigint", BLOCK_BYTES
    )
    with_counts = docs.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": n_tokens}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > token_limit)
