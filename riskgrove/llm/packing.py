"""Pack tokenized documents into training sequences of several lengths.

Implements hierarchical balance packing (Yao et al., 2025). Each document is assigned to the tier
with the smallest window that fits it, and is chunked only if it exceeds the largest. Each tier is
packed, leftover space in its windows is filled from the shorter tiers, and sequences with the same
window size and similar attention cost are batched into training steps.

Chunks are hash-partitioned into shards of bounded size, which are packed independently after one
shuffle. The shard count is derived from the text volume, so the result does not depend on the
cluster or the input partitioning, and task retries produce the same sequences. Rows with duplicate
or null ids are also distributed across shards, regardless of skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from riskgrove.functions.arrays import let
from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.llm.kernels.pre_tokens import BLOCK_BYTES, ID_BYTES
from riskgrove.llm.kernels.windows import PLACEMENT_COLUMNS, place_shard
from riskgrove.llm.vocabularies import get_tokenizer_backend, read_definition
from riskgrove.operators.splitting import number_duplicates

SHARD_TEXT_BYTES = 12 << 20

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64


@dataclass(frozen=True)
class WindowTiers:
    """Window sizes in ascending order, and the token budget per training step."""

    windows: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 32_768

    def __post_init__(self):
        is_ascending = all(a < b for a, b in zip((0, *self.windows), self.windows))
        if not (self.windows and is_ascending and self.step_tokens >= self.windows[-1]):
            raise ValueError(
                f"need rising window sizes that all fit into a step: {self}"
            )


@dataclass(frozen=True)
class ShardPlan:
    """The number of shards, and whether duplicate ids would skew one of them."""

    count: int
    has_crowded_id: bool


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: WindowTiers = WindowTiers(),
) -> DataFrame:
    """Tokenize, chunk and pack the documents; see ``chunk_documents`` and ``place_pieces``."""
    chunks = chunk_documents(docs, tokenizer_path, eos_id, tiers)
    return place_pieces(chunks, plan_shards(docs), tiers)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: WindowTiers = WindowTiers(),
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``eos_id`` is appended to each document's token ids, so null or empty text yields one token.
    ``ids`` is encoded as little-endian uint32. Long texts are split into as many chunks as needed.
    Each row is treated as a separate document regardless of its id. Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    encoder = get_tokenizer_backend(definition).token_encoder
    ids = map_texts(
        text_or_empty(),
        lambda: encoder(definition_bc.value, eos_id),
        "binary",
        BLOCK_BYTES,
    )
    max_window = tiers.windows[-1]
    n_tokens = (length("ids") / ID_BYTES).cast("bigint")
    chunk_bytes = lit(max_window * ID_BYTES)

    def split_into_chunks(token_ids: Column) -> Column:
        byte_starts = sequence(lit(1), length(token_ids), chunk_bytes)
        return transform(
            byte_starts, lambda start: substring(token_ids, start, chunk_bytes)
        )

    chunks = let(col("ids"), split_into_chunks)
    return (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", n_tokens)
        .select("doc_id", "doc_tokens", posexplode(chunks).alias("piece_no", "ids"))
        .select(
            "doc_id",
            (col("piece_no").cast("bigint") * max_window).alias("start"),
            n_tokens.alias("length"),
            "doc_tokens",
            "ids",
        )
    )


def plan_shards(docs: DataFrame, shard_text_bytes: int = SHARD_TEXT_BYTES) -> ShardPlan:
    """Compute the shard count, and flag skew if one id's duplicates exceed a quarter of a shard."""
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    duplicate_bytes = (F.sum(row_bytes) - F.max(row_bytes)).alias("in_repeats")
    sizes_by_id = docs.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("size"), duplicate_bytes
    )
    total_bytes, max_duplicate_bytes = (
        sizes_by_id.agg(F.sum("size"), F.max("in_repeats")).fillna(0).first()
    )
    return ShardPlan(
        total_bytes // shard_text_bytes + 1, 4 * max_duplicate_bytes > shard_text_bytes
    )


def place_pieces(
    pieces: DataFrame, shards: ShardPlan, tiers: WindowTiers = WindowTiers()
) -> DataFrame:
    """Pack chunks, adding or overwriting ``sequence_id``, ``offset``, ``window`` and ``step_id``.

    Chunks in a sequence are contiguous from offset 0. Sequences in all but the largest window are
    exactly full. Chunks of equal length are ordered by id. Each step contains ``step_tokens``
    tokens of a single window size; a shard's last step for each size may contain fewer.
    """
    pieces = pieces.drop(*PLACEMENT_COLUMNS)
    placement_fields = [StructField(name, LongType()) for name in PLACEMENT_COLUMNS]
    windows = tiers.windows
    step_tokens = tiers.step_tokens

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return place_shard(
            key[0].as_py(), table.drop_columns("sequence_id"), windows, step_tokens
        )

    # Numbering duplicate chunks costs an extra shuffle, so only do it when the ids are skewed.
    keyed = number_duplicates(pieces) if shards.has_crowded_id else pieces
    hash_cols = (
        keyed.columns if shards.has_crowded_id else ["doc_id", "start", "doc_tokens"]
    )
    # The shard id is the prefix of the sequence id.
    shard_id = pmod(xxhash64(*hash_cols), lit(shards.count)).alias("sequence_id")
    by_shard = keyed.select(*pieces.columns, shard_id).groupBy("sequence_id")
    return by_shard.applyInArrow(
        pack_shard, StructType([*pieces.schema, *placement_fields])
    )


def assemble_sequences(packed_chunks: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with chunk ``offsets`` and ``ids`` padded to the window size."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded = rpad(token_ids, (col("window") * ID_BYTES).cast("int"), padding)
    keys = ["step_id", "sequence_id", "window"]
    sequences = packed_chunks.groupBy(*keys).agg(chunks.alias("pieces"))
    return sequences.select(
        *keys, col("pieces.offset").alias("offsets"), padded.alias("ids")
    )
