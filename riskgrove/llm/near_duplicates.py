"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs one row.
Two fingerprints within the Hamming radius agree on at least one of ``radius + 1`` bit bands, which
puts them in the same bucket. Oversized buckets are split recursively on the remaining bits, so
every bucket ends up small and no edge is lost. Tasks compare each bucket one bit plane at a time
and emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskgrove.llm.components import find_connected_components
from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.bit_planes import BITS, simhashes, spanning_links
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.operators.joins import join_skewed, join_small
from riskgrove.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. ``max_bucket`` affects performance, not results."""

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    max_bucket: int = 1 << 14

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < self.max_bucket.bit_length() - 1
        ):
            raise ValueError(
                f"need a word per shingle and 2^(radius + 1) <= max_bucket: {self}"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
        one shingle is treated as a single shingle, and a text with no words has fingerprint 0.
        """
        hash_block = partial(
            simhashes, shingle_words=self.shingle_words, seed=self.seed
        )
        return map_texts(text, lambda: hash_block, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id still connect other rows; a
    component with only null ids has a null ``component_id``. Duplicate rows are preserved, and
    other columns are ignored.
    """
    members_df = _assign_groups(docs, settings)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    joined_df = join_skewed(members_df, component_ids_df, ["root"], "inner")
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by text hash, and arbitrarily among rows with the same id
    and text. Null and empty texts form one group.
    """
    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash")
    members_df = _assign_groups(docs, settings)
    first_df = members_df.groupBy("root").agg(F.min(sort_key).alias("first"))
    retained_keys_df = first_df.select(
        xxhash64("first.doc_id").alias("id_hash"), "first.text_hash"
    )
    keyed_df = docs.select(
        xxhash64("doc_id").alias("id_hash"), _text_hash(), struct("*").alias("row")
    )
    # Duplicate rows would all land in one join partition, so deduplicate them map-side first.
    if (
        not members_df.groupBy("doc_id", "text_hash")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        keyed_df = keyed_df.dropDuplicates(retained_keys_df.columns)
    return keyed_df.join(
        retained_keys_df, retained_keys_df.columns, "left_semi"
    ).select("row.*")


def find_fingerprint_roots(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum in its connected component."""
    edges_df = (
        _build_candidate_buckets(
            materialize(df.select("fingerprint").distinct()), settings
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(spanning_links, radius=settings.radius), "node bigint, other bigint"
        )
    )
    return find_connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's id, text hash, fingerprint and the ``root`` fingerprint of its group."""
    fingerprint = settings.fingerprint(text_or_empty()).alias("fingerprint")
    # Join salts are derived from row values, so a materialized row id spreads identical rows too.
    row_id = monotonically_increasing_id().alias("row_no")
    hashed_df = materialize(docs.select("doc_id", _text_hash(), fingerprint, row_id))
    joined_df = join_skewed(
        hashed_df, find_fingerprint_roots(hashed_df, settings), ["fingerprint"], "left"
    )
    return materialize(joined_df.withColumn("root", coalesce("root", "fingerprint")))


def _build_candidate_buckets(
    distinct_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every near-duplicate pair shares one."""
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    df, masks, completed_dfs = (
        distinct_df.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refinements = json.dumps(
            {mask: _refine_mask(mask, settings.radius) for mask in masks}
        )
        refinements = from_json(lit(refinements), "map<string, array<bigint>>")
        refined_mask = explode(refinements[col("mask").cast("string")])
        df = df.select("fingerprint", refined_mask.alias("mask")).withColumn(
            "bucket", bucket
        )
        sizes_df = df.groupBy("mask", "bucket").count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > settings.max_bucket).drop("count")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            completed_dfs.append(
                join_small(df, oversized_df, oversized_df.columns, "left_anti")
            )
            df = materialize(
                join_small(df, oversized_df, oversized_df.columns, "left_semi")
            )
    return reduce(DataFrame.unionByName, completed_dfs, df).select(
        "bucket", "fingerprint"
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend the mask with each of ``radius + 1`` bands of its unset bits, as signed int64s."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << (BITS - 1))]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]
