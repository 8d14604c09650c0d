"""Benchmark contamination detection using edit distance with a pigeonhole filter.

Texts are compared as sequences of lowercased words, ignoring case, punctuation and whitespace.
An item of ``n`` words matches with up to ``floor(n * edit_share)`` word insertions, deletions or
substitutions. It is split into one more segment than that limit, exact segment matches are looked
up at every word position of every document, and each candidate is verified with Myers'
bit-parallel edit distance.

The items are broadcast, so the documents are not shuffled. A benchmark too large for one
broadcast is split into blocks, with one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.llm.kernels.edit_matching import GRADED_MATCH_TYPE, ItemMatcher
from riskgrove.sources.scratch import materialize


@dataclass(frozen=True)
class EditMatchSettings:
    """Settings for edit-distance matching.

    Items shorter than ``min_words`` words can match by chance and do not count as contamination.
    """

    edit_share: float = 0.25
    min_words: int = 5
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            not 0 <= self.edit_share <= 0.5
            or self.min_words < 1
            or self.block_bytes < 1
        ):
            raise ValueError(
                f"need an edit share from 0 to 0.5 and positive sizes: {self}"
            )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: EditMatchSettings = EditMatchSettings(),
) -> DataFrame:
    """Add or replace the ``matches`` and ``contaminated`` columns.

    ``benchmark`` has ``item_id`` and ``text``. ``matches`` lists (item_id, distance, start, end)
    sorted by item, giving each item's closest match, or the earliest on a tie. Offsets are in code
    points and ``end`` is exclusive. Null or empty texts and items never match, duplicate items
    count once, and each row of ``docs`` is searched independently and in full. Items shorter than
    ``min_words`` words are listed only for exact matches and do not set ``contaminated``.
    """

    def append_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("matches", sort_array(concat("matches", matches)))

    initialized = docs.withColumn("matches", array().cast(GRADED_MATCH_TYPE))
    searched = _search_benchmark(initialized, benchmark, settings, append_matches)
    output_matches = transform("matches", lambda match: match.dropFields("is_proof"))
    return searched.withColumns(
        {
            "matches": output_matches,
            "contaminated": _has_conclusive_match(col("matches")),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: EditMatchSettings = EditMatchSettings(),
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    return _search_benchmark(
        docs,
        benchmark,
        settings,
        lambda df, matches: df.filter(~_has_conclusive_match(matches)),
    )


def _has_conclusive_match(matches: Column) -> Column:
    return array_contains(matches["is_proof"], True)


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: EditMatchSettings,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Broadcast one block of items at a time and call ``apply_matches`` with its matches."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_blocks = total_bytes // settings.block_bytes + 1
    for block_idx in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block_items.toArrow()
        )
        docs = apply_matches(
            docs, _match_items(broadcast_items, settings.edit_share, settings.min_words)
        )
        if block_idx < num_blocks - 1:
            docs = materialize(docs)
            broadcast_items.destroy()
    return docs


def _match_items(
    broadcast_items: Broadcast, max_edit_ratio: float, min_words: int
) -> Column:
    return map_texts(
        text_or_empty(),
        lambda: ItemMatcher(broadcast_items.value, max_edit_ratio, min_words).graded,
        GRADED_MATCH_TYPE,
    )
