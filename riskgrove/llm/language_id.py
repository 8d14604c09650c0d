"""Compression-based language identification.

Each language is represented by a sample of its text, which zstandard uses as a raw-content
dictionary. A text is compressed with every dictionary and assigned the language with the smallest
compressed size, unless the margin over the runner-up is too low. Classification needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    col,
    collect_list,
    exp,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.llm.kernels.compression import make_compressed_size_fn
from riskgrove.llm.kernels.words import WordTokenizer
from riskgrove.operators.ordering import last_n

UNDETERMINED = "und"
MAX_LANGUAGES = 250
PASSAGE_CHARS = 256

_LETTER = r"\p{L}"
# The margin at which the score reaches 1 - 1/e (about 0.63).
_TYPICAL_MARGIN = 0.05


def train_dictionaries(
    labelled_df: DataFrame, passages: int = 1000
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from up to ``passages`` sampled passages.

    Texts are split into passages of ``PASSAGE_CHARS`` characters and sampled by hash, so the
    sample spans many documents and does not depend on row order. Rows with a null language and
    passages with no letters are ignored, and the sampled passages are deduplicated.
    """
    chunks = regexp_extract_all(text_or_empty(), lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages_df = (
        labelled_df.filter(col("lang").isNotNull())
        .select("doc_id", col("lang").cast("string"), explode(chunks).alias("passage"))
        .filter(col("passage").rlike(_LETTER))
        .select("lang", xxhash64("doc_id", "passage").alias("lot"), "passage")
    )
    sorted_passages = sort_array(collect_list(struct("lot", "passage")))["passage"]
    samples = sorted(
        last_n(passages_df, passages, ["lot"], ["lang"])
        .groupBy("lang")
        .agg(array_join(array_distinct(sorted_passages), " "))
        .take(MAX_LANGUAGES + 1)
    )
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    normalized = WordTokenizer().plain_texts(
        pa.array([text for _, text in samples], pa.string())
    )
    return {lang: text.encode() for (lang, _), text in zip(samples, normalized)}


def with_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add or replace the ``closest_language``, ``margin``, ``score`` and ``language`` columns.

    ``margin`` is the closest language's relative size reduction over the runner-up (1 if there is
    only one language), and ``score`` increases with it from 0 towards 1. ``language`` is the
    closest language, or ``und`` if the margin is below ``min_margin``. Ties go to the first
    language in ``dictionaries``. Texts that are null or have no letters, and all texts if there
    are no dictionaries, get ``und`` in both language columns and a score of 0. Each row is
    classified independently using its full text.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )
    text = text_or_empty()
    sizes = map_texts(
        text, lambda: make_compressed_size_fn(broadcast_dicts.value), "array<bigint>"
    )
    can_classify = text.rlike(_LETTER) & (size(sizes) > 0)
    best = array_min(sizes)
    runner_up = get(sort_array(sizes), 1)
    languages = array(*map(lit, dictionaries)).cast("array<string>")
    closest = get(languages, array_position(sizes, best).cast("int") - 1)
    closest = when(can_classify, closest).otherwise(UNDETERMINED)
    margin = when(can_classify, 1 - zeroifnull(try_divide(best, runner_up))).otherwise(
        0.0
    )
    return docs.withColumns(
        {
            "closest_language": closest,
            "margin": margin,
            "score": 1 - exp(-margin / _TYPICAL_MARGIN),
            "language": when(margin >= min_margin, closest).otherwise(UNDETERMINED),
        }
    )
