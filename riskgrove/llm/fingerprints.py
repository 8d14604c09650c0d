"""I-Match document fingerprints with randomised lexicons, using only DataFrame functions.

Very common and very rare terms do little to identify a document, so the *lexicon* contains only
terms within a range of inverse document frequency (IDF). A document's distinct lexicon terms are
sorted and hashed (Chowdhury et al., 2002). This is repeated for random subsets of the lexicon,
some of which exclude the terms changed by an edit (Kolcz et al., 2004).

Subset sizes decrease geometrically. Large subsets produce 64-bit ``signatures``: documents that
match on any of them are near-duplicates. Small subsets are robust to heavy edits and produce
16-bit ``probes``, which are used only to estimate the similarity of a given pair of documents.

Exact and near-duplicates do not inflate a term's document frequency. Otherwise, the terms that
identify the most heavily duplicated texts would be dropped from the lexicon as too common.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskgrove.functions.arrays import let
from riskgrove.llm.expressions import text_or_empty
from riskgrove.operators.joins import join_skewed, join_small
from riskgrove.sources.scratch import materialize

# Lexicons up to this size are inlined as an IN list; larger ones are joined.
MAX_LISTED_TERMS = 100_000
MAX_BROADCAST_TERMS = 2_000_000

_SUBSETS_PER_HALVING = 6
_HALVINGS = 12
_NUM_MIN_SHINGLES = 32


@dataclass(frozen=True)
class IMatchSettings:
    """I-Match settings. The default IDF range selects terms found in 0.1% to 1% of documents."""

    min_idf: float = math.log(100)
    max_idf: float = math.log(1000)
    min_terms: int = 5
    seed: int = 42


def build_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Return a ``term`` column with the hashes of the terms whose IDF over ``docs`` is in range.

    A duplicate group counts as one document regardless of size, and a term found in one document
    is never too common. A term is too rare only if it is also rare by raw row count. The number of
    terms per document is bounded, so a finite ``max_idf`` bounds the lexicon as the corpus grows.
    """
    num_rows = docs.count()
    duplicate_groups = _estimate_duplicate_group_sizes(
        docs, min_rows=max(2, num_rows * math.exp(-settings.min_idf) / 10)
    )
    num_duplicates = (
        duplicate_groups.agg(F.sum(col("rows") * (1 - 1 / col("group_rows")))).first()[
            0
        ]
        or 0
    )
    texts = docs.select(
        xxhash64("text").alias("text_hash"), _hash_distinct_terms().alias("terms")
    )
    weight = 1 / coalesce("group_rows", lit(1))
    frequencies = (
        join_small(texts, duplicate_groups.drop("rows"), ["text_hash"], "left")
        .select(weight.alias("weight"), explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(
            count("term").alias("rows"),
            F.round(F.sum("weight") + 1e-6).alias("documents"),
        )
        .filter(col("rows") > 0)
    )
    min_fraction = math.exp(-settings.max_idf - 1e-9)
    max_fraction = math.exp(-settings.min_idf + 1e-9)
    doc_freq = col("documents")
    num_unique_docs = num_rows - num_duplicates
    is_rare = (doc_freq < min_fraction * num_unique_docs) & (
        col("rows") < min_fraction * num_rows
    )
    is_common = doc_freq > max(1, max_fraction * num_unique_docs)
    return materialize(frequencies.filter(~is_rare & ~is_common).select("term"))


def fingerprint_documents(
    docs: DataFrame, lexicon: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Replace each row's ``text`` with a ``fingerprint`` struct of (signatures, probes).

    The first signature uses the full lexicon. To avoid collisions between unrelated short texts,
    it falls back to all terms when a text has fewer than ``min_terms`` lexicon terms, and a subset
    with that few terms gets signature 0. Null and empty texts share a fingerprint. Duplicate rows
    are preserved and other columns pass through. Term hashes are shuffled only for a lexicon
    larger than ``MAX_LISTED_TERMS`` or a local relation; texts are never shuffled.
    """
    passthrough_cols = docs.drop("text", "fingerprint").columns
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        struct(*(docs[f"`{name}`"] for name in passthrough_cols)).alias("row"),
        _hash_distinct_terms().alias("terms"),
    )
    texts = texts.withColumn("all_terms", xxhash64(sort_array("terms")))
    fingerprint = let(col("codes"), lambda codes: _compute_fingerprint(codes, settings))
    return _with_codes(texts, lexicon).select("row.*", fingerprint.alias("fingerprint"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as fixed-width lowercase hex: signatures first, then probes."""
    signatures = transform(
        fingerprint["signatures"], lambda sig: lpad(F.hex(sig), 16, "0")
    )
    probes = transform(
        fingerprint["probes"],
        lambda probe: lpad(F.hex(probe.bitwiseAND(0xFFFF)), 4, "0"),
    )
    return lower(concat_ws("-", signatures, array_join(probes, "")))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two documents' lexicon terms.

    For similarity J, successively halved subsets are expected to be both non-empty and equal
    ``-log2(1 - J)`` times, regardless of document length. The estimate solves this for J.
    """

    def count_matches(field: str) -> Column:
        match_flags = zip_with(
            left[field], right[field], lambda a, b: (a == b) & (a != 0)
        )
        return F.size(F.filter(match_flags, lambda is_match: is_match))

    halvings = (
        count_matches("signatures") + count_matches("probes")
    ) / _SUBSETS_PER_HALVING
    has_same_terms = left["signatures"][0] == right["signatures"][0]
    return when(has_same_terms, 1.0).otherwise(1 - F.pow(0.5, halvings))


def _hash_distinct_terms() -> Column:
    """Return 32-bit hashes of the text's distinct lowercased runs of letters, marks and digits.

    Using 32 bits halves the shuffle size and is enough to distinguish lexicon terms from others.
    """
    terms = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(terms, lambda term: F.hash(term)))


def _estimate_duplicate_group_sizes(docs: DataFrame, min_rows: float) -> DataFrame:
    """Return each duplicated text's ``text_hash``, count (``rows``) and group size (``group_rows``).

    Exact duplicates are counted. Near-duplicate group size is estimated as the highest row
    frequency reached by an eighth of the text's shingles, provided it is at least ``min_rows``.
    Few shingles can be that frequent, which keeps the join small.
    """
    shingles = let(_hash_distinct_terms(), _get_min_shingle_hashes).alias("phrases")
    texts = docs.select(xxhash64("text").alias("text_hash"), shingles)
    texts = materialize(
        texts.groupBy("text_hash", "phrases").agg(count("*").alias("rows"))
    )
    min_shared_shingles = (
        greatest(ceil(F.size("phrases") / 8), lit(2)).cast("int").alias("needed")
    )
    text_shingles = texts.select(
        "text_hash",
        "rows",
        min_shared_shingles,
        explode_outer("phrases").alias("phrase"),
    )
    shingle_counts = text_shingles.groupBy("phrase").agg(F.sum("rows").alias("reach"))
    estimated_group_size = get(
        sort_array(collect_list("reach"), asc=False), col("needed") - 1
    )
    return materialize(
        join_small(
            text_shingles,
            shingle_counts.filter(col("reach") >= min_rows),
            ["phrase"],
            "left",
        )
        .filter(col("reach").isNotNull() | (col("rows") > 1))
        .groupBy("text_hash", "rows", "needed")
        .agg(greatest("rows", estimated_group_size).alias("group_rows"))
        .filter(col("group_rows") > 1)
        .drop("needed")
    )


def _get_min_shingle_hashes(terms: Column) -> Column:
    """Return the smallest hashes of three-term shingles; near-duplicates share most of them."""
    shingle_hashes = transform(
        terms, lambda term, i: F.hash(term, get(terms, i + 1), get(terms, i + 2))
    )
    return F.slice(sort_array(shingle_hashes), 1, _NUM_MIN_SHINGLES)


def _with_codes(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``codes``, the sorted ``terms`` in the lexicon, keeping ``row`` and ``all_terms``."""
    size = lexicon.count()
    # Spark evaluates a LocalRelation during planning, before it converts the IN list to a set.
    is_local = texts._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"
    if is_local or size > min(MAX_LISTED_TERMS, MAX_BROADCAST_TERMS):
        return _with_joined_codes(texts, lexicon, size)
    # Use a SQL expression because ``isin`` makes one JVM call per value.
    in_list = ", ".join(
        str(row.term) for row in lexicon.select("term").dropna().collect()
    )
    lexicon_terms = expr(f"filter(terms, term -> term IN ({in_list or 'NULL'}))")
    return texts.withColumn("codes", sort_array(lexicon_terms))


def _with_joined_codes(texts: DataFrame, lexicon: DataFrame, size: int) -> DataFrame:
    """Compute ``codes`` for a lexicon of any size: explode the terms, join and regroup by text."""
    # Group duplicate rows by partition id too, so no group exceeds one task's input.
    group_cols = ("text_hash", "doc_id", "task", "all_terms")
    terms = texts.withColumn("task", spark_partition_id()).select(
        *group_cols, "row", posexplode_outer("terms").alias("place", "term")
    )
    code_lookup = lexicon.select("term", col("term").alias("code"))
    if size > MAX_BROADCAST_TERMS:
        terms = join_skewed(terms, code_lookup, ["term"], "left")
    else:
        terms = terms.join(broadcast(code_lookup), "term", "left")
    # Each row is recovered from its first term, so keep that term even if it is not in the lexicon.
    is_first = zeroifnull("place") == 0
    return (
        terms.filter(is_first | col("code").isNotNull())
        .groupBy(*group_cols)
        .agg(
            collect_list(when(is_first, col("row"))).alias("rows"),
            sort_array(collect_set("code")).alias("codes"),
        )
        .select(explode("rows").alias("row"), "all_terms", "codes")
    )


def _compute_fingerprint(codes: Column, settings: IMatchSettings) -> Column:
    def hash_subset(k: Column, min_terms: int) -> Column:
        # Subset k samples each term with probability 2^(-k/6), based on a hash of the term and k.
        sample_rate = F.pow(0.5, k / _SUBSETS_PER_HALVING)
        sampled_codes = let(
            ((sample_rate - 0.5) * 2.0**32).cast("int"),
            lambda threshold: F.filter(
                codes, lambda code: F.hash(code, k + settings.seed) < threshold
            ),
        )
        return let(
            sampled_codes,
            lambda subset: when(
                F.size(subset) >= min_terms, xxhash64(subset)
            ).otherwise(0),
        )

    full_signature = when(F.size(codes) >= settings.min_terms, xxhash64(codes))
    signature_subset_ids = sequence(lit(1), lit(_SUBSETS_PER_HALVING))
    probe_subset_ids = sequence(
        lit(_SUBSETS_PER_HALVING + 1), lit(_SUBSETS_PER_HALVING * _HALVINGS)
    )
    signatures = transform(
        signature_subset_ids, lambda k: hash_subset(k, settings.min_terms)
    )
    probes = transform(
        probe_subset_ids, lambda k: shiftright(hash_subset(k, 1), 48).cast("smallint")
    )
    return struct(
        array_prepend(signatures, full_signature.otherwise(col("all_terms"))).alias(
            "signatures"
        ),
        probes.alias("probes"),
    )
