"""Detect credentials with regex patterns and randomness tests, using only DataFrame functions.

In addition to matching ``PATTERNS``, the scan scores every long run of encoding symbols with the
tests in ``randomness``. A corpus contains so many candidates that a fixed threshold would yield
far more false positives than real keys. The Benjamini-Hochberg procedure is therefore applied to
all distinct candidates in the corpus, separately for each encoding and length band, since long
strings give far stronger evidence than short ones. The p-values are calibrated on the text-like
candidates. The documents are read once; only the candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from riskgrove.functions.arrays import let
from riskgrove.llm.expressions import find_match_spans, text_or_empty
from riskgrove.llm.randomness import (
    ENCODINGS,
    detect_encoding_index,
    log_likelihood_ratio,
    may_be_random,
    compute_bigram_weights,
    randomness_scores,
    encode_bigrams,
)
from riskgrove.sources.scratch import materialize

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (_ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# The histogram has two bands per doubling of the length and 8 levels per halving of the p-value.
_BANDS, _LEVELS, _LEVELS_PER_HALVING = 16, 512, 8


@dataclass(frozen=True)
class RandomnessTestSettings:
    """Settings for randomness-based secret detection.

    ``min_departure`` is the assumed deviation of ordinary text from random; see ``randomness``.
    """

    false_discovery_rate: float = 0.05
    min_departure: float = 0.8
    min_length: int = 20

    def __post_init__(self):
        if not 0 < self.false_discovery_rate < 1 or self.min_length < 8:
            raise ValueError(
                f"need a rate between 0 and 1 and a length of 8 or more: {self}"
            )


def scan_secrets(
    docs: DataFrame, settings: RandomnessTestSettings = RandomnessTestSettings()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for each row.

    Spans are (kind, start, end) in code points with an exclusive end, sorted by start and then in
    ``KINDS`` order. A pattern span covers the full regex match. ``random`` spans contained in a
    pattern span are omitted. Null and empty texts have no spans, duplicate rows each get their
    own, and other columns are ignored.
    """
    text = col("text")
    scanned = materialize(
        docs.select("doc_id", text_or_empty().alias("text")).select(
            "doc_id",
            concat(*(_pattern_spans(text, kind) for kind in PATTERNS)).alias("known"),
            _extract_candidates(text, settings).alias("candidates"),
        )
    )
    candidates = scanned.select(inline("candidates")).drop("start", "end").distinct()
    candidates = materialize(candidates).select(struct("*").alias("found"))
    weights = _fit_pair_weights(candidates)
    thresholds = array(
        *map(
            lit,
            _thresholds_by_encoding(candidates, weights, settings.false_discovery_rate),
        )
    )

    def is_new_discovery(candidate: Column) -> Column:
        def covers_candidate(span: Column) -> Column:
            return (span["start"] <= candidate["start"]) & (
                span["end"] >= candidate["end"]
            )

        is_significant = (
            _significance_level(candidate, weights)
            >= thresholds[candidate["encoding"]][candidate["band"]]
        )
        return ~exists("known", covers_candidate) & is_significant

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind_no"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    random_spans = _matches_to_spans(F.filter("candidates", is_new_discovery), RANDOM)
    spans = transform(sort_array(concat("known", random_spans)), resolve_kind)
    return scanned.select("doc_id", spans.alias("spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def benjamini_hochberg_thresholds(
    histogram: Iterable[tuple[int, int, int]], fdr: float
) -> list[int]:
    """Return each band's lowest significant level under the Benjamini-Hochberg procedure.

    ``histogram`` holds (band, level, count) rows. Each level is represented by its largest p-value,
    so binning can only lower the false discovery rate.
    """
    counts = [[0] * _LEVELS for _ in range(_BANDS)]
    for band, level, count in histogram:
        counts[band][level] = count

    def find_threshold(level_counts: list[int]) -> int:
        total = n_at_or_above = sum(level_counts)
        for level, count in enumerate(level_counts):
            if (
                n_at_or_above
                and 0.5 ** (level / _LEVELS_PER_HALVING) <= fdr * n_at_or_above / total
            ):
                return level
            n_at_or_above -= count
        return _LEVELS

    return [find_threshold(level_counts) for level_counts in counts]


def _fit_pair_weights(candidates: DataFrame) -> Column:
    """Fit bigram weights on the candidates that are at least as likely to be text as random."""
    value = col("found.value")
    encoding = col("found.encoding")
    text_candidates = candidates.filter(
        log_likelihood_ratio(value, encoding, compute_bigram_weights()) <= 0
    )
    bigrams = text_candidates.select(
        encoding, explode(encode_bigrams(value)).alias("pair")
    )
    return compute_bigram_weights(bigrams.groupBy("encoding", "pair").count().collect())


def _thresholds_by_encoding(
    candidates: DataFrame, weights: Column, fdr: float
) -> list[list[int]]:
    """Compute ``benjamini_hochberg_thresholds`` for each encoding."""
    level = _significance_level(col("found"), weights).alias("level")
    levels = candidates.select("found.encoding", "found.band", level)
    histogram = levels.groupBy(*levels.columns).count().collect()
    return [
        benjamini_hochberg_thresholds(
            (row[1:] for row in histogram if row.encoding == index), fdr
        )
        for index in range(len(ENCODINGS))
    ]


def _significance_level(candidate: Column, weights: Column) -> Column:
    """Bin a candidate's p-value into a level, using p = 1 if it failed the randomness tests."""
    bits = when(
        candidate["may_be_random"],
        log_likelihood_ratio(candidate["value"], candidate["encoding"], weights),
    )
    return least(greatest(_LEVELS_PER_HALVING * bits, lit(0)), lit(_LEVELS - 1)).cast(
        "int"
    )


def _matches_to_spans(matches: Column, kind: str) -> Column:
    kind_index = lit(KINDS.index(kind)).alias("kind_no")
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"), kind_index, match["end"].alias("end")
        ),
    )


def _pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = PATTERNS[kind]

    def is_long_enough(match: Column) -> Column:
        return F.length(regexp_extract(match["value"], pattern, group)) >= min_length

    return _matches_to_spans(
        F.filter(find_match_spans(text, pattern), is_long_enough), kind
    )


def _extract_candidates(text: Column, settings: RandomnessTestSettings) -> Column:
    """Extract long runs of symbols that match an encoding, each with its randomness test result."""

    def build_candidate(match: Column) -> Column:
        length = match["end"] - match["start"]
        passes_tests = let(
            randomness_scores(match["value"]),
            lambda scores: may_be_random(scores, length, settings.min_departure),
        )
        band = least(
            (2 * log2(length / settings.min_length)).cast("int"), lit(_BANDS - 1)
        )
        return struct(
            *(match[name].alias(name) for name in ("value", "start", "end")),
            detect_encoding_index(match["value"]).alias("encoding"),
            band.alias("band"),
            passes_tests.alias("may_be_random"),
        )

    matches = find_match_spans(text, f"[A-Za-z0-9+/_-]{{{settings.min_length},}}")
    return F.filter(
        transform(matches, build_candidate),
        lambda candidate: candidate["encoding"].isNotNull(),
    )
