"""URL classification by explicit rules and a path template tree, using only DataFrame functions.

Sparse labels are pooled across the pages that a site generates from the same template. Each
host's paths form a tree, which is generalised from the root down:

* numbers and identifiers inside a segment become ``{n}`` and ``{id}``;
* siblings with few pages are treated as values of a path parameter and merged into ``*``;
* siblings whose labels do not differ significantly are merged into ``{clean}`` or ``{suspect}``.

Merged branches pool their subtrees. A template is blocked if its smoothed bad-label rate is
high. Pages are aggregated by path before the tree is built, and every join back salts its hot
keys, so even a host with a third of all pages is never concentrated in a single task.

Path depth is unlimited. A run of segments with no branching, or with too few pages to branch, is
consumed in one step, and fully consumed paths are excluded from later iterations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from riskgrove.llm.expressions import text_or_empty
from riskgrove.operators.joins import join_skewed
from riskgrove.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for the path template tree.

    Branches with fewer than ``min_pages`` pages become ``*``. Smoothing adds ``prior_labels``
    pseudo-counts, half of them bad.
    """

    min_pages: int = 5
    min_labels: int = 10
    max_z: float = 1.96
    prior_labels: float = 4.0
    reject_from: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    config: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule applies, with ties broken by list order; unmatched URLs are
    classified by template. The tree is trained on ``is_bad``, falling back to the rule's verdict
    where that is null. A URL that is null or has no ``://`` is classified with an empty host and
    path. Rows are not deduplicated. Columns other than ``page_id`` and ``url`` are ignored.
    """
    label = lit(None) if is_bad is None else is_bad
    parsed = pages.select(
        "page_id", *host_and_path(), label.cast("boolean").alias("is_bad")
    )
    rule = _longest_matching_rule(rules)
    segmented = parsed.withColumns(
        {
            "rule": rule,
            "is_bad": coalesce("is_bad", rule["verdict"] == BLOCK),
            "segments": _path_segments(),
        }
    )
    segmented = materialize(segmented.withColumn("shape", xxhash64("host", "segments")))
    paths = segmented.groupBy("shape", "host", "segments").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    scored = join_skewed(
        segmented.drop("segments"),
        _compute_template_purity(paths, config),
        ["shape"],
        "inner",
    )
    template_verdict = when(col("purity") >= config.reject_from, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def host_and_path() -> tuple[Column, Column]:
    """Extract the lower-cased host and the path that follow the first ``://`` in ``url``."""
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _path_segments() -> Column:
    normalised = regexp_replace(
        regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    return regexp_extract_all(normalised, lit("[^/]+"), 0)


def _totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _compute_template_purity(paths: DataFrame, config: TemplateTree) -> DataFrame:
    """Return each ``shape`` with its ``template`` and that template's smoothed bad-label rate."""
    paths = materialize(paths.withColumn("template", lit("")))
    has_segments = size("segments") > 0
    completed = []
    while not paths.filter(has_segments).isEmpty():
        completed.append(paths.filter(~has_segments))
        paths = materialize(_consume_next_segment(paths.filter(has_segments), config))
        if not paths.filter(size("segments") > 1).isEmpty():
            completed.append(paths.filter(~has_segments))
            paths = materialize(
                _consume_common_prefixes(paths.filter(has_segments), config)
            )
    paths = reduce(DataFrame.unionByName, completed, paths)
    paths = paths.withColumn("node", xxhash64("host", "template"))
    purity = (col("bad") + config.prior_labels / 2) / (
        col("labelled") + config.prior_labels
    )
    purities = _totals(paths, "node").select("node", purity.alias("purity"))
    return join_skewed(paths, purities, ["node"], "inner").select(
        "shape", "template", "purity"
    )


def _consume_common_prefixes(paths: DataFrame, config: TemplateTree) -> DataFrame:
    """Move the longest common prefix of the paths under each node to their templates.

    Under a node with fewer than ``min_pages`` pages, all remaining segments become ``*``.
    """
    paths = paths.withColumn("node", xxhash64("host", "template"))
    # The common prefix of the first and last paths in sort order is common to all of them.
    matches = zip_with(
        F.min("segments"), F.max("segments"), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = (array_position(array_append(matches, False), False) - 1).cast(
        "int"
    )
    is_common = F.sum("pages") >= config.min_pages
    nodes = paths.groupBy("node").agg(when(is_common, prefix_length).alias("shared"))
    remaining = size("segments")
    prefix = coalesce(
        F.slice("segments", 1, col("shared")), array_repeat(lit("*"), remaining)
    )
    return (
        join_skewed(paths, nodes, ["node"], "inner")
        .withColumn("template", concat_ws("/", "template", prefix))
        .withColumn("segments", F.slice("segments", size(prefix) + 1, remaining))
        .drop("node", "shared")
    )


def _consume_next_segment(paths: DataFrame, config: TemplateTree) -> DataFrame:
    """Move each path's next segment, or the wildcard that replaces it, to its template."""
    segment = get("segments", 0)
    node = xxhash64("host", "template")
    paths = paths.withColumns({"node": node, "branch": xxhash64(node, segment)})
    branches = _totals(paths, "node", "branch")
    merges = _find_branch_merges(
        materialize(branches.filter(col("pages") >= config.min_pages)), config
    )
    template_segment = when(
        col("is_common"), coalesce("merged_into", segment)
    ).otherwise("*")
    return (
        join_skewed(paths, merges, ["branch"], "left")
        .withColumn("template", concat_ws("/", "template", template_segment))
        .withColumn("segments", F.slice("segments", 2, size("segments")))
        .drop("node", "branch", "is_common", "merged_into")
    )


def _find_branch_merges(branches: DataFrame, config: TemplateTree) -> DataFrame:
    """Return each common ``branch`` with the wildcard it is ``merged_into``, if any.

    Siblings with enough labels form a mostly clean and a mostly bad cohort. A branch merges with
    its cohort if a two-proportion z-test finds no significant difference from the rest of it.
    """
    labelled, bad = col("labelled"), col("bad")
    cohort = when(2 * bad > labelled, "{suspect}").otherwise("{clean}")
    branches = branches.withColumn(
        "cohort", when(labelled >= max(config.min_labels, 1), cohort)
    )
    cohorts = (
        branches.filter(col("cohort").isNotNull())
        .groupBy("node", "cohort")
        .agg(F.sum(labelled).alias("all_labelled"), F.sum(bad).alias("all_bad"))
    )
    other_labelled = col("all_labelled") - labelled
    pooled_rate = col("all_bad") / col("all_labelled")
    rate_difference = bad / labelled - (col("all_bad") - bad) / other_labelled
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / other_labelled)
    )
    is_similar = when(
        other_labelled > 0, F.abs(rate_difference) <= config.max_z * std_error
    )
    return join_skewed(branches, cohorts, ["node", "cohort"], "left").select(
        "branch",
        lit(True).alias("is_common"),
        when(is_similar, col("cohort")).alias("merged_into"),
    )
