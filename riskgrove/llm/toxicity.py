"""A toxicity classifier regularised with counterfactual logit pairing.

Toxic text often names its target, so a standard classifier learns to flag any identity term.
To reduce this bias, labelled sentences containing identity terms are paired with copies that
substitute other terms, and training penalises score differences within each pair.

Spark samples the labelled texts, counts their features, selects those associated with toxicity
and builds the pairs. Only the resulting sparse vectors are collected to fit the weights, which
are then broadcast. Scoring requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
)

from riskgrove.llm.expressions import text_or_empty
from riskgrove.llm.kernels.blocks import map_texts
from riskgrove.llm.kernels.text_features import (
    VALUES_PER_FEATURE,
    VECTOR_TYPE,
    Vectorizer,
    feature_counts,
)
from riskgrove.llm.logit_pairing import SparseMatrix, fit_paired_logistic
from riskgrove.sources.scratch import materialize

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
        "nigerian",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
    (
        "christen",
        "muslime",
        "juden",
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "ausländer",
    ),
    ("chrétiens", "musulmans", "juifs", "femmes", "hommes", "homosexuels", "étrangers"),
    (
        "cristianos",
        "musulmanes",
        "judíos",
        "mujeres",
        "hombres",
        "homosexuales",
        "extranjeros",
    ),
)

# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Smoothing can reduce a ratio to 1 when one class has very few texts.
_MIN_LOG_RATIO = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps both the labelled texts and the sentence pairs.

    ``pairing`` is the strength of the counterfactual penalty. ``shrinkage`` is the strength of
    the L2 penalty, which spreads weight across co-occurring insults so that each also contributes
    on its own. Features more specific to toxic texts are penalised less (Wang and Manning, 2012).
    """

    max_rows: int = 20_000
    max_features: int = 1_000
    pairing: float = 1.0
    shrinkage: float = 0.16
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic, using all of its words."""
        features, weights = self.features, self.weights
        weighted_sum = map_texts(
            text, lambda: partial(Vectorizer(features).dot, weights=weights), "double"
        )
        return 1 / (1 + exp(-(weighted_sum + self.bias)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents whose ``toxic`` value in ``labels`` is 0 or 1, sampled by id hash.

    Duplicate texts count once and are toxic if any duplicate is. Labels without a matching
    document are ignored. With no valid labels, the model predicts every text as non-toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    sampled_labels = _deterministic_sample(valid_labels.distinct(), config.max_rows)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(text_or_empty().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
    )
    features, log_ratios = _select_features(examples, config.max_features)

    def vectorize(name: str) -> Column:
        return map_texts(
            col(name), lambda: Vectorizer(features).vectors, VECTOR_TYPE
        ).alias(name)

    pairs = counterfactual_pairs(examples, config.identity_terms)
    pairs = _deterministic_sample(
        pairs.select(vectorize("sentence"), vectorize("swapped")), config.max_rows
    ).toArrow()
    train_table = _deterministic_sample(
        examples.select(vectorize("text"), "toxic"), config.max_rows
    ).toArrow()
    to_matrix = partial(
        SparseMatrix.from_lists, width=VALUES_PER_FEATURE * len(features)
    )
    weights, bias = fit_paired_logistic(
        to_matrix(train_table["text"]),
        train_table["toxic"].to_numpy(),
        to_matrix(pairs["sentence"]) - to_matrix(pairs["swapped"]),
        config.pairing,
        np.repeat(config.shrinkage / log_ratios**2, VALUES_PER_FEATURE),
    )
    return ToxicityModel(features, weights, bias if len(train_table) else -np.inf)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least ``threshold``).

    Null and empty texts get the same score as a text with no selected features. Each row is
    scored independently, without truncation.
    """
    score = model.score(text_or_empty())
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that ``with_toxicity`` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each normalised ``sentence`` containing identity terms with a term-``swapped`` copy."""
    substitutes = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
    }
    substitutes = {
        term: candidates for term, candidates in substitutes.items() if candidates
    }
    substitute_map = from_json(
        lit(json.dumps(substitutes)), "map<string, array<string>>"
    )

    def swap_term(word: Column, index: Column) -> Column:
        candidates = substitute_map[word]
        return coalesce(
            get(candidates, pmod(F.hash("lot", index), array_size(candidates))), word
        )

    sentences = explode(split(lower(text_or_empty()), r"[.!?\n]")).alias("sentence")
    words = regexp_extract_all("sentence", lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        docs.select(sentences)
        .select(F.hash("sentence").alias("lot"), words.alias("words"))
        .filter(exists("words", lambda word: word.isin(list(substitutes))))
        .select(
            array_join("words", " ").alias("sentence"),
            array_join(transform("words", swap_term), " ").alias("swapped"),
        )
    )


def _deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows, ordered by a hash of their values."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most strongly associated with toxic texts, using a G-test.

    Return the sorted feature hashes and their toxic-to-clean log-likelihood ratios.
    """
    total, total_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    texts, toxic = col("texts"), col("toxic")

    def g_term(observed: Column, row_total: Column, column_total: int) -> Column:
        term = 2 * observed * log(observed * total / (row_total * column_total))
        return when(observed > 0, term).otherwise(0.0)

    g_statistic = (
        g_term(toxic, texts, total_toxic)
        + g_term(texts - toxic, texts, total - total_toxic)
        + g_term(total_toxic - toxic, total - texts, total_toxic)
        + g_term(
            total - total_toxic - texts + toxic, total - texts, total - total_toxic
        )
    )
    toxic_rate = (toxic + 0.5) / (total_toxic + 1)
    clean_rate = (texts - toxic + 0.5) / (total - total_toxic + 1)
    log_ratio = greatest(log(toxic_rate / clean_rate), lit(_MIN_LOG_RATIO))
    selected = (
        examples.mapInArrow(
            feature_counts, "feature bigint, texts bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic * total > texts * total_toxic)
            & (g_statistic >= _G_TEST_CRITICAL_VALUE)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", log_ratio.alias("log_ratio"))
        .toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], selected["log_ratio"].to_numpy()[order]
