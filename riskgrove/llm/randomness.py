"""Randomness tests for short strings, implemented as column expressions.

Each test produces a z-score that is approximately standard normal for symbols drawn uniformly from
the string's encoding. For words, names and counters the scores instead grow with the square root
of the length, so long random strings can be distinguished from them.

These tests lack power on short strings. The last test therefore weights each bigram by how much
more likely it is in a random string than in text of the same encoding.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    btrim,
    cbrt,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    position,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from riskgrove.functions.arrays import array_sum, let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# (name, character classes) pairs. A string is assigned the first encoding whose alphabet covers it.
ENCODINGS = (
    ("hex", (_DIGITS, "abcdef")),
    ("hex", (_DIGITS, "ABCDEF")),
    ("base32", (_UPPER, "234567")),
    ("base36", (_DIGITS, _UPPER)),
    ("base36", (_DIGITS, _LOWER)),
    ("base62", (_DIGITS, _UPPER, _LOWER)),
    ("base64", (_UPPER, _LOWER, _DIGITS + "+/")),
    ("base64url", (_UPPER, _LOWER, _DIGITS + "_-")),
)
_ENCODING_TYPE = (
    "array<struct<name: string, symbols: string, classes: array<int>, "
    "cells: array<int>, cell_shares: array<double>, same_2: double, same_3: double>>"
)
_VOWELS = "aeiouAEIOU"
# The L2 norm of four independent standard normal scores exceeds this with probability 1e-4.
_MAX_RANDOM_DEVIATION = 4.85

_CHAR_CLASSES = (_DIGITS, _UPPER, _LOWER, "+/_-")
_SYMBOLS = "".join(_CHAR_CLASSES)
# Approximate transition probabilities between character classes in words, names and paths.
# The last row is the initial distribution.
_CLASS_TRANSITION_PROBS = (
    (0.60, 0.13, 0.12, 0.15),
    (0.02, 0.32, 0.62, 0.04),
    (0.02, 0.10, 0.82, 0.06),
    (0.15, 0.20, 0.60, 0.05),
    (0.10, 0.30, 0.50, 0.10),
)
# In Latin script, each of these letters is about 0.87 times as frequent as the one before.
_LETTER_WEIGHTS = {
    letter: 0.87**rank for rank, letter in enumerate("eaitnorsludchmpgfbkvywzjxq")
}
_PRIOR_PAIRS = 50


def randomness_scores(token: Column) -> Column:
    """Return a struct (encoding, uniformity, balance, runs, serial), or null if no encoding matches.

    ``uniformity`` is a chi-squared test over individual symbols. ``balance`` is the same test over
    groups (digits, and the vowels and consonants of each case), which is needed for short strings.
    ``runs`` is a runs test on character classes, and ``serial`` tests lag-1 autocorrelation.
    """
    encodings = from_json(
        lit(json.dumps([_describe_encoding(*spec) for spec in ENCODINGS])),
        _ENCODING_TYPE,
    )
    matching = F.filter(
        encodings, lambda encoding: btrim(token, encoding["symbols"]) == ""
    )

    def score_token(encoding: Column) -> Column:
        symbols = encoding["symbols"]
        symbol_ids = transform(
            split(token, ""), lambda symbol: position(symbol, symbols) - 1
        )
        return when(
            encoding.isNotNull(),
            let(symbol_ids, lambda ids: _compute_scores(ids, encoding)),
        )

    return let(get(matching, 0), score_token)


def detect_encoding_index(token: Column) -> Column:
    """Return the index of the token's encoding in ``ENCODINGS``, or null if none matches."""
    conditions = (btrim(token, lit("".join(classes))) == "" for _, classes in ENCODINGS)
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    )


def may_be_random(scores: Column, length: Column, min_departure: float) -> Column:
    """Return false if the L2 norm of the scores exceeds both the chance and the text thresholds.

    Text is assumed to deviate from randomness by at least ``min_departure * sqrt(length)``.
    """
    sum_of_squares = sum(
        scores[name] ** 2 for name in ("uniformity", "balance", "runs", "serial")
    )
    return sqrt(sum_of_squares) <= greatest(
        min_departure * sqrt(length), lit(_MAX_RANDOM_DEVIATION)
    )


def encode_bigrams(token: Column) -> Column:
    """Encode each symbol and its predecessor (or a start marker) as an integer bigram id."""
    alphabet_size = len(_SYMBOLS)

    def to_bigram_ids(ids: Column) -> Column:
        return transform(
            ids,
            lambda symbol_id, i: coalesce(get(ids, i - 1), lit(alphabet_size))
            * alphabet_size
            + symbol_id,
        )

    symbol_ids = transform(
        split(token, ""), lambda symbol: position(symbol, lit(_SYMBOLS)) - 1
    )
    return let(symbol_ids, to_bigram_ids)


def compute_bigram_weights(
    bigram_counts: Iterable[tuple[int, int, int]] = (),
) -> Column:
    """Compute the log2 likelihood ratio of random strings to text, by encoding and bigram.

    ``bigram_counts`` holds (encoding, bigram, count) from the corpus's words. They contribute at
    most half of the text model, so word types that are rare in the corpus still score as text.
    """
    n_symbols = len(_SYMBOLS)
    counts = np.zeros((len(ENCODINGS), n_symbols + 1, n_symbols))
    for encoding, bigram, count in bigram_counts:
        counts[encoding].flat[bigram] = count
    weights = np.zeros_like(counts)
    for index, (_, classes) in enumerate(ENCODINGS):
        alphabet = "".join(classes)
        symbol_ids = [_SYMBOLS.index(symbol) for symbol in alphabet]
        prior = _compute_prior_transition_probs(alphabet)
        observed = counts[index][:, symbol_ids]
        posterior = (observed + _PRIOR_PAIRS * prior) / (
            observed.sum(axis=1, keepdims=True) + _PRIOR_PAIRS
        )
        weights[index][:, symbol_ids] = -np.log2(
            len(alphabet) * (prior + posterior) / 2
        )
    weights_by_encoding = weights.reshape(len(ENCODINGS), -1).round(2).tolist()
    return from_json(lit(json.dumps(weights_by_encoding)), "array<array<double>>")


def log_likelihood_ratio(token: Column, encoding: Column, weights: Column) -> Column:
    """Return the token's log2 likelihood ratio of random to text; see ``compute_bigram_weights``.

    Under the text model, a score of b bits or more has probability at most 2^-b, which is used as
    the p-value.
    """
    bigram_weights = transform(
        encode_bigrams(token), lambda bigram: weights[encoding][bigram]
    )
    return array_sum(bigram_weights, "double")


def _compute_prior_transition_probs(alphabet: str) -> np.ndarray:
    """Compute each alphabet symbol's prior probability in text, after any symbol or at the start."""
    class_by_symbol = {
        symbol: class_id
        for class_id, members in enumerate(_CHAR_CLASSES)
        for symbol in members
    }
    class_ids = [class_by_symbol[symbol] for symbol in alphabet]
    weights = np.array(
        [_LETTER_WEIGHTS.get(symbol.lower(), 1.0) for symbol in alphabet]
    )
    transitions = np.array(_CLASS_TRANSITION_PROBS)[[*class_by_symbol.values(), -1]][
        :, class_ids
    ]
    probs = transitions * weights / np.bincount(class_ids, weights)[class_ids]
    return probs / probs.sum(axis=1, keepdims=True)


def _describe_encoding(name: str, classes: tuple[str, ...]) -> dict:
    symbols = "".join(classes)
    class_ids = [class_id for class_id, members in enumerate(classes) for _ in members]
    groups = [
        (class_id, symbol in _VOWELS) for class_id, symbol in zip(class_ids, symbols)
    ]
    cells = sorted(set(groups))
    class_probs = [len(members) / len(symbols) for members in classes]
    return {
        "name": name,
        "symbols": symbols,
        "classes": class_ids,
        "cells": [cells.index(group) for group in groups],
        "cell_shares": [groups.count(cell) / len(symbols) for cell in cells],
        "same_2": sum(prob**2 for prob in class_probs),
        "same_3": sum(prob**3 for prob in class_probs),
    }


def _compute_scores(symbol_ids: Column, encoding: Column) -> Column:
    length = size(symbol_ids)
    alphabet_size = F.length(encoding["symbols"])

    def sum_adjacent_pairs(series: Column, func) -> Column:
        terms = zip_with(
            F.slice(series, 1, length - 1), F.slice(series, 2, length - 1), func
        )
        return array_sum(terms, "double")

    classes = encoding["classes"]
    p_same_2 = encoding["same_2"]
    p_same_3 = encoding["same_3"]
    class_changes = sum_adjacent_pairs(
        symbol_ids, lambda a, b: (classes[a] != classes[b]).cast("int")
    )
    runs_variance = (length - 1) * p_same_2 * (1 - p_same_2) + 2 * (length - 2) * (
        p_same_3 - p_same_2**2
    )

    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = sum_adjacent_pairs(
        symbol_ids, lambda a, b: (a - mean) * (b - mean)
    )

    cells = transform(symbol_ids, lambda symbol_id: encoding["cells"][symbol_id])
    return struct(
        encoding["name"].alias("encoding"),
        _chi_squared(symbol_ids, array_repeat(1 / alphabet_size, alphabet_size)).alias(
            "uniformity"
        ),
        let(
            cells,
            lambda observations: _chi_squared(observations, encoding["cell_shares"]),
        ).alias("balance"),
        ((class_changes - (length - 1) * (1 - p_same_2)) / sqrt(runs_variance)).alias(
            "runs"
        ),
        (sum_of_products / (variance * sqrt(length - 1))).alias("serial"),
    )


def _chi_squared(observations: Column, expected_probs: Column) -> Column:
    """Return Pearson's chi-squared statistic as a z-score, using the Wilson-Hilferty transform."""

    def compute_term(prob: Column, cell: Column) -> Column:
        expected = prob * size(observations)
        return (
            size(F.filter(observations, lambda x: x == cell)) - expected
        ) ** 2 / expected

    dof = size(expected_probs) - 1
    variance = 2 / (9 * dof)
    statistic = array_sum(transform(expected_probs, compute_term), "double")
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
