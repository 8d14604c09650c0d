"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskgrove.llm.queries import secret_spans
from riskgrove.llm.randomness import ENCODINGS, randomness_scores
from riskgrove.llm.secret_scan import benjamini_hochberg_thresholds, scan_secrets
from tests.comparison import to_tuples
from tests.llm import made_up_texts as made_up

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE62 = string.digits + string.ascii_letters
NON_RANDOM_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getElementsByClassName",
    "AbstractSingletonProxyFactoryBean",
    "MAX_RETRY_COUNT_BEFORE_FAILURE",
    "/usr/share/doc/python3/changelog",
    "ten-things-to-know-about-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7Xy7",
    "-" * 80,
]
NAME_PARTS = """
    get set max buffer index query json file path value key cache node list update factory job
    window row block size check type map view http client sync byte lock write stream utf8 v2
""".split()


def find_pattern_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_span_digests_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "password",
        "API_key",
        "ſecret",
        "Token",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
        "AKIA",
    ]
    parts += ["0123abcd", "0123abcd", "Q7Q7Q7Q7", "token='", "secret="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(600)]
    made_up.make_numbered_documents(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert all(sum(row[column] for row in rows) > 0 for column in (1, 2, 3))
    for text, row in zip(texts, rows, strict=True):
        spans = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == spans


def test_random_string_scores_are_standard_normal_for_each_encoding(spark):
    rng = random.Random(0)
    samples = [
        (n, "".join(rng.choices("".join(c), k=120)))
        for n, c in ENCODINGS
        for _ in range(150)
    ]
    docs_df = made_up.make_numbered_documents(spark, [token for _, token in samples])
    rows = to_tuples(
        docs_df.select(randomness_scores(col("text")).alias("s")).select("s.*")
    )
    assert (
        np.mean([row[0] == encoding for row, (encoding, _) in zip(rows, samples)])
        > 0.98
    )
    scores = np.reshape([row[1:] for row in rows], (len(ENCODINGS), 150, 4))
    assert scores.mean(axis=1) == pytest.approx(0, abs=0.3)
    assert scores.std(axis=1) == pytest.approx(1, abs=0.25)


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(0)
    keys = ["".join(rng.choices(BASE62, k=rng.choice([40, 64]))) for _ in range(100)]
    words = NON_RANDOM_STRINGS + [
        made_up.prose(12, seed).replace(" ", "") for seed in range(100)
    ]
    docs_df = made_up.make_numbered_documents(
        spark, [f"é {token}." for token in keys + words]
    )
    rows = sorted(scan_secrets(docs_df).collect())
    detected = [
        row.spans == [("random", 2, 2 + len(key))] for key, row in zip(keys, rows)
    ]
    assert sum(detected) >= 95
    assert [word for word, row in zip(words, rows[len(keys) :]) if row.spans] == []


@pytest.mark.parametrize("copies", [0, 5000])
def test_detects_short_keys_among_100x_more_identifiers(spark, copies):
    rng = random.Random(0)
    lengths = (20, 24, 28, 32, 40)

    def generate_identifier(length):
        parts = rng.choices(NAME_PARTS, k=20)
        variants = [sep.join(parts) for sep in ("", "/", "_")] + [
            "".join(map(str.title, parts))
        ]
        return rng.choice(variants)[:length]

    keys = [
        "".join(rng.choices(BASE62, k=length)) for length in lengths for _ in range(30)
    ]
    identifiers = [
        generate_identifier(length) for length in lengths for _ in range(3000)
    ]
    tokens = keys + identifiers + ["getElementsByClassName"] * copies
    rows = (
        scan_secrets(made_up.make_numbered_documents(spark, tokens))
        .filter("size(spans) > 0")
        .collect()
    )
    detected = {tokens[row.doc_id] for row in rows}
    for length in lengths:
        assert sum(len(key) == length for key in detected & set(keys)) >= 27
    assert len(detected - set(keys)) <= 0.05 * len(detected)


def test_computes_benjamini_hochberg_threshold_per_length_bucket():
    # Levels 8, 40 and 80 correspond to p-values of 1/2, 1/32 and 1/1024.
    histogram = [
        (0, 8, 900),
        (0, 40, 50),
        (0, 80, 50),
        (1, 8, 10),
        (1, 40, 90),
        (2, 8, 5),
    ]
    strict_threshold, lenient_threshold, no_signal_threshold, *_ = (
        benjamini_hochberg_thresholds(histogram, 0.05)
    )
    assert (
        40 < strict_threshold <= 80
        and 8 < lenient_threshold <= 40
        and no_signal_threshold > 80
    )


def test_detects_all_secrets_in_long_text(spark):
    text = "token=0123456789abcdef " * 20_000
    (row,) = scan_secrets(made_up.make_numbered_documents(spark, [text])).collect()
    assert row.spans == find_pattern_spans(text)


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_secrets(made_up.make_edge_case_documents(spark))
    assert not made_up.uses_python_workers(scanned_df)
    rows = scanned_df.collect()
    assert made_up.has_one_row_per_edge_case(rows) and not any(
        row.spans for row in rows
    )
    assert scan_secrets(made_up.make_documents(spark, [])).collect() == []
