"""Synthetic documents for tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskgrove.sources.tables import local_table

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aiou"]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    row rows terms term code codes place fingerprint text_hash id_hash root bucket mask count
    n_bytes n_tokens over_limit ids start length offset window sequence_id step_id matches
    contaminated n_replaced spans known candidates score predicted toxic margin language lot
    passage host path rule verdict template segments is_bad task _hash _salt
""".split()


def prose(words: int, seed: int = 0) -> str:
    """Generate a text of pseudo-words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose(120_000, seed=4)),
    (5, prose(30, seed=5)),
    (5, prose(30, seed=5)),
    (5, prose(30, seed=6)),
    (None, prose(30, seed=7)),
    (-8, "Ünï 世界 🙂\u00a0ΟΔΟΣ İx e\u0301\x00"),
]


def make_documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return local_table(spark, "doc_id bigint, text string", rows)


def make_numbered_documents(spark, texts) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd. name"]}
    )


def make_edge_case_documents(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def has_one_row_per_edge_case(rows) -> bool:
    return Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
