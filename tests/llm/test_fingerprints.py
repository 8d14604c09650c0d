import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright

from riskgrove.llm import fingerprints
from riskgrove.llm.fingerprints import (
    IMatchSettings,
    build_lexicon,
    fingerprint_documents,
    fingerprint_to_hex,
    estimate_jaccard_similarity,
)
from tests.llm import made_up_texts as made_up

MID_IDF_IMATCH = IMatchSettings(min_idf=math.log(2), max_idf=math.log(20))
ALL_TERMS_IMATCH = IMatchSettings(min_idf=0, max_idf=math.inf)
CORPUS = [made_up.prose(150, seed) for seed in range(60)]


def fingerprints_by_id(docs, lexicon, settings):
    return dict(fingerprint_documents(docs, lexicon, settings).collect())


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(made_up.make_numbered_documents(spark, CORPUS), MID_IDF_IMATCH)


@pytest.fixture(scope="module")
def lexicon_words():
    doc_frequencies = Counter(word for text in CORPUS for word in set(text.split()))
    return {word for word, count in doc_frequencies.items() if 3 <= count <= 30}


def test_lexicon_contains_terms_within_inclusive_idf_range(
    spark, lexicon, lexicon_words
):
    expected = made_up.make_numbered_documents(spark, lexicon_words).select(
        F.hash("text")
    )
    assert sorted(lexicon.collect()) == sorted(expected.collect())


def test_signatures_match_iff_lexicon_terms_match(spark, lexicon, lexicon_words):
    words = CORPUS[0].split()
    lexicon_term = next(word for word in words if word in lexicon_words)
    variants = [
        ", ".join(reversed(words)).upper(),
        f"{CORPUS[0]} unheardof {CORPUS[0]}",
        " ".join(word for word in words if word in lexicon_words),
        " ".join(word for word in words if word != lexicon_term),
    ]
    texts = CORPUS[:10] + variants
    actual = fingerprints_by_id(
        made_up.make_numbered_documents(spark, texts), lexicon, MID_IDF_IMATCH
    )
    terms = [
        set(text.lower().replace(",", "").split()) & lexicon_words for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert (actual[a] == actual[b]) == (terms[a] == terms[b])
        assert (actual[a].signatures[0] == actual[b].signatures[0]) == (
            terms[a] == terms[b]
        )


def test_random_subset_signatures_tolerate_a_removed_term(
    spark, lexicon, lexicon_words
):
    def remove_one_term(text):
        removed_term = min(set(text.split()) & lexicon_words)
        return " ".join(word for word in text.split() if word != removed_term)

    actual = fingerprints_by_id(
        made_up.make_numbered_documents(
            spark, [*CORPUS, *map(remove_one_term, CORPUS)]
        ),
        lexicon,
        MID_IDF_IMATCH,
    )

    def shares_signature(a, b):
        return any(
            x == y != 0 for x, y in zip(actual[a].signatures, actual[b].signatures)
        )

    assert sum(shares_signature(doc_id, doc_id + 60) for doc_id in range(60)) >= 45
    assert not any(shares_signature(a, b) for a, b in combinations(range(60), 2))


@pytest.mark.parametrize("copies, edits", [(300, 0), (300, 1), (300, 15), (2400, 1)])
def test_default_idf_range_retains_terms_of_large_duplicate_cluster(
    spark, copies, edits
):
    rng = random.Random(0)
    words = made_up.prose(200, seed=-1000).split()

    def make_edited_copy(copy_id):
        positions = rng.sample(range(len(words)), edits)
        return " ".join(
            f"new{copy_id}x{pos}" if pos in positions else w
            for pos, w in enumerate(words)
        )

    unrelated = [made_up.prose(200, seed) for seed in range(600)]
    lexicon = build_lexicon(
        made_up.make_numbered_documents(
            spark, [*unrelated, *map(make_edited_copy, range(copies))]
        )
    )
    extended_copies = [
        " ".join([*words, max(text.split(), key=len)]) for text in unrelated[:50]
    ]
    half_overlap = " ".join(words[:100] + unrelated[0].split()[:100])
    query_docs = made_up.make_numbered_documents(
        spark, [" ".join(words), half_overlap, *extended_copies, *unrelated[:50]]
    )
    fingerprinted = fingerprint_documents(query_docs, lexicon)
    pairs = fingerprinted.crossJoin(
        fingerprinted.filter("doc_id = 0").select(col("fingerprint").alias("own"))
    )
    rows = sorted(
        pairs.withColumn(
            "near", estimate_jaccard_similarity(col("own"), col("fingerprint"))
        ).collect()
    )
    shares_signature = [
        any(a == b != 0 for a, b in zip(row.own.signatures, row.fingerprint.signatures))
        for row in rows
    ]
    assert sum(shares_signature[2:52]) >= 40 and not any(shares_signature[52:])
    assert np.mean([row.near for row in rows[2:52]]) > 0.9 and rows[1].near > 0
    assert np.mean([row.near for row in rows[52:]]) < 0.03


def test_jaccard_estimate_is_accurate_across_document_lengths(spark):
    rng, rows = random.Random(0), []
    cases = [
        (size, similarity) for size in (40, 200) for similarity in (0.0, 0.3, 0.7, 1.0)
    ]
    for pair_id, (size, similarity) in enumerate(cases * 25):
        words = [f"w{rng.getrandbits(40)}" for _ in range(size)]
        n_exclusive = round(size * (1 - similarity) / 2)
        rows += enumerate(
            [" ".join(words[n_exclusive:]), " ".join(words[: size - n_exclusive])],
            2 * pair_id,
        )
    docs = made_up.make_documents(spark, rows)
    fingerprinted = fingerprint_documents(
        docs, build_lexicon(docs, ALL_TERMS_IMATCH), ALL_TERMS_IMATCH
    )
    pair_col = collect_list("fingerprint")
    pairs = fingerprinted.groupBy(shiftright("doc_id", 1)).agg(
        estimate_jaccard_similarity(pair_col[0], pair_col[1])
    )
    estimates = np.reshape(
        [estimate for _, estimate in sorted(pairs.collect())], (25, len(cases))
    )
    assert estimates.mean(axis=0) == pytest.approx(
        [similarity for _, similarity in cases], abs=0.1
    )


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon, monkeypatch
):
    docs = made_up.make_numbered_documents(spark, CORPUS)
    expected = fingerprints_by_id(docs, lexicon, MID_IDF_IMATCH)
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert fingerprints_by_id(docs.repartition(3), lexicon, MID_IDF_IMATCH) == expected


def test_fingerprinting_does_not_shuffle(spark, lexicon, tmp_path):
    made_up.make_numbered_documents(spark, CORPUS).write.parquet(str(tmp_path / "docs"))
    fingerprinted = fingerprint_documents(
        spark.read.parquet(str(tmp_path / "docs")), lexicon, MID_IDF_IMATCH
    )
    plan = made_up.physical_plan(fingerprinted)
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all(") == 1


@pytest.mark.parametrize("kept", ["true", "false"])
def test_inlined_and_joined_lexicons_agree_on_edge_cases(
    spark, lexicon, monkeypatch, kept
):
    def collect_fingerprints():
        docs = made_up.make_edge_case_documents(spark).repartition(2)
        fingerprinted = fingerprint_documents(
            docs, lexicon.filter(kept), MID_IDF_IMATCH
        )
        return fingerprinted.dtypes, Counter(map(str, fingerprinted.collect()))

    inlined_result = collect_fingerprints()
    monkeypatch.setattr(fingerprints, "MAX_LISTED_TERMS", -1)
    assert collect_fingerprints() == inlined_result


def test_duplicate_rows_across_partitions_are_preserved_with_same_fingerprint(
    spark, lexicon
):
    docs = made_up.make_documents(spark, [(None, CORPUS[0])] * 60).repartition(6)
    fingerprinted = fingerprint_documents(docs, lexicon, MID_IDF_IMATCH)
    counts = Counter(
        fingerprinted.select(fingerprint_to_hex(col("fingerprint"))).collect()
    )
    assert list(counts.values()) == [60]


def test_handles_edge_cases(spark, lexicon):
    fingerprinted = fingerprint_documents(
        made_up.make_edge_case_documents(spark), lexicon, MID_IDF_IMATCH
    )
    assert not made_up.uses_python_workers(fingerprinted)
    rows = fingerprinted.withColumn(
        "fingerprint", fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert made_up.has_one_row_per_edge_case(rows)
    assert {row.codes for row in rows} == {"extra"}
    assert sorted(Counter(row.fingerprint for row in rows).values()) == [
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    assert len({len(row.fingerprint) for row in rows}) == 1


def test_handles_empty_input(spark):
    empty_docs = made_up.make_documents(spark, [])
    assert fingerprint_documents(empty_docs, build_lexicon(empty_docs)).collect() == []
