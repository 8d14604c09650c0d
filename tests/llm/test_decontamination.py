import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgrove.llm.decontamination import (
    EditMatchSettings,
    drop_contaminated,
    with_contamination,
)
from riskgrove.llm.kernels.edit_matching import ItemMatcher, find_best_match_end
from riskgrove.llm.queries import benchmark_contamination
from riskgrove.sources.tables import local_table
from tests.comparison import to_tuples
from tests.llm import made_up_texts as made_up

# Synthetic benchmark items.
QUESTION = "Which planet of the solar system has the most moons, and why is that?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "太阳系中哪颗行星的卫星最多"),
    (3, "Yes"),
    (4, None),
    (5, ""),
]


def create_benchmark_df(spark, items):
    return local_table(spark, "item_id bigint, text string", items)


def reference_best_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("edit_share", [0, 0.1, 0.25, 0.5])
def test_item_matcher_agrees_with_brute_force(edit_share):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=rng.randint(5, 24)) for _ in range(15)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdef", k=rng.randrange(2)
            )
        noise = [rng.choices("abcdef", k=rng.randrange(12)) for _ in range(2)]
        texts.append(noise[0] + words + noise[1])

    benchmark = pa.table({"item_id": range(len(items)), "text": map(" ".join, items)})
    actual = ItemMatcher(benchmark, edit_share, 5)(
        pa.array(map(" ".join, texts))
    ).to_pylist()
    for words, matches in zip(texts, actual):
        distances = {
            i: reference_best_match(item, words)[0] for i, item in enumerate(items)
        }
        expected = {
            i: d for i, d in distances.items() if d <= len(items[i]) * edit_share
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected
        for item_id, distance, start, end in map(dict.values, matches):
            matched_words = " ".join(words)[start:end].split()
            assert reference_best_match(items[item_id], matched_words)[0] == distance


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matching_tolerates_case_punctuation_and_edits(spark, block_bytes):
    edited = "WHICH planet -- of our solar system\nhas most moons!! and why is that"
    prefix = "🙂 " + made_up.prose(90_000) + " "
    texts = [
        prefix + edited + "?",
        "问：太阳系里哪颗行星的卫星最多？",
        "Yes",
        QUESTION[:40],
    ]
    docs = made_up.make_numbered_documents(spark, texts)
    match_settings = EditMatchSettings(block_bytes=block_bytes)
    actual = sorted(
        with_contamination(
            docs, create_benchmark_df(spark, BENCHMARK_ITEMS), match_settings
        ).collect()
    )
    assert [list(map(tuple, row.matches)) for row in actual] == [
        [(1, 2, len(prefix), len(prefix + edited))],
        [(2, 1, 2, 15)],
        [(3, 0, 0, 3)],
        [],
    ]
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS), match_settings
    )
    assert sorted(to_tuples(clean_docs)) == [(2, texts[2]), (3, texts[3])]


def test_short_items_match_only_without_edits_and_do_not_drop_documents(spark):
    # Synthetic items; a short item and a long item share an ID.
    benchmark = create_benchmark_df(
        spark, [(1, "Name the red planet"), (1, QUESTION), (None, "Mars")]
    )
    texts = [
        "So: NAME the red planet! Mars, Mars.",
        "name the blue planet",
        QUESTION,
        "Marsh",
    ]
    docs = made_up.make_numbered_documents(spark, texts)
    actual = sorted(with_contamination(docs, benchmark).collect())
    assert [(list(map(tuple, row.matches)), row.contaminated) for row in actual] == [
        ([(None, 0, 25, 29), (1, 0, 4, 23)], False),
        ([], False),
        ([(1, 0, 0, len(QUESTION) - 1)], True),
        ([], False),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [0, 1, 3]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"

    def read_normalised_texts(table_name):
        rows = to_tuples(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))
        return {row[0]: " ".join(re.findall(r"\w+", row[1].lower())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    texts = read_normalised_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = benchmark_contamination(spark, data_dir).select("doc_id", "contaminated")
    assert dict(actual.collect()) == expected and any(expected.values())


def test_handles_edge_cases_and_empty_input(spark):
    docs = made_up.make_edge_case_documents(spark)
    items = [*BENCHMARK_ITEMS, (None, made_up.EDGE_CASE_ROWS[4][1])]
    rows = with_contamination(docs, create_benchmark_df(spark, items)).collect()
    assert made_up.has_one_row_per_edge_case(rows)
    assert [i for i, row in enumerate(rows) if row.contaminated] == [4, 5]
    assert (
        drop_contaminated(docs, create_benchmark_df(spark, [])).collect()
        == docs.collect()
    )
    assert (
        with_contamination(
            docs.limit(0), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
