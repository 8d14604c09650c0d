import numpy as np
import pytest

from riskgrove.llm import language_id
from riskgrove.llm.language_id import train_dictionaries, with_language
from riskgrove.llm.queries import languages
from riskgrove.sources.tables import local_table
from tests.llm import made_up_texts as made_up

CYRILLIC_TRANSLATION = str.maketrans("bdgklmnprstvaiou", "бдгклмнпрствайоу")
SHIFTED_TRANSLATION = str.maketrans("bdgklmnprstvaiou", "cfhjqwxzeyaiobdg")
# Text generators for synthetic languages.
TEXT_GENERATORS = {
    "plain": made_up.prose,
    "shifted": lambda *args: made_up.prose(*args).translate(SHIFTED_TRANSLATION),
    "cyrillic": lambda *args: made_up.prose(*args).translate(CYRILLIC_TRANSLATION),
}


def create_labelled_df(spark, rows):
    return local_table(spark, "doc_id bigint, text string, lang string", rows)


def classify_texts(spark, dictionaries, texts):
    return with_language(
        made_up.make_numbered_documents(spark, texts), dictionaries
    ).collect()


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (i, generate_text(200, i), lang)
        for lang, generate_text in TEXT_GENERATORS.items()
        for i in range(30)
    ]
    invalid_rows = [(1, None, "none"), (2, "12 + 3", "none"), (None, "words", None)]
    return made_up.with_conflicting_columns(
        create_labelled_df(spark, rows + rows[:5] + invalid_rows)
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def test_dictionaries_are_bounded_and_independent_of_partitioning(examples):
    small_dictionaries = train_dictionaries(examples, passages=20)
    assert small_dictionaries == train_dictionaries(
        examples.orderBy("text").repartition(3), passages=20
    )
    assert list(small_dictionaries) == sorted(TEXT_GENERATORS)
    assert all(
        len(d.decode()) <= 20 * (language_id.PASSAGE_CHARS + 1)
        for d in small_dictionaries.values()
    )


def test_classification_uses_full_text_and_ignores_case(spark, dictionaries):
    texts = [
        generate_text(40, 99).upper().replace(" ", "!! ")
        for generate_text in TEXT_GENERATORS.values()
    ]
    texts.append(
        TEXT_GENERATORS["plain"](3_000, 99)
        + " "
        + TEXT_GENERATORS["shifted"](30_000, 99)
    )
    rows = classify_texts(spark, dictionaries, texts)
    assert [row.language for row in rows] == [*TEXT_GENERATORS, "shifted"]
    assert all(0.3 < row.score <= 1 for row in rows)


def test_low_margin_is_undetermined_and_ties_resolve_to_first_language(
    spark, dictionaries
):
    identical_dictionaries = {
        "first": dictionaries["plain"],
        "second": dictionaries["plain"],
    }
    (row,) = classify_texts(spark, identical_dictionaries, [made_up.prose(50)])
    assert (row.closest_language, row.margin, row.score, row.language) == (
        "first",
        0,
        0,
        "und",
    )


def test_predicts_language_of_holdout_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        languages(spark, data_dir).filter("held_out").join(labels, "doc_id").collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )


def test_handles_edge_cases_and_empty_input(spark, dictionaries):
    classified = with_language(made_up.make_edge_case_documents(spark), dictionaries)
    assert made_up.physical_plan(classified).count("by_blocks(") == 1
    rows = classified.collect()
    assert made_up.has_one_row_per_edge_case(rows)
    assert [(row.closest_language, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert {row.language for row in rows[3:8]} == {"plain"}
    assert rows[8].closest_language in TEXT_GENERATORS
    assert classify_texts(spark, dictionaries, []) == []


def test_handles_one_or_zero_languages(spark, dictionaries):
    (single_language_row,) = classify_texts(
        spark, {"plain": dictionaries["plain"]}, ["ba"]
    )
    (no_language_row,) = classify_texts(
        spark, train_dictionaries(create_labelled_df(spark, [])), ["ba"]
    )
    assert (single_language_row.language, single_language_row.margin) == ("plain", 1)
    assert (no_language_row.closest_language, no_language_row.score) == ("und", 0)
