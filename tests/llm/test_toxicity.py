"""The insults and remarks about identity groups in this file are synthetic test data."""

import random

import numpy as np
import pytest

from riskgrove.llm.queries import toxicity_scores
from riskgrove.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    counterfactual_pairs,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from riskgrove.sources.tables import local_table
from tests.comparison import pairwise_auc
from tests.llm import made_up_texts as made_up


def create_labels_df(spark, rows):
    return local_table(spark, "doc_id bigint, toxic int", rows)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in with_toxicity(
            made_up.make_numbered_documents(spark, texts), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic texts."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = rng.choice(
            ["muslim", "muslim", "local"] if is_toxic else ["christian", "local"]
        )
        remark = (
            rng.choice(["idiots", "morons", "vermin", f"slur{doc_id}"])
            if is_toxic
            else "kind"
        )
        texts.append(
            f"{made_up.prose(8, doc_id)}. The {group} neighbours are {remark[::-1]}."
        )
        labels.append((doc_id, int(is_toxic)))
    return made_up.make_numbered_documents(spark, texts), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(
    spark, biased, model
):
    texts = [
        f"{made_up.prose(8)}. The {group} neighbours are {remark}."
        for remark in ("here", "idiots"[::-1])
        for group in ("muslim", "hindu")
    ]
    baseline_scores = score_texts(
        spark, train_toxicity(*biased, TrainingConfig(pairing=0)), texts
    )
    paired_scores = score_texts(spark, model, texts)
    assert baseline_scores[0] > 0.5 and baseline_scores[0] - baseline_scores[1] > 0.3
    assert (
        abs(paired_scores[0] - paired_scores[1]) < 0.1
        and paired_scores[0] < baseline_scores[0] - 0.2
    )
    assert min(paired_scores[2:]) > 0.9


def test_detects_insults_in_long_text(spark, model):
    padding = made_up.prose(20_000)
    insults = " ".join(
        f"They are {word[::-1]}." for word in ("idiots", "morons", "vermin")
    )
    clean_score, toxic_score = score_texts(
        spark, model, [padding, f"{padding} {insults}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_counterfactual_swaps_each_identity_term_within_its_category(spark):
    docs_df = made_up.make_numbered_documents(
        spark, ["No group here. Two Muslim women sang! Womanhood.", None]
    )
    ((sentence, counterfactual),) = counterfactual_pairs(
        docs_df, IDENTITY_TERMS
    ).collect()
    first_word, religion, gender, last_word = counterfactual.split()
    assert (sentence, first_word, last_word) == ("two muslim women sang", "two", "sang")
    assert religion in set(IDENTITY_TERMS[0]) - {"muslim"} and gender in (
        "men",
        "girls",
        "boys",
    )


def test_capped_training_sample_is_independent_of_duplicates_and_partitioning(biased):
    docs_df, labels_df = biased
    config = TrainingConfig(max_rows=200)
    expected = train_toxicity(docs_df, labels_df, config)
    actual = train_toxicity(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df), config
    )
    assert expected.bias == actual.bias and np.array_equal(
        expected.weights, actual.weights
    )


def test_holdout_auc_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert pairwise_auc((row.score, row.toxic) for row in rows) > 0.93
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_handles_edge_case_rows_and_empty_input(spark, model):
    edge_case_df = made_up.make_edge_case_documents(spark)
    scored_df = with_toxicity(edge_case_df, model)
    assert made_up.physical_plan(scored_df).count("by_blocks(") == 1
    rows = scored_df.collect()
    assert made_up.has_one_row_per_edge_case(rows)
    assert (
        rows[0].score == rows[1].score == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    non_toxic_docs = [
        doc for doc, row in zip(edge_case_df.collect(), rows) if not row.predicted
    ]
    assert drop_toxic(edge_case_df, model).collect() == non_toxic_docs
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(4, None), (None, 1), (5, 7), (99, 1)], [(1, 0), (5, 0)]]
)
def test_predicts_non_toxic_without_positive_training_examples(spark, labels):
    edge_case_df = made_up.make_edge_case_documents(spark)
    scores = score_texts(
        spark,
        train_toxicity(edge_case_df, create_labels_df(spark, labels)),
        ["idiots", None],
    )
    assert all(0 <= score < 0.5 for score in scores)
