"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from riskgrove.forest.store import ModelStore
from riskgrove.operators.messages import (
    encode_predictions,
    labelled_results,
    valid_inputs,
)
from riskgrove.operators.ordering import with_previous
from riskgrove.operators.records import is_labelled
from riskgrove.operators.splitting import stratified_split
from riskgrove.plans import named_queries
from riskgrove.sources.tables import read_table
from riskgrove.spec import CLINICAL


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_on_decoded_fields_do_not_repeat_parsing(
    spark, awkward_folder, plan_of
):
    results_df = labelled_results(
        read_table(spark, awkward_folder, "prediction_messages"), CLINICAL
    )
    plan = plan_of(results_df.filter("probability > 0.2").select("actual"))
    assert plan.count('concat({"items-') == 1
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_message_scoring_avoids_shuffle_and_traverses_trees_once(
    spark, awkward_folder, plan_of
):
    inputs_df = valid_inputs(
        read_table(spark, awkward_folder, "record_messages"), CLINICAL
    )
    forest = ModelStore(spark, awkward_folder).current().forest
    plan = plan_of(encode_predictions(forest.score(inputs_df), CLINICAL))
    assert "Exchange" not in plan
    assert plan.count("leaf_sums(") == 1


def test_stratified_split_avoids_shuffle_and_pushes_down_filter(
    spark, awkward_folder, plan_of
):
    labelled_df = read_table(spark, awkward_folder, "clinical_records").filter(
        is_labelled(CLINICAL)
    )
    plan = plan_of(stratified_split(labelled_df, "death_event", ["record_id"]))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*In\(death_event", plan)


def test_with_previous_does_not_shuffle_derived_value(spark, tiny_slices, plan_of):
    df = spark.range(40).selectExpr(
        "id", "nullif(id % 2, 0) AS key", "nullif(id % 5, 0) AS n"
    )
    lagged_df = with_previous(df, "before", F.hex("n"), ["id"], ["key"])
    shuffle_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*_own#.*)", plan_of(lagged_df)
    )
    assert len(shuffle_inputs) == 2 and not re.search(
        r"(before|_w\d+)#", "".join(shuffle_inputs)
    )
    previous_values = {
        n: [str(m % 5) for m in range(n % 2, n, 2) if m % 5] for n in range(40)
    }
    expected = {
        n: values[-1] if values else None for n, values in previous_values.items()
    }
    assert dict(lagged_df.select("id", "before").collect()) == expected


@pytest.mark.parametrize(
    "name, pattern",
    {
        "training_vectors": r"PushedFilters: .*LessThan\(age,Infinity\)",
        "recent_results_per_key": r"row_number\(\), 50, Partial",
        "top_risk_keys": r"(?s)TakeOrderedAndProject.*partial_max",
        "reader_lag": r"ReadSchema: struct<partition_id:\w+,msg_offset:\w+,sent_at:\w+>",
    }.items(),
)
def test_data_is_reduced_before_shuffle(spark, awkward_folder, plan_of, name, pattern):
    assert re.search(pattern, plan_of(named_queries()[name](spark, awkward_folder)))
