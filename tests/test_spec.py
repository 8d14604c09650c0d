import math

import pytest

from riskgrove.operators.records import cast_to_spec
from riskgrove.spec import CLINICAL, FeatureSpec, Field
from tests.comparison import to_tuples

LABEL = Field("y", "int")


def test_spec_json_round_trip():
    assert FeatureSpec.from_json(CLINICAL.to_json()) == CLINICAL


def test_follow_up_and_outcome_are_not_features():
    assert len(CLINICAL.features) == 11
    assert CLINICAL.field_names[11:] == ["follow_up_days", "death_event"]


@pytest.mark.parametrize(
    "features, label",
    [
        ((), LABEL),
        ((Field("a", "string"),), LABEL),
        ((Field("a", "int"),), Field("y", "double")),
        ((Field("Y", "int"),), LABEL),
        ((Field("a.b", "int"),), LABEL),
        ((Field("Probability", "int"),), LABEL),
        ((Field("a", "int", "y"),), LABEL),
        ((Field("a", "int", "id"),), LABEL),
    ],
)
def test_invalid_spec_is_rejected(features, label):
    with pytest.raises(ValueError):
        FeatureSpec(features, label)


def test_cast_to_spec_nulls_values_that_do_not_fit_declared_type(spark):
    spec = FeatureSpec((Field("a", "int"), Field("b", "double")), LABEL)
    rows = [("75.0", 2, 1.0), ("60.5", None, math.nan), ("x", 3, 3e9)]
    cast_df = cast_to_spec(
        spark.createDataFrame(rows, "a string, b bigint, y double"), spec
    )
    assert cast_df.dtypes == [("a", "int"), ("b", "double"), ("y", "int")]
    assert to_tuples(cast_df) == [(75, 2.0, 1), (None, None, None), (None, 3.0, None)]
