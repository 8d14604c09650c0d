"""The record spec, which is the single source of truth for table, CSV and JSON schemas."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

NUMERIC_TYPES = ("int", "double")

# Columns that jobs add to records. A source field with one of these names must be renamed.
RESERVED_NAMES = frozenset("""
    actual copy_no file_name fold_no id is_corrupt label line_text model_id msg_key msg_offset
    msg_value partition_id place predicted probability reason reject_reason sent_at split status
    value
    """.split())


@dataclass(frozen=True)
class Field:
    """A typed column. ``wire_name`` is its name in CSV headers and JSON, defaulting to ``name``."""

    name: str
    type: str
    wire_name: str = ""

    def __post_init__(self) -> None:
        if not self.wire_name:
            object.__setattr__(self, "wire_name", self.name)


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered features of a record, its binary label and the names used in its messages.

    ``passthrough`` fields are kept with the record but are never used as model inputs.
    """

    features: tuple[Field, ...]
    label: Field
    passthrough: tuple[Field, ...] = ()
    id_column: str = "record_id"
    key_prefix: str = "record_"
    predicted_name: str = "predicted"
    probability_name: str = "probability"
    actual_name: str = "actual"

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a spec needs at least one feature")
        for field in self.fields:
            if field.type not in NUMERIC_TYPES:
                raise ValueError(
                    f"{field.name} must be int or double, not {field.type}"
                )
            if (
                field.name.lower() != column_name_for(field.name)
                or field.name == self.id_column
            ):
                raise ValueError(
                    f"{field.name!r} cannot name a column; make it the wire_name"
                )
        if self.label.type != "int":
            raise ValueError("the label must be an int field")
        message_schemas = (self.fields, self.result_fields)
        for names in (
            self.field_names,
            *([f.wire_name for f in fields] for fields in message_schemas),
        ):
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(f"field names must differ by more than case: {names}")

    @property
    def fields(self) -> tuple[Field, ...]:
        """All fields, in the order used by CSV files and input messages."""
        return (*self.features, *self.passthrough, self.label)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def feature_names(self) -> list[str]:
        return [field.name for field in self.features]

    @property
    def result_fields(self) -> tuple[Field, ...]:
        """The fields of a prediction message, in order."""
        return (
            Field("id", "string"),
            *self.features,
            *self.passthrough,
            Field("predicted", "int", self.predicted_name),
            Field("probability", "double", self.probability_name),
            Field("actual", "int", self.actual_name),
        )

    @property
    def published_names(self) -> dict[str, str]:
        """Wire names of ``predicted``, ``probability`` and ``actual`` in prediction messages."""
        return {field.name: field.wire_name for field in self.result_fields[-3:]}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        values = json.loads(text)
        values["label"] = Field(**values["label"])
        for group in ("features", "passthrough"):
            values[group] = tuple(Field(**field) for field in values.get(group, ()))
        return cls(**values)


def column_name_for(wire_name: str) -> str:
    """Sanitize a wire name into a column name that needs no quoting and is not reserved."""
    name = re.sub(r"\W", "_", wire_name.lower(), flags=re.ASCII)
    return (
        name if name[:1].isalpha() and name not in RESERVED_NAMES else f"field_{name}"
    )


def schema_of(fields: Iterable[Field]) -> str:
    """Return the DDL schema string for the given fields."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


# The columns of a clinical record and the field names used in its files and messages.
# Follow-up time is not a feature because a short follow-up reveals the outcome (target leakage).
CLINICAL = FeatureSpec(
    features=(
        Field("age", "double"),
        Field("anaemia", "int"),
        Field("creatinine_phosphokinase", "int"),
        Field("diabetes", "int"),
        Field("ejection_fraction", "int"),
        Field("high_blood_pressure", "int"),
        Field("platelets", "double"),
        Field("serum_creatinine", "double"),
        Field("serum_sodium", "int"),
        Field("sex", "int"),
        Field("smoking", "int"),
    ),
    passthrough=(Field("follow_up_days", "int", "time"),),
    label=Field("death_event", "int", "DEATH_EVENT"),
    predicted_name="predicted_death_event",
    probability_name="death_probability",
    actual_name="actual_death_event",
)

# The binary (0/1) clinical features.
CLINICAL_FLAGS = ("anaemia", "diabetes", "high_blood_pressure", "sex", "smoking")
