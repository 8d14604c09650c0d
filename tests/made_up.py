"""Synthetic patients, messages and random forests for tests, including malformed data."""

from __future__ import annotations

import json
import math
import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskgrove.operators import joins, ordering
from riskgrove.sources.tables import SCHEMAS, table_path
from riskgrove.spec import CLINICAL

START_TIME = datetime(2025, 3, 3, 23, 59, 50, tzinfo=timezone.utc)
CSV_HEADER = ",".join(field.wire_name for field in CLINICAL.fields)

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def like_large_tables() -> Iterator[None]:
    """Force small inputs through large-table code paths: many range partitions and salted joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "SAMPLES_PER_SLICE", 2)
        patch.setattr(ordering, "MAX_SAMPLE_SHARE", 0.7)
        patch.setattr(joins, "KEY_SAMPLE_SHARE", 1.0)
        patch.setattr(joins, "MIN_SAMPLED_REPEATS", 2)
        yield


def generate_patient(rng: random.Random) -> dict:
    """Generate a record's 13 values, keyed by column name. The label depends on three features."""
    values = {field.name: rng.randint(0, 1) for field in CLINICAL.features}
    values |= {
        "age": rng.randint(160, 380) / 4,
        "creatinine_phosphokinase": rng.randint(20, 3000),
        "ejection_fraction": rng.randrange(15, 70, 5),
        "platelets": rng.randint(50, 600) * 1000.0,
        "serum_creatinine": rng.randint(5, 40) / 10,
        "serum_sodium": rng.randint(120, 148),
    }
    log_odds = (
        (values["age"] - 75) / 12
        - (values["ejection_fraction"] - 40) / 8
        + 1.5 * (values["serum_creatinine"] - 2.5)
    )
    death_event = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
    follow_up_days = rng.randint(4, 120) if death_event else rng.randint(80, 285)
    return values | {"follow_up_days": follow_up_days, "death_event": death_event}


def generate_patients(count: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [{"record_id": 3 * i, **generate_patient(rng)} for i in range(count)]


def make_input_payload(values: dict) -> dict:
    return {field.wire_name: values[field.name] for field in CLINICAL.fields}


def csv_line(values: dict) -> str:
    cells = (values[name] for name in CLINICAL.field_names)
    return ",".join("" if cell is None else str(cell) for cell in cells)


def make_message(
    offset: int, key, value, partition: int = 0, seconds: float | None = None
) -> dict:
    """Build a message timestamped ``seconds`` (default: ``offset``) after ``START_TIME``."""
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": START_TIME
        + timedelta(seconds=offset if seconds is None else seconds),
        "msg_key": key.encode() if isinstance(key, str) else key,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (
        column.replace("`", "").split() for column in SCHEMAS[table_name].split(", ")
    )
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def create_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def publish_messages(topic_dir: Path, messages: list[dict]) -> None:
    """Append a Parquet file to a file-based topic, atomically renaming it once fully written."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        create_arrow_table("record_messages", messages), topic_dir / f"_{file_name}"
    )
    (topic_dir / f"_{file_name}").rename(topic_dir / file_name)


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_forest_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate three models with different feature orders.

    Models 5 and 9 tie on ``saved_at``, so the higher ID, 9, is the current model.
    """
    rng = random.Random(seed)
    models, nodes = [], []
    for model_id, seconds, num_trees in ((9, 60, 7), (12, 20, 2), (5, 60, 3)):
        feature_names = rng.sample(CLINICAL.feature_names, 11)
        models.append(
            {
                "model_id": model_id,
                "saved_at": START_TIME + timedelta(seconds=seconds),
                "num_trees": num_trees,
                "max_depth": 4,
                "feature_names": feature_names,
            }
        )
        for tree_no in range(num_trees):
            # The second tree of each model is a single leaf node.
            tree = _generate_tree(rng, feature_names, 0, 0 if tree_no == 1 else 4)
            nodes += [
                {"model_id": model_id, "tree_no": tree_no, **node} for node in tree
            ]
    rng.shuffle(nodes)
    return {"saved_models": models, "forest_nodes": nodes}


def reference_forest_probability(
    tables: dict[str, list[dict]], model_id: int, values: dict
) -> float:
    """Compute one patient's predicted probability by traversing each tree from root to leaf."""
    model = next(m for m in tables["saved_models"] if m["model_id"] == model_id)
    model_nodes = (
        node for node in tables["forest_nodes"] if node["model_id"] == model_id
    )
    nodes = {(node["tree_no"], node["node_no"]): node for node in model_nodes}
    probabilities = []
    for tree_no in range(model["num_trees"]):
        node = nodes[tree_no, 0]
        while node["feature_index"] >= 0:
            goes_left = (
                values[model["feature_names"][node["feature_index"]]]
                <= node["threshold"]
            )
            node = nodes[tree_no, node["left_node" if goes_left else "right_node"]]
        probabilities.append(node["count_1"] / (node["count_0"] + node["count_1"]))
    return sum(probabilities) / len(probabilities)


def _generate_tree(
    rng: random.Random, feature_names: list[str], node_no: int, max_depth: int
) -> list[dict]:
    if not max_depth or (node_no and rng.random() < 0.2):
        negatives = rng.randint(0, 10)
        leaf = {
            "feature_index": -1,
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
        }
        counts = {"count_0": negatives * 7, "count_1": rng.randint(not negatives, 70)}
        return [{"node_no": node_no, **leaf, **counts}]
    feature_index = rng.randrange(len(feature_names))
    # Node numbers are non-contiguous, and the left child has the higher number.
    left, right = (
        _generate_tree(rng, feature_names, 3 * node_no + offset, max_depth - 1)
        for offset in (3, 1)
    )
    node = {
        "node_no": node_no,
        "feature_index": feature_index,
        "threshold": float(generate_patient(rng)[feature_names[feature_index]]),
        "left_node": left[0]["node_no"],
        "right_node": right[0]["node_no"],
        **{
            column: left[0][column] + right[0][column]
            for column in ("count_0", "count_1")
        },
    }
    return [node, *left, *right]


def generate_edge_case_tables(seed: int = 0, size: int = 240) -> dict[str, list[dict]]:
    """Generate all tables with key skew (a third of rows on one key) and varied malformed data."""
    rng = random.Random(seed)
    inputs, predictions = _generate_edge_case_topics(rng, size)
    return {
        "clinical_records": _generate_edge_case_records(rng, size),
        "record_csv_lines": _generate_edge_case_lines(rng, size),
        "record_messages": inputs,
        "prediction_messages": predictions,
        "reader_commits": [
            {
                "reader_name": rng.choice(["scorer", "monitor", "Monitor"]),
                "partition_id": rng.choice([0, 1, 2, 77]),
                "next_offset": rng.choice([3, 120, 130, 150]),
                "committed_at": START_TIME + timedelta(days=rng.choice([0, 1, 9000])),
            }
            for _ in range(30)
        ],
        **generate_forest_tables(seed),
    }


def _generate_edge_case_records(rng: random.Random, size: int) -> list[dict]:
    records = generate_patients(size, rng.randrange(1000))
    for record in records[1:]:
        random_value = rng.random()
        if random_value < 0.2:
            record |= {**records[0], "record_id": record["record_id"]}
            record["death_event"] = rng.randint(0, 1)
        elif random_value < 0.3:
            record[rng.choice(CLINICAL.field_names)] = None
        elif random_value < 0.36:
            record[rng.choice(["age", "platelets"])] = rng.choice(
                [math.nan, math.inf, -math.inf]
            )
        elif random_value < 0.42:
            record["death_event"] = rng.choice([None, -1, 2])
        elif random_value < 0.46:
            record |= {"age": rng.choice([0.0, -0.0, -3.5, 999.0]), "sex": 9}
    return [*records, {"record_id": -4, **generate_patient(rng)}, {"record_id": 2**62}]


def _generate_edge_case_lines(rng: random.Random, size: int) -> list[dict]:
    edge_case_cells = [
        "",
        '""',
        " 7 ",
        '" 7 "',
        "75.0",
        "60.5",
        "1e2",
        "+3",
        "5.",
        ".5",
        "3000000000",
    ]
    edge_case_cells += ["1e999", "NaN", "1d", "0x10", '"1,5"', '"7', "9" * 30, "\t7"]
    edge_case_lines = [
        "",
        "\r",
        "  ",
        CSV_HEADER,
        "1;2;3",
        "," * 12,
        "," * 13,
        "1," * 5000,
    ]
    lines_by_file = {
        "a.csv": [CSV_HEADER],
        "b c+%20é.csv": ["﻿" + CSV_HEADER],
        "_d.csv": ["," * 12],
    }
    for _ in range(size):
        cells = csv_line(generate_patient(rng)).split(",")
        if rng.random() < 0.3:
            cells[rng.randrange(4, 13)] = rng.choice(edge_case_cells)
        if rng.random() < 0.1:
            cells = [f'"{cell}"' for cell in cells]
        line = rng.choice(edge_case_lines) if rng.random() < 0.12 else ",".join(cells)
        copies = [line + rng.choice(["", "\r"])] * rng.choice([1, 1, 1, 3])
        lines_by_file[rng.choice(list(lines_by_file))] += copies
    lines_by_file["only_header.csv"] = [CSV_HEADER]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_edge_case_topics(
    rng: random.Random, size: int
) -> tuple[list[dict], list[dict]]:
    edge_case_keys = [
        None,
        None,
        "",
        "record_3 ",
        "RECORD_3",
        "récord_3",
        "record_03",
        "record_-4",
    ]
    edge_case_values = [
        None,
        "7",
        True,
        math.nan,
        -math.inf,
        60.5,
        3e9,
        [1],
        {"age": 1},
    ]
    inputs, predictions = [], []
    for _ in range(size):
        key = rng.choice(
            ["record_0", f"record_{rng.randrange(60)}", rng.choice(edge_case_keys)]
        )
        seconds = rng.choice(
            [40, rng.randrange(120), rng.randrange(120), rng.randrange(200_000)]
        )
        payload = make_input_payload(generate_patient(rng))
        label = payload.pop("DEATH_EVENT")
        prediction = {
            "id": key,
            **payload,
            "predicted_death_event": rng.choice([0, 0, 1, 1, 7]),
            "death_probability": rng.choice(
                [0, 0.29, 0.3, 0.5, 1, 73.0, *[rng.random()] * 5]
            ),
            "actual_death_event": rng.choice([label, label, label, None, -1]),
        }
        payload["DEATH_EVENT"] = rng.choice([label, label, label, None, 2])
        if rng.random() < 0.4:
            payload = {
                name: float(value)
                for name, value in payload.items()
                if value is not None
            }
        for fields in (payload, prediction):
            if rng.random() < 0.2:
                fields[rng.choice(sorted(set(fields) - {"id"}))] = rng.choice(
                    edge_case_values
                )
            if rng.random() < 0.1:
                name = rng.choice(list(fields))
                fields[name.swapcase()] = fields.pop(name)
        inputs += [(key, payload, seconds)] * rng.choice([1, 1, 1, 2])
        delays = rng.choices([0, 1, 4.999999, 5, 70, -1], k=rng.choice([0, 1, 1, 1, 2]))
        predictions += [(key, prediction, seconds + delay) for delay in delays]
    return _make_topic_messages(rng, inputs), _make_topic_messages(rng, predictions)


def _make_topic_messages(rng: random.Random, events: list[tuple]) -> list[dict]:
    corrupt_payloads = [
        None,
        b"",
        b"null",
        b"42",
        b"\x8b\xff",
        b'[{"age":1}]',
        b'{"age":5',
        b'{"age":5}x',
    ]
    last_offsets = dict.fromkeys(range(4), 100)
    messages = []
    for key, payload, seconds in events:
        partition = rng.choice([0, 0, 0, 1, 2, 3])
        last_offsets[partition] += rng.choice([1] * 8 + [2, 70])
        value = (
            rng.choice([*corrupt_payloads, b"{}"]) if rng.random() < 0.1 else payload
        )
        messages.append(
            make_message(last_offsets[partition], key, value, partition, seconds)
        )
    rng.shuffle(messages)
    return messages
