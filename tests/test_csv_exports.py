import math
import re
from collections import Counter, defaultdict

import pytest

from riskgrove.jobs.prepare import (
    load_exports,
    load_exports_by_name,
    records_from_exports,
    split_exports,
)
from riskgrove.operators.csv_lines import parse_lines
from riskgrove.operators.splitting import holdout_quotas
from riskgrove.sources.csv_files import infer_spec, read_exports, read_split_files
from riskgrove.spec import CLINICAL, FeatureSpec, Field
from tests import made_up
from tests.comparison import assert_same_rows, to_tuples

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference_parse_line(line, fields=CLINICAL.fields):
    """Parse a CSV line character by character and return (rejection reason or None, *values)."""
    cells, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    null_values = [None] * len(fields)
    if len(cells) != len(fields):
        return "cell_count", *null_values
    values = []
    for field, cell in zip(fields, cells):
        text = re.sub(r'\A"(.*)"\Z', r"\1", cell.strip(" ")).strip(" ")
        number = float(text) if NUMBER_PATTERN.fullmatch(text) else math.nan
        is_int = (
            math.isfinite(number)
            and number == int(number)
            and -(2**31) <= number < 2**31
        )
        if text and not (is_int if field.type == "int" else math.isfinite(number)):
            return "bad_value", *null_values
        values.append(number if text else None)
    return None, *values


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Return a folder of synthetic, malformed CSVs and (file, text, reason, *values) per record."""
    folder = tmp_path_factory.mktemp("exports")
    contents = defaultdict(str)
    expected = []
    for row in made_up.generate_edge_case_tables(size=600)["record_csv_lines"]:
        name = row["file_name"].lstrip("_")
        line = row["line_text"].removesuffix("\r")
        contents[name] += row["line_text"] + "\n"
        if row["line_no"] > 1 and line:
            expected.append((name, line, *reference_parse_line(line)))
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder), expected


def test_parsing_edge_case_cell_pairs_matches_reference(spark):
    cells = [
        "",
        " ",
        "7",
        " -7 ",
        '"7"',
        ' " 7" ',
        '""',
        "7.0",
        "7.5",
        "1e2",
        "1e",
        "+",
        ".",
        "7.",
    ]
    cells += ["7 7", '"7', '7"', '"7""', '"7,5"']
    cells += ["NaN", "1d", "0x1p3", "1e999", "2147483648", "\t7"]
    lines = [f"{a},{b}" for a in cells for b in cells] + ["7", "7,7,7", "," * 50_000]
    fields = [Field("a", "int"), Field("b", "double")]
    parsed = parse_lines(
        spark.createDataFrame([(s,) for s in lines], "line_text string"), fields
    )
    assert to_tuples(parsed) == [
        (line, *reference_parse_line(line, fields)) for line in lines
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "3000"])
def test_skips_only_headers_and_empty_lines(spark, exports, block_bytes):
    folder, expected = exports
    expected = [
        (name, error and text, error, *values)
        for name, text, error, *values in expected
    ]
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        assert Counter(
            to_tuples(read_exports(spark, folder, CLINICAL.fields))
        ) == Counter(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_routes_each_line_to_table_or_quarantine(spark, exports, tmp_path):
    folder, expected = exports
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):
        counts = load_exports(spark, folder, table, quarantine, CLINICAL)
    assert counts == Counter(row[2] or "accepted" for row in expected)
    accepted = Counter((row[0], *row[3:]) for row in expected if not row[2])
    assert Counter(to_tuples(spark.read.parquet(table))) == accepted
    rejected = Counter(row[:3] for row in expected if row[2])
    assert Counter(to_tuples(spark.read.parquet(quarantine))) == rejected


def test_split_meets_holdout_quotas_without_data_loss(spark, exports, tmp_path):
    folder, expected = exports
    output = tmp_path / "splits"
    quarantine = str(tmp_path / "quarantine")

    def run_split(seed):
        counts = split_exports(
            spark, folder, str(output), quarantine, CLINICAL, seed=seed
        )
        return counts, Counter(
            to_tuples(read_split_files(spark, str(output), CLINICAL.fields))
        )

    counts, rows = run_split(42)
    labelled = [row[3:] for row in expected if row[-1] in (0, 1)]
    quotas = holdout_quotas(Counter(row[-1] for row in labelled), 0.3)
    n_holdout = sum(quotas.values())
    assert Counter(row[:-1] for row in rows.elements()) == Counter(labelled)
    assert Counter(row[-2] for row in rows.elements() if row[-1] == "holdout") == quotas
    assert counts == {
        "train": len(labelled) - n_holdout,
        "holdout": n_holdout,
        "total": len(labelled),
    }
    assert spark.read.parquet(quarantine).count() == len(expected) - len(labelled)
    headers = {
        path.read_text().splitlines()[0] for path in output.glob("split=*/*.csv")
    }
    assert headers == {made_up.CSV_HEADER}
    assert run_split(7)[1] != rows
    assert run_split(42)[1] == rows


def test_record_ids_are_contiguous_and_independent_of_line_order(
    spark, exports, tmp_path
):
    folder, expected = exports
    accepted = [row for row in expected if not row[2]]
    lines = [made_up.CSV_HEADER, *(row[1] for row in reversed(accepted))]
    (tmp_path / "reversed.csv").write_text("\n".join(lines))
    original_rows, reordered_rows = (
        sorted(to_tuples(records_from_exports(spark, source, CLINICAL)))
        for source in (folder, str(tmp_path))
    )
    assert original_rows == reordered_rows
    assert [row[0] for row in original_rows] == list(range(len(accepted)))
    assert Counter(row[1:] for row in original_rows) == Counter(
        row[3:] for row in accepted
    )


def test_matches_columns_by_name_and_reports_header_mismatches(spark, tmp_path, caplog):
    features = (Field("a", "int"), Field("b", "double"))
    spec = FeatureSpec(features, Field("y", "int"), (Field("t", "int"),))
    contents = {
        "plain.csv": "a,b,t,y\n1,2,3,0",
        "with_id.csv": f'\ufeff"record_id",a,b,t,y\r\n{2**62 + 1},1,2,3,1\r\nx,1,2,3,1\r\n',
        "mixed.csv": 'y,note,b,a\n1,"p, q",2.5,7\n\n1,,2.5\n1,,2.5,7.5',
        "short.csv": "record_id,A,b,t,y\n9,1,2,3,0",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    source, *outputs = (
        str(tmp_path / name) for name in ("in", "table", "quarantine", "report")
    )
    load_exports_by_name(spark, source, *outputs, spec)

    accepted_df, quarantine_df, report_df = (
        spark.read.parquet(path) for path in outputs
    )
    accepted = [
        ("plain.csv", None, "standard", 1, 2.0, 3, 0),
        ("with_id.csv", 2**62 + 1, "standard", 1, 2.0, 3, 1),
        ("mixed.csv", None, "differs", 7, 2.5, None, 1),
    ]
    rejected = [
        ("with_id.csv", "x,1,2,3,1", "bad_value", None, "standard"),
        ("mixed.csv", "1,,2.5", "cell_count", None, "differs"),
        ("mixed.csv", "1,,2.5,7.5", "bad_value", None, "differs"),
        ("short.csv", "9,1,2,3,0", "missing_columns", 9, "refused"),
    ]
    header_mismatches = [
        ("mixed.csv", "differs", ["t"], ["note"], ["y", "a"]),
        ("short.csv", "refused", ["a"], ["A"], []),
    ]
    assert_same_rows(accepted_df, accepted)
    assert_same_rows(quarantine_df, rejected)
    assert_same_rows(report_df.drop("file_path"), header_mismatches)

    caplog.clear()
    read_exports(spark, source, spec.fields)
    assert {record.args[0] for record in caplog.records} == set(contents) - {
        "plain.csv"
    }


def test_infers_spec_from_valid_csv(spark, tmp_path):
    (tmp_path / "visits.csv").write_text(
        "weight,visits,days,ill\r\n70.5,2,9,1\r\n81,0,30,0\r\n"
    )
    features = (Field("weight", "double"), Field("visits", "int"))
    expected = FeatureSpec(features, Field("ill", "int"), (Field("days", "int"),))
    assert infer_spec(spark, str(tmp_path), "ill", ["days"]) == expected
    for label in ("outcome", "days"):
        with pytest.raises(ValueError, match="must end with"):
            infer_spec(spark, str(tmp_path), label)


def test_does_not_overwrite_folder_with_unrelated_files(spark, exports, tmp_path):
    notes = tmp_path / "mine" / "notes.txt"
    notes.parent.mkdir()
    notes.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        load_exports(
            spark, exports[0], str(tmp_path / "table"), str(notes.parent), CLINICAL
        )
    with pytest.raises(ValueError, match="overlaps"):
        load_exports(
            spark, str(notes), str(tmp_path / "table"), str(notes.parent), CLINICAL
        )
    assert notes.read_text() == "keep me"
