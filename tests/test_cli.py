"""End-to-end tests for the CLI commands, including runs on a non-clinical dataset."""

import random

import pytest

from riskgrove.cli import batch, main, streams
from riskgrove.sources.tables import table_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@name`` to a path under ``tmp_path``, and return stdout."""

    def run_command(command_line):
        capsys.readouterr()
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def count(spark, tmp_path):
    reader = spark.read.option("recursiveFileLookup", True)
    return lambda name: reader.parquet(str(tmp_path / name)).count()


@pytest.fixture
def visits(run, tmp_path):
    rng = random.Random(0)
    weights = [rng.randint(500, 1200) / 10 for _ in range(100)]
    lines = [f"{weight},{rng.randrange(5)},7,{int(weight > 90)}" for weight in weights]
    (tmp_path / "visits.csv").write_text(
        "\n".join(["Weight (kg.),value,id,label", *lines])
    )
    (tmp_path / "spec.json").write_text(
        run("infer-spec @visits.csv label --passthrough id")
    )


@pytest.mark.parametrize(
    "command", [func for func, _ in (*batch.commands, *streams.commands)]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_pipeline_from_csv_to_monitor(run, count, visits):
    run(
        "--spec @spec.json split-csv @visits.csv @splits @refused --holdout-share 0.2 --seed 1"
    )
    run("--spec @spec.json train-csv @splits/split=train @model --trees 3 --depth 2")
    run("--spec @spec.json publish --csv @splits/split=holdout @inputs")
    run("score-stream @model @inputs @predictions @rejected --checkpoint @scoring")
    assert [count(name) for name in ("inputs", "predictions", "rejected")] == [
        20,
        20,
        0,
    ]

    run(
        "--spec @spec.json monitor @predictions @view --keep 4 --checkpoint @monitoring"
    )
    assert run("show monitor @view").count("record_") == 4
    stdout = run("--spec @spec.json log @predictions @log --checkpoint @logging")
    assert "[20] Record record_" in stdout
    assert "arm_auc" in run(
        "compare-live @model @inputs @trial @unscored --checkpoint @trying"
    )
    run("export-model @model @mllib")
    run("--spec @spec.json import-model @mllib @imported")
    assert count("imported/forest_nodes.parquet") == count("model/forest_nodes.parquet")


def test_run_all_executes_full_pipeline(spark, tmp_path, run, count, visits):
    stdout = run(
        "--spec @spec.json run-all --csv @visits.csv @flow --trees 3 --depth 2"
    )
    assert "holdout" in stdout
    assert count("flow/predictions") == 30
    run("score-table @flow/model @flow/splits @scores @incomplete")
    assert count("scores") == 100

    with (tmp_path / "visits.csv").open("a") as csv_file:
        csv_file.write("\nnot a visit")
    run("score-table @flow/model --csv @visits.csv @scores @incomplete --by-name")
    assert "weight__kg__" in spark.read.parquet(str(tmp_path / "scores")).columns
    assert (count("scores"), count("incomplete-bad-lines")) == (100, 1)


def test_named_query_writes_output(run, count, awkward_folder):
    run(f"query split_summary {awkward_folder} --output @summary")
    assert count("summary") == 4


@pytest.mark.parametrize(
    "line",
    [
        "split-table {records} @out @rest",
        "check-table {records} @out",
        "train-table {records} @out --trees 2 --depth 1",
        "train-topic {inputs} @out --trees 2 --depth 1",
        "tune {records} @out --trees 1 2 --depths 1",
        "backfill {models} {inputs} {predictions} --to @out",
        "score-by-time {models} {inputs} @out --checkpoint @progress",
        "score-and-retrain {models} {inputs} @out @rest @history --checkpoint @progress",
        "check-stream {inputs} @out --checkpoint @progress",
        "monitor-partitions {predictions} @out --checkpoint @progress",
        "monitor-risk {predictions} @out --checkpoint @progress",
        "monitor-hours {predictions} @out --checkpoint @progress",
        "monitor-counts {inputs} {predictions} @out --checkpoint @progress",
        "monitor-overdue {inputs} {predictions} @out --seconds 2 --checkpoint @progress",
        "archive {predictions} @out --checkpoint @progress",
        "alerts {predictions} @out --above 0.9 --checkpoint @progress --batch-limit 1",
        "deduplicate {predictions} @out --checkpoint @progress",
        "feed {predictions} @out --commits {commits} --checkpoint @progress",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(run, count, awkward_folder, line):
    tables = {
        "records": "clinical_records",
        "inputs": "record_messages",
        "predictions": "prediction_messages",
        "commits": "reader_commits",
    }
    paths = {alias: table_path(awkward_folder, name) for alias, name in tables.items()}
    run(line.format(models=awkward_folder, **paths))
    assert count("out") > 0
