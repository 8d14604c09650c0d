"""File and folder utilities for any file system Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskgrove.sources.tables import local_table

# Limits micro-batch size when processing a backlog, which bounds cache size and retry cost.
BATCH_BYTES_PER_CORE = 256 << 20

_SUCCESS_MARKER = "_SUCCESS"
_OUTPUT_MARKER = "_OUTPUT_OF"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def write_once(df: DataFrame, path: str) -> None:
    """Write a Parquet folder unless an earlier attempt completed it, so retries are idempotent."""
    if not is_complete(df.sparkSession, path):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(path)


def check_paths_disjoint(spark: SparkSession, *paths: str | None) -> None:
    """Raise ValueError if any two input or output paths are equal or one contains the other."""
    for inner, outer in permutations(
        (_qualified_path(spark, path) for path in paths if path), 2
    ):
        if f"{inner}/".startswith(f"{outer}/"):
            raise ValueError(
                f"{inner} overlaps {outer}; each input and output needs its own place"
            )


@contextmanager
def replacing(spark: SparkSession, path: str, kind: str) -> Iterator[None]:
    """Guard an overwrite by requiring the folder to be empty or hold output of the same ``kind``.

    ``kind`` identifies the job and its output, and is stored in a marker file in the folder. This
    prevents a mistyped argument from deleting unrelated files or another job's table.
    """
    marker_path = f"{path}/{_OUTPUT_MARKER}"
    names = [name for name in list_names(spark, path) if name != "_temporary"]
    if names and (
        _OUTPUT_MARKER not in names or read_text_file(spark, marker_path) != kind
    ):
        raise FileExistsError(
            f"{path} holds {names[-1]} and is not an earlier output of {kind}"
        )
    try:
        yield
    finally:
        write_text_file(spark, marker_path, kind)


def overwrite_table(df: DataFrame, path: str, kind: str, **options: object) -> None:
    """Overwrite the previous run's output, as Parquet unless ``options`` sets another format."""
    spark = df.sparkSession
    names = [name for name in list_names(spark, path) if not is_hidden(name)]
    if unexpected := [
        name for name in names if not name.startswith("part-") and "=" not in name
    ]:
        raise FileExistsError(
            f"{path} holds more than earlier output, such as {unexpected[0]}"
        )
    if names:
        folder = f"{_qualified_path(spark, path)}/"
        input_files = (unquote(name).replace(":///", ":/") for name in df.inputFiles())
        if any(name.startswith(folder) for name in input_files):
            raise ValueError(f"{path} is an input of the rows that were to replace it")
    write_options = {"format": "parquet", "partitionOverwriteMode": "static", **options}
    with replacing(spark, path, kind):
        df.write.save(path, mode="overwrite", **write_options)


def file_stream_reader(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader for a path, with a bounded micro-batch size."""
    if not exists(spark, path):
        make_folder(spark, path)
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)


def read_parquet_recursive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files recursively, returning an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return local_table(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _qualified_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")
