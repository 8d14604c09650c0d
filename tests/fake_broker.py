"""A file-backed fake of Spark's Kafka connector, with its options and columns but no network.

The bootstrap servers option is a directory, and each topic is a file in it with one record per line.
"""

from __future__ import annotations

import ast
import sys
from datetime import datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeBroker(datasource.DataSource):
    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _Reader(self._log("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._log("subscribe"), self.options["startingOffsets"])

    def writer(self, schema, overwrite):
        return _Writer(self._log("topic"))

    def _log(self, topic_option):
        return (
            Path(self.options["kafka.bootstrap.servers"]) / self.options[topic_option]
        )


def _read_records(log_path: Path) -> list[tuple]:
    lines = log_path.read_text().splitlines()
    return [
        (*ast.literal_eval(line), 0, offset, datetime.now())
        for offset, line in enumerate(lines)
    ]


class _Reader(datasource.DataSourceReader):
    def __init__(self, log_path):
        self.log = log_path

    def read(self, partition):
        return iter(_read_records(self.log))


class _StreamReader(datasource.SimpleDataSourceStreamReader):
    def __init__(self, log_path, starting_offsets):
        self.log, self.start = log_path, starting_offsets

    def initialOffset(self):
        return {
            "next": {"earliest": 0, "latest": len(_read_records(self.log))}[self.start]
        }

    def read(self, start):
        records = _read_records(self.log)
        return iter(records[start["next"] :]), {"next": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.log)[start["next"] : end["next"]])


class _Writer(datasource.DataSourceWriter):
    def __init__(self, log_path):
        self.log = log_path

    def write(self, iterator):
        text = "".join(f"{(bytes(row.key), bytes(row.value))!r}\n" for row in iterator)
        with self.log.open("ab", buffering=0) as log_file:
            log_file.write(text.encode())
        return datasource.WriterCommitMessage()
