"""Atomically commit a batch of messages (a delivery) to a folder topic.

A delivery is written to a hidden staging folder, then renamed to the topic's next sequence number.
This requires a file system with atomic rename, such as HDFS, ABFS or a mounted disk. Deliveries
are sharded over two folder levels, so finding the latest takes two short listings even as the
topic grows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from riskgrove.sources import files

_DELIVERIES_PER_SHARD = 100
_SHARD_PATTERN = re.compile(r"deliveries-\d{8}")
_METADATA_FILE = "_DELIVERY"


class Delivery(NamedTuple):
    """Commit metadata: sequence number, name, and the resulting partition count and end offsets."""

    number: int
    name: str
    partitions: int
    ends: dict[int, int]


@dataclass(frozen=True)
class DeliveryFolder:
    spark: SparkSession
    path: str

    def newest(self) -> Delivery | None:
        for shard in filter(
            _SHARD_PATTERN.fullmatch, reversed(files.list_names(self.spark, self.path))
        ):
            for name in reversed(files.list_names(self.spark, f"{self.path}/{shard}")):
                if delivery := self._note_in(f"{self.path}/{shard}/{name}"):
                    return delivery
        return None

    def holds(self, name: str) -> bool:
        """Return whether a delivery with this name has been published."""
        number = files.read_text_file(self.spark, self._receipt(name))
        delivery = self._note_in(self._folder(int(number))) if number else None
        return delivery is not None and delivery.name == name

    def other_paths(self) -> list[str]:
        """List the message files and folders that were not published as deliveries."""
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, self.path)
        if fs.isFile(hadoop_path):
            return [self.path]
        names = files.list_names(self.spark, self.path)
        external_names = (
            name
            for name in names
            if not (files.is_hidden(name) or _SHARD_PATTERN.fullmatch(name))
        )
        return [f"{self.path}/{name}" for name in external_names]

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a staging path hidden from readers and delete it on exit unless published."""
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_path)
            fs.delete(hadoop_path, True)

    def publish(self, staging_path: str, delivery: Delivery) -> bool:
        """Commit a staged delivery. Return False if another writer took its sequence number."""
        target_path = self._folder(delivery.number)
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, target_path)
        if fs.exists(hadoop_path):
            return False
        files.write_text_file(
            self.spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(delivery)
        )
        # The receipt is only a pointer to the delivery, so it is harmless if the rename fails.
        files.write_text_file(
            self.spark, self._receipt(delivery.name), str(delivery.number)
        )
        fs.mkdirs(hadoop_path.getParent())
        fs.rename(files.resolve_hadoop_path(self.spark, staging_path)[1], hadoop_path)
        published = self._note_in(target_path)
        if published is None:
            raise OSError(f"could not move {staging_path} to {target_path}")
        return published == delivery

    def _note_in(self, folder: str) -> Delivery | None:
        if not (
            metadata_json := files.read_text_file(
                self.spark, f"{folder}/{_METADATA_FILE}"
            )
        ):
            return None
        *leading_fields, end_offsets = json.loads(metadata_json)
        return Delivery(
            *leading_fields,
            {int(partition): end for partition, end in end_offsets.items()},
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/deliveries-{number // _DELIVERIES_PER_SHARD:08d}/{number:010d}"

    def _receipt(self, name: str) -> str:
        return f"{self.path}/_receipts/{name}"
