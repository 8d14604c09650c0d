"""A Parquet table that is updated incrementally by a stream and supports concurrent reads."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskgrove.sources import files
from riskgrove.sources.tables import local_table

# Parts superseded by compaction are retained for this many batches so in-flight reads can finish.
GRACE_BATCHES = 5


class _Part(NamedTuple):
    """A directory containing the merged rows of table batches ``first`` through ``last``."""

    last: int
    first: int
    batch_name: str

    @classmethod
    def parse(cls, name: str) -> _Part:
        last, first, batch_name = name.split("-", 2)
        return cls(int(last), int(first), batch_name)

    def __str__(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.batch_name}"


@dataclass
class LiveTable:
    """A merge-on-read table: each batch writes one part, and ``merge`` combines the active parts.

    A part becomes visible only once it is complete, so readers never see a partial batch.
    Retrying a batch is idempotent.

    By default each batch is compacted with all earlier ones, which suits small tables. For large
    tables, set ``merge_every`` to use tiered compaction. With 8, most batches write only their own
    rows, every 8th compacts the last 8, every 64th the last 64, and so on. This keeps write
    amplification low as the table grows. If ``order`` is set, files are range-partitioned and
    sorted by those columns, enabling data skipping for filters on the first one.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    merge_every: int = 1
    order: Sequence[str] = ()
    _written: set[_Part] = field(default_factory=set, init=False)
    _retired: deque[list[_Part]] = field(default_factory=deque, init=False)

    def read(self) -> DataFrame:
        parts = self._current_parts()
        return self.merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def read_unmerged(self) -> DataFrame:
        """Read the active parts without merging, for callers that merge the rows downstream."""
        return self._read(self._current_parts())

    def apply(self, changes: DataFrame, batch_name: str) -> None:
        """Merge a batch's rows into the table."""
        parts = self._current_parts()
        compaction_start = self._merge_from(_next_number(parts))
        to_compact = [part for part in parts if part.first >= compaction_start]
        rows = self.merge(self._read(to_compact).unionByName(changes))
        self._add(rows, batch_name, parts, to_compact)

    def _merge_from(self, batch_no: int) -> int:
        if self.merge_every == 1:
            return 0
        span = 1
        while (batch_no + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return batch_no + 1 - span

    def _add(
        self,
        rows: DataFrame,
        batch_name: str,
        parts: Sequence[_Part],
        superseded: Sequence[_Part],
    ) -> None:
        if parts and parts[-1].batch_name == batch_name:
            return
        batch_no = _next_number(parts)
        new_part = _Part(
            batch_no, superseded[0].first if superseded else batch_no, batch_name
        )
        if self.order:
            rows = rows.repartitionByRange(*self.order).sortWithinPartitions(
                *self.order
            )
        files.write_once(rows, self._folder(new_part))

        # Delete only parts written by this instance; parts from earlier runs are retained.
        self._written.add(new_part)
        self._retired.append([part for part in superseded if part in self._written])
        if len(self._retired) > GRACE_BATCHES:
            for part in self._retired.popleft():
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, self._folder(part)
                )
                file_system.delete(hadoop_path, True)
                self._written.remove(part)

    def _current_parts(self) -> list[_Part]:
        """Return the complete parts that have not been superseded by compaction, oldest first."""
        names = (
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        )
        parts: list[_Part] = []
        for part in sorted(map(_Part.parse, names), reverse=True):
            is_superseded = parts and part.last >= parts[0].first
            if not is_superseded and files.is_complete(self.spark, self._folder(part)):
                parts.insert(0, part)
        return parts

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return local_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part}"


def _next_number(parts: Sequence[_Part]) -> int:
    return parts[-1].last + 1 if parts else 0
