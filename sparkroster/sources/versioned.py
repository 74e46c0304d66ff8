"""A Parquet table with versioned, idempotent writes.

Each version is written to its own directory, which becomes visible only once Spark adds the
_SUCCESS marker. An interrupted write therefore leaves the table unchanged and is safe to retry.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkroster.sources.storage import (
    get_dir_size,
    join_path,
    glob_paths,
    remove_owned_dir,
    write_owned_dir,
)

MergeFn = Callable[[DataFrame], DataFrame]

MAX_PARTS = 20
RETAINED_STEPS = 5

_COMPLETE_PART_PATTERN = re.compile(r"/(steps-(\d+)-(\d+))/_SUCCESS$")


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged: the merge function for tables only appended to or overwritten."""
    return rows


class _Part(NamedTuple):
    """A directory containing the data for versions `first` through `last`."""

    last: int
    first: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as versioned parts under `path`.

    `fold` merges any mix of existing and new rows into the table's rows, for example by keeping the
    latest row per key. Each merge writes only its own rows until there are `max_parts` active
    parts. It then also compacts the latest small parts, but skips a large part until a comparable
    amount of newer data has accumulated. Merge cost thus scales with batch size, not table size.

    Parts written by this process are deleted `retained_steps` versions after being superseded.
    Readers must finish within that retention window.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    fold: MergeFn = keep_all
    max_parts: int = MAX_PARTS
    retained_steps: int = RETAINED_STEPS

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 for a new table."""
        return max((part.last + 1 for part in self._parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`."""
        parts = _get_active_parts(self._parts(), before)
        return self.fold(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def read_unfolded(self, before: int | None = None) -> DataFrame:
        """Read a snapshot without applying `fold`, so callers can filter before merging."""
        return self._scan(_get_active_parts(self._parts(), before))

    def merge(self, version: int, rows: DataFrame) -> None:
        """Merge `rows` into the table as the given version."""
        parts, first = self._parts(), version
        if to_compact := self._parts_to_take_in(
            _get_active_parts(parts, before=version)
        ):
            rows = self._scan(to_compact).unionByName(rows)
            first = to_compact[-1].first
        self._write(parts, first, version, self.fold(rows))

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table with `rows` as the given version."""
        self._write(self._parts(), 0, version, rows)

    def superseded_paths(self) -> list[str]:
        """List superseded directories. The caller must clean up those left by earlier runs."""
        parts = self._parts()
        return sorted(
            part.path for part in set(parts).difference(_get_active_parts(parts, None))
        )

    def _parts_to_take_in(self, parts_desc: list[_Part]) -> list[_Part]:
        to_compact, total_size = [], 0
        for part in parts_desc if len(parts_desc) >= self.max_parts else []:
            size = get_dir_size(self.spark, part.path)
            if to_compact and size > 2 * total_size:
                break
            to_compact.append(part)
            total_size += size
        return to_compact

    def _write(
        self, parts: list[_Part], first: int, last: int, rows: DataFrame
    ) -> None:
        if parts and last < parts[0].last:
            raise ValueError(f"{self.path} is already past version {last}")
        write_owned_dir(rows, join_path(self.path, f"steps-{first:010d}-{last:010d}"))
        old_parts = [
            part for part in parts if part.last <= last - max(self.retained_steps, 1)
        ]
        for part in set(old_parts).difference(_get_active_parts(old_parts, None)):
            remove_owned_dir(self.spark, part.path)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _parts(self) -> list[_Part]:
        """List all committed parts, latest first."""
        markers = glob_paths(self.spark, join_path(self.path, "steps-*", "_SUCCESS"))
        parts = [
            _Part(int(match[3]), int(match[2]), join_path(self.path, match[1]))
            for match in filter(None, map(_COMPLETE_PART_PATTERN.search, markers))
        ]
        return sorted(parts, reverse=True)


def _get_active_parts(parts_desc: list[_Part], before: int | None) -> list[_Part]:
    """Return the parts of the latest snapshot, or of the snapshot preceding version `before`."""
    active_parts = []
    for part in parts_desc:
        if before is None or part.last < before:
            active_parts.append(part)
            before = part.first
    return active_parts
