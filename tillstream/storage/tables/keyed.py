"""Keyed tables that hold one row per key and support upserts."""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tillstream.functions.times import utc_day, utc_month
from tillstream.storage.folders import OwnedFolder
from tillstream.storage.scratch import cached
from tillstream.storage.tables.base import PARTITION_COLUMN, Load, Table

# SQL aggregate templates for merging rows with the same key. `{}` is the column name.
SUM = "sum({})"
MONEY_SUM = "sum(rint({} * 100)) / 100"
LEAST = "min({})"
GREATEST = "max({})"

# Maximum number of pending deltas before they are compacted into the partitions.
MAX_WAITING_ADDITIONS = 100
# How long a snapshot stays readable after it has been superseded.
RETENTION_SECONDS = 3600

_PERIODS = {"day": utc_day, "month": utc_month}


@dataclass(frozen=True)
class ByPeriod:
    """Partition by a timestamp's UTC `day` or `month`, roughly the time range of one load."""

    column: str
    period: str = "day"

    def of(self, timestamp: Column | str) -> Column:
        """Return the partition value for a timestamp."""
        return _PERIODS[self.period](timestamp).cast("string")

    def value(self) -> Column:
        """Return the partition value for each row."""
        return self.of(self.column)


@dataclass(frozen=True)
class ByHash:
    """Partition by a hash of key columns, for keys without a timestamp."""

    columns: Sequence[str]
    buckets: int

    def value(self) -> Column:
        """Return the partition value for each row."""
        return pmod(xxhash64(*self.columns), lit(self.buckets)).cast("string")


class _TableSnapshot(NamedTuple):
    """A table version: partition folders, pending delta folders and the last load per source."""

    number: int
    partitions: dict[str, str]
    waiting: list[str]
    loads: dict[str, int]

    def folders(self) -> set[str]:
        return {*self.partitions.values(), *self.waiting}


class KeyedTable(Table):
    """A table with one row per key. Writes rewrite at most the affected partitions.

    `combine` maps each value column to the aggregate used to merge rows with the same key. The
    remaining columns form the key. A write is committed by creating a small snapshot metadata
    file. Each writer deletes the folders it wrote and later replaced after `retention_seconds`.
    It never deletes folders from other runs; `unused_folders` lists those for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        combine: Mapping[str, str],
        partitioning: ByPeriod | ByHash | None = None,
    ):
        partition_spec = partitioning and vars(partitioning)
        super().__init__(
            spark, name, schema, combine=combine, partitioning=partition_spec
        )
        self.keys = [column for column in self.schema.names if column not in combine]
        self.partitioning = partitioning
        self._aggregates = [
            f"{agg.format(column)} AS {column}" for column, agg in combine.items()
        ]
        self.retention_seconds: float = RETENTION_SECONDS
        self._written: dict[str, tuple[OwnedFolder, str]] = {}
        self._replaced: deque[tuple[float, OwnedFolder, str]] = deque()
        self._seen = _TableSnapshot(0, {}, [], {})
        self._show(self._current())

    def last_number(self, source: str) -> int:
        """Return the number of the last load applied from a source, or -1 if there is none."""
        return self._current().loads.get(source, -1)

    def has(self, load: Load | None) -> bool:
        """Return whether the load has already been applied. Always False for None."""
        return load is not None and self.last_number(load.source) >= load.number

    def sources(self) -> list[str]:
        """Return the sources of all applied loads."""
        return sorted(self._current().loads)

    def combined(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows matching the table schema into one row per key."""
        return (
            rows.groupBy(*self.keys)
            .agg(*map(expr, self._aggregates))
            .select(*rows.columns)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`, at most one per period or bucket."""
        return [
            row[0]
            for row in rows.select(self.partitioning.value()).distinct().collect()
        ]

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        snapshot = self._current()
        pending = (
            self.partitions_of(self._scan(snapshot.waiting)) if snapshot.waiting else []
        )
        return sorted({*snapshot.partitions, *pending})

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest committed snapshot, optionally pruned to the given partitions.

        `among` holds key values to filter on, applied as a semi join before any aggregation.
        """
        snapshot = self._current()
        selected = snapshot.partitions.keys()
        if partitions is not None:
            selected &= set(partitions)
        rows = self._scan([snapshot.partitions[partition] for partition in selected])
        if snapshot.waiting:
            deltas = self._scan(snapshot.waiting)
            if partitions is not None:
                deltas = deltas.filter(self.partitioning.value().isin(*partitions))
            rows = rows.unionByName(deltas)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi").select(*rows.columns)
        return self.combined(rows) if snapshot.waiting else rows

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: Load | None = None,
        partitions: Collection[str] | None = None,
    ) -> bool:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`.

        Also compacts pending deltas. Returns False without writing if the load has already been
        applied. Pass `partitions` if `partitions_of(changes)` is already known, to avoid an extra
        pass over the data.
        """
        changes = self._checked(changes)
        if self.has(load):
            return False
        base = self._current()
        if self.partitioning is None or not base.folders():
            self._rewrite(base, merge_fn(self.read(), changes), base.partitions, load)
        elif partitions is None:
            with cached(changes):
                self.update(changes, merge_fn, load, self.partitions_of(changes))
        else:
            if base.waiting:
                partitions = {
                    *partitions,
                    *self.partitions_of(self._scan(base.waiting)),
                }
            self._rewrite(
                base, merge_fn(self.read(partitions), changes), partitions, load
            )
        return True

    def merge(
        self,
        changes: DataFrame,
        load: Load | None = None,
        partitions: Collection[str] | None = None,
    ) -> bool:
        """Upsert `changes`: insert new keys and aggregate existing keys with their new rows."""

        def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return self.combined(existing.unionByName(incoming))

        return self.update(changes, upsert, load, partitions)

    def add(self, changes: DataFrame, load: Load | None = None) -> bool:
        """Upsert like `merge`, but using merge-on-read for small, frequent streaming writes.

        A few late-arriving rows can affect many old partitions, and rewriting those on every batch
        would cost far more than the batch itself. Changes are instead written to a delta folder,
        which is immediately visible to readers, and compacted once enough deltas accumulate.
        """
        base = self._current()
        if (
            self.has(load)
            or not base.folders()
            or len(base.waiting) >= MAX_WAITING_ADDITIONS
        ):
            return self.merge(changes, load)
        written = self._store(base, self._checked(changes))
        self._commit(base, base.partitions, [*base.waiting, *written.values()], load)
        return True

    def replace(
        self,
        changes: DataFrame,
        scope: Column,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete existing rows whose `scope` value appears in `changes`, then insert `changes`."""

        def overwrite_scopes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            scopes = incoming.select(scope.alias("_scope")).distinct()
            retained = existing.withColumn("_scope", scope).join(
                scopes, "_scope", "left_anti"
            )
            return retained.drop("_scope").unionByName(incoming)

        self.update(changes, overwrite_scopes, partitions=partitions)

    def delete(
        self, condition: Column, partitions: Collection[str], load: Load | None
    ) -> None:
        """Delete rows matching `condition`. All matching rows must be within `partitions`."""
        self.update(
            self._scan([]), lambda df, _: df.filter(~condition), load, partitions
        )

    def unused_folders(self) -> list[str]:
        """List data folders, from any run, that the current snapshot does not reference."""
        active, unused = self._current().folders(), []
        for write in self.folder.names("_data"):
            parts = [
                name for name in self.folder.names(f"_data/{write}") if "=" in name
            ] or [""]
            unused += (
                path
                for part in parts
                if (path := f"_data/{write}/{part}") not in active
            )
        return [self.folder / name.rstrip("/") for name in unused]

    @staticmethod
    def _version_file(number: int) -> str:
        return f"_versions/{number:012d}.json"

    def _current(self) -> _TableSnapshot:
        """Return the latest snapshot. Versions are contiguous, so no file listing is needed."""
        latest, step = self._seen.number, 1
        while step:
            if self.folder.exists(self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self._seen.number:
            self._seen = _TableSnapshot(
                **json.loads(self.folder.read_text(self._version_file(latest)))
            )
        return self._seen

    def _show(self, snapshot: _TableSnapshot) -> None:
        select_list = ", ".join([*self.keys, *self._aggregates])
        merge_query = f"SELECT {select_list} FROM {{files}} GROUP BY ALL"
        self._point_view(snapshot.folders(), merge_query if snapshot.waiting else None)

    def _store(self, base: _TableSnapshot, rows: DataFrame) -> dict[str, str]:
        """Write uncommitted data files and return the folder for each partition."""
        data_dir = OwnedFolder(
            self.spark, self.folder / "_data", f"{base.number + 1:012d}"
        )
        self._write(rows, data_dir.location)
        folders = {}
        for entry in data_dir.names() if PARTITION_COLUMN in rows.columns else [""]:
            folder = folders[entry.partition("=")[2]] = f"_data/{data_dir.name}/{entry}"
            self._written[folder] = data_dir, entry
        if not folders:
            data_dir.discard()
        return folders

    def _rewrite(
        self,
        base: _TableSnapshot,
        rows: DataFrame,
        replaced: Collection[str],
        load: Load | None,
    ) -> None:
        rows = self._checked(rows)
        if self.partitioning is not None:
            rows = rows.withColumn(PARTITION_COLUMN, self.partitioning.value())
        written = self._store(base, rows)
        retained = {
            name: path for name, path in base.partitions.items() if name not in replaced
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"the changes also touch the partitions {sorted(conflicts)}"
            )
        self._commit(base, retained | written, [], load)

    def _commit(
        self,
        base: _TableSnapshot,
        partitions: dict[str, str],
        deltas: list[str],
        load: Load | None,
    ) -> None:
        loads = base.loads if load is None else base.loads | {load.source: load.number}
        snapshot = _TableSnapshot(base.number + 1, partitions, deltas, loads)
        self.folder.create_text(
            self._version_file(snapshot.number), json.dumps(snapshot._asdict())
        )
        self._seen = snapshot
        self._show(snapshot)
        self._expire(base.folders() - snapshot.folders())

    def _expire(self, replaced_folders: set[str]) -> None:
        now = time.monotonic()
        for folder in replaced_folders & self._written.keys():
            self._replaced.append((now, *self._written.pop(folder)))
        while self._replaced and self._replaced[0][0] + self.retention_seconds <= now:
            _, data_dir, entry = self._replaced.popleft()
            data_dir.discard(entry if len(data_dir.names()) > 1 else "")
