"""Versioned Parquet tables with atomic commits and snapshot isolation for readers."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.operators.upserts import LAYER, MergeRule
from tillcast.schema import HOUR, to_ddl
from tillcast.sources import files
from tillcast.sources.sinks import clustered
from tillcast.sources.workspace import cached

MAX_LAYERS = 8
_GRAIN = "_grain"
_NULL_PARTITION = "none"
_PART = "part"
_VERSIONS = "versions"

# Named timestamps committed atomically with an update, such as a stream's watermark.
Watermarks = Mapping[str, datetime]
# Maps each partition to its data folders, oldest first.
PartitionFolders = dict[str, list[str]]


class Batch(NamedTuple):
    """The idempotency key for a batch of changes. Numbers increase monotonically within a feed."""

    feed: str
    number: int = 0


class Draft(NamedTuple):
    """Staged data that has been written but not yet committed to a table version."""

    columns: dict[str, str]
    folders: PartitionFolders

    def split_off_nulls(self) -> tuple["Draft", "Draft"]:
        """Split into two drafts: rows with a non-null partition value, and rows with a null one."""
        null_folders = _select_partitions(self.folders, [_NULL_PARTITION])
        return Draft(
            self.columns, _replace_partitions(self.folders, null_folders, {})
        ), Draft(self.columns, null_folders)


@dataclass(frozen=True)
class Snapshot:
    """The manifest of one table version: partition folders, each feed's last applied batch, and watermarks."""

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    rule: Sequence | None = None
    folders: PartitionFolders = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether a batch has already been applied. Only a feed's latest batch may be replayed."""
        if batch is None:
            return False
        last_applied = self.applied.get(batch.feed, -1)
        if batch.number < last_applied:
            raise ValueError(
                f"{batch} is older than batch {last_applied}, which is stored; was the checkpoint lost?"
            )
        return batch.number == last_applied

    def mark(self, name: str) -> datetime | None:
        return datetime.fromisoformat(self.marks[name]) if name in self.marks else None


class SnapshotTable:
    """A partitioned, versioned table with a single writer.

    Overwriting partitions while reading them risks data loss if the job fails. Each update therefore writes
    to a new folder and then commits a manifest listing every partition's folders. Until that manifest
    exists, readers and restarted writers see the previous version.

    `partition` must be a date or integer with bounded cardinality, such as the month of a timestamp.
    A table with a `rule` for merging rows with the same key also supports appends.

    Adaptive execution cannot split a single shuffle block, so ordered input would be sorted in very large
    chunks. `grain` is a secondary shuffle key that spreads a partition's rows across multiple write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Mapping[str, str],
        partition: Column | None = None,
        rule: MergeRule | None = None,
        grain: Column | None = None,
    ):
        self.spark = spark
        self.location = str(location)
        self.columns = dict(columns)
        self.rule = rule
        self.partition = (
            F.lit("all")
            if partition is None
            else F.coalesce(partition.cast("string"), F.lit(_NULL_PARTITION))
        )
        self.grain = F.lit(0) if grain is None else grain
        self._versions = files.join_path(self.location, _VERSIONS)
        self._known: Snapshot | None = None

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        return not files.is_file(spark, location) and files.exists(
            spark, files.join_path(location, _VERSIONS)
        )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, listing manifests only if the cached snapshot is missing or stale."""
        cached_snapshot = self._known
        if cached_snapshot is None or files.exists(
            self.spark,
            files.join_path(self._versions, _version_file(cached_snapshot.version + 1)),
        ):
            self._known = Snapshot()
            for latest_manifest in files.list_names(self.spark, self._versions)[-1:]:
                self._known = Snapshot(
                    **json.loads(
                        files.read_text(
                            self.spark, files.join_path(self._versions, latest_manifest)
                        )
                    )
                )
        return self._known

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(
            name.removeprefix(f"{_PART}=") for name in self.snapshot().folders
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        return self._read(self.snapshot().folders)

    def read_around(self, changes: DataFrame, key: str) -> DataFrame:
        """Read the current rows that match `changes` on both the partition and the integer column `key`."""
        folders = self.snapshot().folders
        changed_keys = changes.select(self.partition.alias(_PART), key)
        key_ranges = (
            changed_keys.groupBy(_PART).agg(F.min(key), F.max(key)).collect()
            if folders
            else []
        )
        affected = _select_partitions(folders, (value for value, _, _ in key_ranges))
        if not affected:
            return self._read({})
        # Files are sorted by key, so the range predicate lets the scan skip most Parquet pages.
        in_key_range = F.col(key).between(
            min(low for _, low, _ in key_ranges), max(high for _, _, high in key_ranges)
        )

        def filter_to_changed_keys(df: DataFrame) -> DataFrame:
            candidates = df.filter(in_key_range).withColumn(_PART, self.partition)
            return candidates.join(changed_keys, [_PART, key], "left_semi").drop(_PART)

        return self._read(affected, filter_to_changed_keys)

    def write_draft(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Draft:
        """Stage rows without committing them, so that other results can be derived from them first.

        `transform` adds derived columns after the shuffle and sort. Its result must contain the table's columns
        with matching types. Extra columns are also written, but are visible only through `read_draft`.
        """
        rows = self._arranged(rows)
        # Sort explicitly; otherwise the writer would sort by partition after derived columns have widened the rows.
        rows = transform(rows if self.rule else rows.sortWithinPartitions(_PART))
        return Draft(dict(rows.drop(_PART).dtypes), self._store(self.snapshot(), rows))

    def read_draft(self, draft: Draft) -> DataFrame:
        return self._scan(draft.folders.values(), draft.columns).drop(LAYER)

    def replace(
        self,
        rows: DataFrame | Draft,
        batch: Batch | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Overwrite the table with `rows`, unless `batch` has already been applied."""
        current = self.snapshot()
        if not current.includes(batch):
            self._publish(current, self._write(current, rows), batch, marks)

    def replace_partitions(self, rows: DataFrame, values: Iterable[str]) -> None:
        """Overwrite the given partitions with `rows`, without a shuffle. Partitions left empty are dropped."""
        current = self.snapshot()
        written = self._write(current, rows, shuffle=False)
        self._publish(
            current,
            _replace_partitions(
                current.folders, _select_partitions(current.folders, values), written
            ),
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
        cache: bool = True,
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing, changes)`, unless `batch` has already been applied.

        `changes` is read twice, first to find those partitions. Disable `cache` if it is a plain scan,
        which is not worth caching.
        """
        current = self.snapshot()
        if current.includes(batch):
            return
        with cached(changes) if cache and current.folders else nullcontext():
            partition_values = (
                changes.select(self.partition).distinct().collect()
                if current.folders
                else []
            )
            affected = _select_partitions(
                current.folders, (value for (value,) in partition_values)
            )
            written = self._write(current, merge_fn(self._read(affected), changes))
        self._publish(
            current, _replace_partitions(current.folders, affected, written), batch
        )

    def append(
        self,
        changes: DataFrame | Draft,
        batch: Batch | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Append `changes` (one row per key) as a new layer per partition, unless `batch` has already been applied.

        This is merge-on-read: the append does not read or rewrite existing data, and readers merge the layers
        using the table's rule. Once a partition exceeds `MAX_LAYERS`, its newest layers are compacted. An older
        layer is included only when the layers after it add up to at least its size, so a small batch never
        triggers the rewrite of a large partition.
        """
        current = self.snapshot()
        if current.includes(batch):
            return
        updated = {
            name: [*current.folders.get(name, ()), *new]
            for name, new in self._write(current, changes).items()
        }
        current = self._publish(current, current.folders | updated, batch, marks)
        to_compact = {
            name: self._outgrown(layers)
            for name, layers in updated.items()
            if len(layers) > MAX_LAYERS
        }
        if to_compact:
            written = self._write(
                current, self.rule.combine(self._scan(to_compact.values()))
            )
            compacted = {
                name: updated[name][: -len(layers)] + written[name]
                for name, layers in to_compact.items()
            }
            self._publish(current, current.folders | compacted)

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current snapshot, for a retention job to delete between updates."""
        referenced = {
            folder for layers in self.snapshot().folders.values() for folder in layers
        }
        data_path = files.join_path(self.location, "data")
        return [
            files.join_path(data_path, update_folder, partition_folder)
            for update_folder in files.list_names(self.spark, data_path)
            for partition_folder in files.list_names(
                self.spark, files.join_path(data_path, update_folder)
            )
            if files.join_path("data", update_folder, partition_folder)
            not in referenced
        ]

    def _outgrown(self, layers: list[str]) -> list[str]:
        sizes = [
            files.size(self.spark, files.join_path(self.location, layer))
            for layer in layers
        ]
        return layers[
            next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            ) :
        ]

    def _read(
        self,
        folders: PartitionFolders,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        rows = filter_fn(
            self._scan(layers for layers in folders.values() if len(layers) == 1)
        ).select(*self.columns)
        to_merge = [layers for layers in folders.values() if len(layers) > 1]
        return (
            rows.unionByName(
                self._typed(self.rule.combine(filter_fn(self._scan(to_merge))))
            )
            if to_merge
            else rows
        )

    def _scan(
        self, partitions: Iterable[list[str]], columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        paths = [
            files.join_path(self.location, folder)
            for layers in partitions
            for folder in layers
        ]
        schema = to_ddl({**(columns or self.columns), LAYER: "bigint"})
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        # limit(0) marks the relation as empty, so the optimizer can prune unions and joins with a new table.
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def _write(
        self, current: Snapshot, rows: DataFrame | Draft, shuffle: bool = True
    ) -> PartitionFolders:
        if isinstance(rows, Draft):
            return rows.folders
        return self._store(current, self._arranged(self._typed(rows), shuffle))

    def _arranged(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        rows = rows.withColumn(_PART, self.partition)
        if shuffle:
            rows = clustered(rows.withColumn(_GRAIN, self.grain), _PART, _GRAIN).drop(
                _GRAIN
            )
        return rows.sortWithinPartitions(_PART, *self.rule.keys) if self.rule else rows

    def _store(self, current: Snapshot, rows: DataFrame) -> PartitionFolders:
        version = current.version + 1
        update_folder = files.join_path(
            "data", f"{version:010d}-{uuid.uuid4().hex[:8]}"
        )
        if self.rule:
            rows = rows.withColumn(LAYER, F.lit(version).cast("bigint"))
        target = files.join_path(self.location, update_folder)
        rows.write.partitionBy(_PART).parquet(target)
        return {
            name: [files.join_path(update_folder, name)]
            for name in files.list_names(self.spark, target)
        }

    def _publish(
        self,
        current: Snapshot,
        folders: PartitionFolders,
        batch: Batch | None = None,
        marks: Watermarks | None = None,
    ) -> Snapshot:
        new_snapshot = Snapshot(
            version=current.version + 1,
            columns=self.columns,
            rule=self.rule,
            folders=folders,
            applied=current.applied | ({batch.feed: batch.number} if batch else {}),
            marks=current.marks
            | {name: str(timestamp) for name, timestamp in (marks or {}).items()},
        )
        files.publish_text(
            self.spark,
            self._versions,
            _version_file(new_snapshot.version),
            json.dumps(asdict(new_snapshot)),
        )
        self._known = new_snapshot
        return new_snapshot


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshot of the table at `location`, using the schema stored in its manifest."""
    current = SnapshotTable(spark, location, columns={}).snapshot()
    if not current.columns:
        raise FileNotFoundError(f"no table has been published at {location}")
    return SnapshotTable(
        spark, location, current.columns, rule=current.rule and MergeRule(*current.rule)
    ).read()


def monthly_table(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, str],
    time: str = HOUR,
    rule: MergeRule | None = None,
    grain: Column | None = None,
) -> SnapshotTable:
    """Return a table partitioned by the month of a date or timestamp column."""
    return SnapshotTable(spark, location, columns, month_start(time), rule, grain)


def _select_partitions(
    folders: PartitionFolders, values: Iterable[str]
) -> PartitionFolders:
    names = {f"{_PART}={value}" for value in values}
    return {name: layers for name, layers in folders.items() if name in names}


def _replace_partitions(
    folders: PartitionFolders, replaced: PartitionFolders, written: PartitionFolders
) -> PartitionFolders:
    unchanged = {
        name: layers for name, layers in folders.items() if name not in replaced
    }
    if unchanged.keys() & written.keys():
        raise ValueError(
            "an update may only produce rows in the partitions that it replaces"
        )
    return unchanged | written


def _version_file(version: int) -> str:
    return f"{version:010d}.json"
