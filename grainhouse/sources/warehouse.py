"""Idempotent loads of Parquet tables using the write-audit-publish pattern.

Each load is staged and audited in its own folder. It is published by writing a small commit file
(a receipt), whose manifest lists the folders that now make up the table::

    <root>/<table>/_loads/load=<id>/<partition column>=<value>/*.parquet
    <root>/<table>/_receipts/<number>-<step>.json

An interrupted or rejected load has no commit file, so readers keep seeing the previous version. Published
files are never modified or deleted: a job can read the partition it overwrites, and a DataFrame recomputed
after executor loss returns the same rows even after a later load. Each table must have one writer at a time.

The folders are hidden, so reading a table's folder as plain Parquet fails instead of mixing
current and superseded loads.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, raise_error, when

from grainhouse.operators.merge import apply_changes, compute_row_changes
from grainhouse.operators.quality import require_constraints
from grainhouse.sources.folder import Folder
from grainhouse.sources.scratch import new_scratch_path
from grainhouse.sources.table import Table

log = logging.getLogger(__name__)

# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Folder prefix for loads that contain a merge's change records.
_CHANGES = "load=changes"
# Published files are long-lived, and zstd compresses JSON and nested text far better than Snappy.
_COMPRESSION = "zstd"

Audit = Callable[[DataFrame], None]
# Maps each partition to its folders. An unpartitioned table has a single entry with an empty key.
Manifest = dict[str, list[str]]


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root folder.

    Every write is identified by its ``step``. With a ``run_id``, steps that the run has already published
    to a table are skipped, so interrupted jobs can resume and replayed micro-batches are applied exactly once.
    """

    spark: SparkSession
    root: str
    run_id: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def for_run(self, run_id: str | None) -> Warehouse:
        """Return a warehouse that writes to the same tables under ``run_id``."""
        return dataclasses.replace(self, run_id=run_id)

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the published rows of the table or the given partitions. A table that was never loaded is empty."""
        manifest = self._contents(table)
        partition_names = (
            manifest.keys()
            if partitions is None
            else _format_partition_names(partitions)
        )
        selected = {name: manifest.get(name, []) for name in partition_names}
        # Changes to an empty partition are all inserts, so they are read as base data.
        change_folders = {
            folder
            for folders in selected.values()
            for folder in folders[1:]
            if folder.startswith(_CHANGES)
        }
        base_df = self._scan(table, _get_referenced_folders(selected) - change_folders)
        if not change_folders:
            return base_df
        order_col = (
            "load"
            if any(
                len(change_folders.intersection(folders)) > 1
                for folders in selected.values()
            )
            else None
        )
        return apply_changes(
            base_df,
            self._scan(_add_string_columns(table, "change", "load"), change_folders),
            table.placed_key,
            order_col,
        )

    def is_loaded(self, table: Table) -> bool:
        """Return whether any load has been published to the table."""
        return bool(self._receipts(table).names())

    def partitions(self, table: Table) -> list[str]:
        """Return the loaded partition values as strings, including those of empty partitions."""
        return sorted(self._contents(table))

    def has_partition(self, table: Table, partition: object) -> bool:
        """Return whether the partition has been loaded, even if it is empty."""
        return _format_partition_names([partition]) <= self._contents(table).keys()

    def read_partition(self, table: Table, partition: object) -> DataFrame:
        """Read one partition. Raises if it is not loaded, so a missing period is never mistaken for an empty one."""
        if not self.has_partition(table, partition):
            raise ValueError(f"{partition} of {table.name} has not been loaded")
        return self.read(table, [partition])

    def published_steps(self, table: Table, steps: Sequence[str]) -> list[str]:
        """Return the subset of ``steps`` that this run has published to the table."""
        published = {name.partition("-")[2] for name in self._receipts(table).names()}
        return [step for step in steps if self._receipt_name(step) in published]

    def overwrite(
        self, table: Table, df: DataFrame, *, step: str, audit: Audit | None = None
    ) -> None:
        """Overwrite the whole table. ``audit`` receives the staged rows and can reject them by raising."""
        self._load(table, df, step, lambda stored, written: written, audit)

    def overwrite_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[object], *, step: str
    ) -> None:
        """Overwrite exactly the given partitions, including those with no rows in ``df``."""
        partition_names = _format_partition_names(partitions)
        self.overwrite_where(
            table, df, partition_names.__contains__, step=step, at_least=partition_names
        )

    def overwrite_where(
        self,
        table: Table,
        df: DataFrame,
        predicate: Callable[[str], bool],
        *,
        step: str,
        at_least: Iterable[object] = (),
    ) -> None:
        """Overwrite exactly the partitions whose string value matches ``predicate``.

        Partitions in ``at_least`` are marked as loaded even if ``df`` has no rows for them.
        """
        empty_partitions = {name: [] for name in _format_partition_names(at_least)}
        self._load(
            table,
            df,
            step,
            lambda stored, written: _replace_in_manifest(
                stored, empty_partitions | written, predicate
            ),
        )

    def append(self, table: Table, df: DataFrame, *, step: str) -> None:
        """Append rows. Keys are only validated within the load, so the caller must exclude existing keys."""
        self._load(table, df, step, _append_to_manifest)

    def merge(
        self, table: Table, existing_df: DataFrame, new_df: DataFrame, *, step: str
    ) -> DataFrame:
        """Replace the stored rows in ``existing_df`` with ``new_df``, writing only the rows that differ.

        The changes are merged on read until :meth:`fold` compacts them into the base data.

        Returns:
            The rows written by this call, each with a ``change`` of inserted, updated or deleted.
        """
        changes = compute_row_changes(
            table.bind(existing_df), table.bind(new_df), table.placed_key
        )
        return self.merge_changes(table, changes, step=step)

    def merge_changes(
        self,
        table: Table,
        changes: DataFrame,
        *,
        step: str,
        partition: str | None = None,
    ) -> DataFrame:
        """Like :meth:`merge`, but takes precomputed change records: one row per key, with a ``change`` column.

        If they all belong to one partition, pass it as ``partition`` to avoid sorting them by partition and
        reading them back to count them.
        """
        return self._load(
            _add_string_columns(table, "change"),
            changes,
            step,
            _append_to_manifest,
            is_merge=True,
            partition=partition,
        )

    def fold(self, table: Table) -> None:
        """Compact each partition fragmented by merges and appends into a single base load."""
        if to_compact := [
            name for name, folders in self._contents(table).items() if len(folders) > 1
        ]:
            df = self.read(table, to_compact).hint(
                "rebalance", *filter(None, [table.partition_by])
            )
            self.overwrite_partitions(table, df, to_compact, step="fold")

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of superseded, rejected and interrupted loads, for a retention policy to clean up."""
        referenced, unreferenced = _get_referenced_folders(self._contents(table)), []
        for load_folder in self._loads(table).names():
            written = _get_referenced_folders(self._written(table, load_folder))
            unreferenced += (
                sorted(written - referenced) if written & referenced else [load_folder]
            )
        return [self._path(table, folder) for folder in unreferenced]

    def _load(
        self,
        table: Table,
        df: DataFrame,
        step: str,
        update_manifest: Callable[[Manifest, Manifest], Manifest],
        audit: Audit | None = None,
        is_merge: bool = False,
        partition: str | None = None,
    ) -> DataFrame:
        commit_log = self._receipts(table)
        commit_suffix = self._receipt_name(step)
        prior_commits = commit_log.names()
        if self.run_id is not None and any(
            commit.endswith(commit_suffix) for commit in prior_commits
        ):
            log.info(
                "%s: '%s' was already published by run %s",
                table.name,
                step,
                self.run_id,
            )
            return table.empty(self.spark)

        version = int(prior_commits[-1].split("-")[0]) + 1 if prior_commits else 1
        load_folder = (
            f"{_CHANGES if is_merge else 'load=rows'}-{version:010d}-{uuid.uuid4().hex}"
        )
        row_count = self._write(table, df, load_folder, partition)
        written = self._written(table, load_folder)
        manifest = update_manifest(
            _read_latest_manifest(commit_log, prior_commits), written
        )

        staged_df = self._scan(table, _get_referenced_folders(written))
        if update_manifest is _append_to_manifest and (
            staged_df.isEmpty() if row_count is None else row_count == 0
        ):
            log.info("%s: '%s' changes nothing", table.name, step)
            return staged_df
        upserts_df = staged_df.filter("change <> 'deleted'") if is_merge else staged_df
        require_constraints(upserts_df, table.name, table.key, table.enums, row_count)
        if audit:
            audit(staged_df)

        if commit_log.names() != prior_commits:
            raise RuntimeError(
                f"{table.name}: another writer published during '{step}'"
            )
        commit = {"run_id": self.run_id, "step": step, "contents": manifest}
        commit_log.add_text(
            f"{version:010d}-{commit_suffix}", json.dumps(commit, indent=1)
        )
        log.info("%s: published '%s'", table.name, step)
        return staged_df

    def _write(
        self,
        table: Table,
        df: DataFrame,
        load_folder: str,
        partition: str | None = None,
    ) -> int | None:
        """Write a load. If ``partition`` is given, return the row count observed during the write."""
        partition_cols = [table.partition_by] if table.partition_by else []
        df = table.bind(df)
        path = self._path(table, load_folder)
        observation = Observation()
        if partition is not None:
            partition_col = partition_cols.pop()
            # Embed the check in an output column, since a filter could be pushed ahead of those that select the rows.
            data_col = next(name for name in table.columns if name != partition_col)
            partition_error = raise_error(
                f"the load has rows outside partition {partition}"
            )
            df = df.withColumn(
                data_col,
                when(col(partition_col) == partition, col(data_col)).otherwise(
                    partition_error
                ),
            )
            df = df.drop(partition_col)
            path = f"{path}/{partition_col}={quote(partition, safe='')}"
            df = df.observe(observation, count("*").alias("size"))
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(path, compression=_COMPRESSION)
        return None if partition is None else observation.get["size"]

    def _written(self, table: Table, load_folder: str) -> Manifest:
        """Return a manifest of the folders written by one load."""
        if not table.partition_by:
            return {"": [load_folder]}
        return {
            unquote(name.partition("=")[2]): [f"{load_folder}/{name}"]
            for name in self._loads(table, load_folder).names()
        }

    def _contents(self, table: Table) -> Manifest:
        """Return the table's current manifest."""
        commit_log = self._receipts(table)
        return _read_latest_manifest(commit_log, commit_log.names())

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(
            _add_string_columns(table, "load").schema
        ).option("basePath", self._path(table))
        return reader.parquet(
            *(self._path(table, folder) for folder in sorted(folders))
        ).selectExpr(*table.columns)

    def _receipt_name(self, step: str) -> str:
        return f"{hashlib.sha256(json.dumps([self.run_id, step]).encode()).hexdigest()[:24]}.json"

    def _path(self, table: Table, *parts: str) -> str:
        return "/".join([self.root, table.name, "_loads", *parts])

    def _loads(self, table: Table, *parts: str) -> Folder:
        return Folder(self.spark.sparkContext, self._path(table, *parts))

    def _receipts(self, table: Table) -> Folder:
        return Folder(self.spark.sparkContext, f"{self.root}/{table.name}/_receipts")


def _read_latest_manifest(commit_log: Folder, commit_files: Sequence[str]) -> Manifest:
    return (
        json.loads(commit_log.read_text(commit_files[-1]))["contents"]
        if commit_files
        else {}
    )


def _add_string_columns(table: Table, *column_names: str) -> Table:
    return dataclasses.replace(
        table, columns={**table.columns, **dict.fromkeys(column_names, "string")}
    )


def _append_to_manifest(stored: Manifest, written: Manifest) -> Manifest:
    return stored | {
        name: stored.get(name, []) + folders for name, folders in written.items()
    }


def _replace_in_manifest(
    stored: Manifest, written: Manifest, predicate: Callable[[str], bool]
) -> Manifest:
    if unexpected_partitions := sorted(name for name in written if not predicate(name)):
        raise ValueError(
            f"the load has rows outside its partitions, in {unexpected_partitions}"
        )
    return {
        name: folders for name, folders in stored.items() if not predicate(name)
    } | written


def _get_referenced_folders(manifest: Manifest) -> set[str]:
    return {folder for folders in manifest.values() for folder in folders}


def _format_partition_names(values: Iterable[object]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}
