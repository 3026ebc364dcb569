"""Read the tables in a library folder and atomically commit new snapshots.

An unversioned folder stores each table as `<name>.parquet`. A job never writes to its input folder.
It writes changed data to a new subfolder of its output, then commits a small manifest,
`_versions/<n>.json`, that records the location of every table. Readers use the latest manifest,
so they see all of a job's changes or none. An interrupted job leaves only orphan files, and a rerun
starts from the same input and produces the same tables. Any bucketed copies of a table are updated
in the same commit.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carrel.sources import files
from carrel.sources.copies import LAYOUTS, AmendCopy, CopyFiles, SyncCopy
from carrel.sources.schemas import TRACKING_SCHEMAS, SCHEMAS, to_ddl
from carrel.sources.scratch import materialize, release, create_trial_folder
from carrel.sources.tables import (
    Change,
    Replace,
    TableFiles,
    Touched,
    get_target_partition_rows,
)

# Number of tables written in parallel per commit, so that small ones don't leave the cluster idle.
CONCURRENT_WRITES = 8

T = TypeVar("T")


@dataclass(frozen=True)
class Library:
    """An immutable snapshot of a library.

    `origin` is the unversioned folder that this snapshot derives from. Tables that no job has
    published are read from there, so feeds keep the same landing location across versions. `writer`
    identifies the job that published this snapshot and its input folder. `batch_id` is the last
    committed batch, if the job runs in batches.
    """

    spark: SparkSession
    folder: str
    origin: str
    published: Mapping[str, TableFiles] = field(default_factory=dict)
    version: int = 0
    writer: str | None = None
    batch_id: int | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Library":
        """Load the latest snapshot from an unversioned folder or a job's output folder."""
        folder = files.qualify_path(spark, str(folder))
        version = _find_latest_version(spark, folder)
        if not version:
            return cls(spark, folder, origin=folder)
        manifest = json.loads(
            files.read_text(spark, _get_version_path(folder, version))
        )
        published = {
            name: (CopyFiles if name in LAYOUTS else TableFiles)(**entry)
            for name, entry in manifest["tables"].items()
        }
        origin = manifest["origin"]
        writer = manifest["writer"]
        batch_id = manifest["batch_id"]
        return cls(spark, folder, origin, published, version, writer, batch_id)

    @property
    def books(self) -> DataFrame:
        return self.table("books")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @property
    def loan_archive(self) -> DataFrame:
        return self.table("loan_archive")

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally selecting a subset of columns."""
        if name not in self._frames:
            self._frames[name] = self.locate(name).read(self.spark)
        df = self._frames[name]
        if columns is None:
            return df
        if unknown_columns := [
            column for column in columns if column not in df.columns
        ]:
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
        return df.select(*columns)

    def locate(self, name: str) -> TableFiles:
        """Resolve a table name to its files. A missing archive is treated as empty."""
        if name in self.published:
            return self.published[name]
        if name in TRACKING_SCHEMAS:
            return TableFiles(to_ddl(TRACKING_SCHEMAS[name]))
        if name not in SCHEMAS:
            known_tables = ", ".join(sorted({*SCHEMAS, *self.published}))
            raise ValueError(f"no table {name}; the tables are {known_tables}")
        path = f"{self.origin}/{name}.parquet"
        is_missing = name == "loan_archive" and not files.exists(self.spark, path)
        return TableFiles(to_ddl(SCHEMAS[name]), [] if is_missing else [path])

    def touched(self, name: str, keys_df: DataFrame) -> Touched:
        """Return a table's partitions for the values in the single-column `keys_df`."""
        return self.locate(name).touched_by(keys_df)

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return a pruned scan of a table that includes every row with an ID in `keys_df`."""
        return self.locate(name).near(keys_df)

    def highest(self, name: str, column: str) -> DataFrame:
        """Return a pruned scan of a table that includes the maximum value of `column`."""
        return self.locate(name).highest(self.spark, column)

    def partitioned(self, **columns: str) -> dict[str, Change]:
        """Return changes that range-partition each named table by its column, for pruned lookups.

        Tables that are already partitioned or fit in a single partition are skipped.
        """
        return {
            name: Replace(self.table(name), by=column)
            for name, column in columns.items()
            if not self.locate(name).range_column
            and self.table(name).count() > get_target_partition_rows(self.spark)
        }

    def earlier_run(self, job: str, output: str | None) -> "Library":
        """Return the latest snapshot that `job` published to `output`, or version 0 if none.

        Without `output`, a new temporary folder is used for a trial run. A folder written by
        another job, or by the same job from a different input, is rejected because a new version
        would supersede its results.
        """
        previous = Library.open(self.spark, output or create_trial_folder(self.spark))
        if previous.folder in (self.folder, self.origin):
            raise ValueError(
                f"{previous.folder} is an input of this job and cannot be its output"
            )
        if previous.writer not in (None, self._writer(job)):
            raise ValueError(
                f"{previous.folder} already holds the output of {previous.writer}"
            )
        return previous

    def publish(self, job: str, output: str | None, /, **changes: Change) -> "Library":
        """Commit this snapshot, with a job's per-table changes, as the latest version in `output`."""
        previous = self.earlier_run(job, output)
        target = replace(
            self,
            folder=previous.folder,
            version=previous.version,
            writer=self._writer(job),
        )
        return target._write(None, changes)

    def advance(self, batch_id: int | None, /, **changes: Change) -> "Library":
        """Commit one batch's changes as the next version in this snapshot's folder."""
        return self._write(batch_id, changes)

    def _writer(self, job: str) -> str:
        return f"{job} on {self.folder}"

    def _write(self, batch_id: int | None, changes: Mapping[str, Change]) -> "Library":
        version = self.version + 1
        attempt_folder = f"{self.folder}/v{version}-{uuid4().hex[:8]}"
        written = run_concurrently(
            self.spark, partial(self._store, changes, attempt_folder), changes
        )
        published = dict(self.published)
        for tables in written.values():
            published |= tables
        manifest = {
            "origin": self.origin,
            "writer": self.writer,
            "batch_id": batch_id,
            "tables": {name: asdict(table) for name, table in published.items()},
        }
        manifest_json = json.dumps(manifest, indent=1)
        files.create_text(
            self.spark, _get_version_path(self.folder, version), manifest_json
        )
        return replace(self, published=published, version=version, batch_id=batch_id)

    def _store(
        self, changes: Mapping[str, Change], folder: str, name: str
    ) -> dict[str, TableFiles]:
        """Write one table's change, then propagate it to any bucketed copies of the table."""

        def write_change(table: str, change: Change) -> TableFiles:
            before = (
                self.locate(table)
                if table in {*self.published, *SCHEMAS, *TRACKING_SCHEMAS}
                else None
            )
            return change.write(before, f"{folder}/{table}.{change.file_extension}")

        change = changes[name]
        after = write_change(name, change)
        unchanged_copies = (self.published.keys() & LAYOUTS.keys()) - changes.keys()
        if not (
            copies := [
                copy for copy in sorted(unchanged_copies) if LAYOUTS[copy].table == name
            ]
        ):
            return {name: after}
        if all(AmendCopy.suits(LAYOUTS[copy], change) for copy in copies):
            amended_copies = run_concurrently(
                self.spark,
                lambda copy: write_change(copy, AmendCopy(LAYOUTS[copy], change)),
                copies,
            )
            return {name: after, **amended_copies}
        delta_df = materialize(change.moves(self.spark, self.locate(name), after))
        synced_copies = run_concurrently(
            self.spark,
            lambda copy: write_change(copy, SyncCopy(LAYOUTS[copy], after, delta_df)),
            copies,
        )
        release(delta_df)
        return {name: after, **synced_copies}


def run_concurrently(
    spark: SparkSession, func: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run `func` for each name in a thread pool and return the results by name.

    All calls finish before any error is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def _get_version_path(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version}.json"


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version number in a folder, or 0 if there is none.

    Versions are contiguous, so exponential search finds the latest without listing the many
    manifests that a streaming job writes.
    """
    latest, step = 0, 1
    while step:
        if files.exists(spark, _get_version_path(folder, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
