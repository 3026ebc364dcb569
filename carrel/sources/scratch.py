"""Materialize intermediate results to shared storage so that they survive executor loss.

Each process creates a randomly named scratch folder under `spark.checkpoint.dir` and deletes it on
exit. Nothing outside that folder is ever deleted.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from carrel.sources import files

# Scratch tables are read only once or twice. Disabling dictionary encoding speeds up writes and
# makes file size a better estimate of broadcast size. Page size checks start at one row, because a
# single row may fill a page.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Parquet v2 encodings bit-pack integers to their minimum width.
_COMPRESSION_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[files.ManagedFolder | None] = ContextVar(
    "short_lived", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carrel-"))
    return sc.getCheckpointDir()


@cache
def _get_process_folder(spark: SparkSession, shared: str) -> files.ManagedFolder:
    folder = files.ManagedFolder(spark, shared, "carrel-scratch")
    folder.remove_at_exit()
    return folder


def create_trial_folder(spark: SparkSession) -> str:
    """Create an output folder for a trial run. It is deleted when the process exits."""
    return files.ManagedFolder(
        spark, _get_process_folder(spark, get_checkpoint_folder(spark)).path, "trial"
    ).path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using `spark` if given.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and
    gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    folder = _create_table_folder(spark)
    rows.write.options(**_WRITE_OPTIONS).parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_in_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that joins and grouping on it avoid a shuffle.

    The input should already be hash-partitioned by `key` into `num_buckets` partitions. Spark reads
    bucketing metadata only from its catalog, so the table is registered just long enough to load it.
    """
    spark = rows.sparkSession
    temp_table = f"carrel_draft_{uuid4().hex}"
    folder = _create_table_folder(spark)
    writer = rows.write.options(**_WRITE_OPTIONS, **_COMPRESSION_OPTIONS).bucketBy(
        num_buckets, key
    )
    writer.saveAsTable(temp_table, "parquet", path=folder.path)
    materialized_df = spark.table(temp_table)
    spark.sql(f"DROP TABLE {temp_table}")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _create_table_folder(spark: SparkSession) -> files.ManagedFolder:
    parent = _scoped_folder.get() or _get_process_folder(
        spark, get_checkpoint_folder(spark)
    )
    return files.ManagedFolder(spark, parent.path, "table")


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing materialized DataFrames, which must not be read again.

    Other DataFrames are ignored, so a loop can safely pass its initial input.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate across loop iterations.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables materialized within this context."""
    folder = files.ManagedFolder(
        spark, _get_process_folder(spark, get_checkpoint_folder(spark)).path, "block"
    )
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()
