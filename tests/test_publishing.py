"""Tests for atomic multi-table publishing and rerunning interrupted jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carrel import Library
from carrel.plans import discover_jobs
from carrel.plans.storage import layout
from carrel.sources import catalog, files, scratch, tables
from carrel.sources.schemas import STORED_SCHEMAS
from carrel.sources.tables import Append, Create, Replace
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    configured,
    append_feed_file,
    rows,
    count_rows_written,
    write_library,
)


def collect_published_tables(spark, folder) -> dict:
    library = Library.open(spark, folder)
    return {name: collect_multiset(library.table(name)) for name in library.published}


def test_failed_write_preserves_previous_state(spark, awkward, output):
    source = Library.open(spark, awkward)
    source.publish(
        "a test", output, books=Replace(source.books), loans=Replace(source.loans)
    )
    failing_loans = source.loans.withColumn(
        "status", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        books_change = Replace(source.books.limit(1))
        source.publish(
            "a test", output, books=books_change, loans=Replace(failing_loans)
        )
    expected = {
        "books": collect_multiset(source.books),
        "loans": collect_multiset(source.loans),
    }
    assert collect_published_tables(spark, output) == expected


@pytest.mark.parametrize(
    "name",
    ["archive_loans", "load_loans"],
)
def test_rerun_is_idempotent_after_interrupted_or_completed_run(
    spark, awkward, output, monkeypatch, name
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    job = discover_jobs()[name]
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "create_text", raise_interrupt)
        job(spark, awkward, output)
    assert collect_published_tables(spark, output) == {}

    assert_matches_sql(job(spark, awkward, output), name, awkward)
    expected = collect_published_tables(spark, output)
    job(spark, awkward, output)
    assert collect_published_tables(spark, output) == expected


def test_publish_rejects_input_folder_as_output(spark, awkward, output):
    published = Library.open(spark, awkward).publish("a test", output)
    for folder in (output, f"{awkward}/"):
        with pytest.raises(ValueError, match="is an input"):
            published.publish("a test", folder)


def test_open_reads_latest_version_and_versions_are_immutable(spark, awkward, output):
    initial_state = state = Library.open(spark, awkward).publish("a test", output)
    for batch_id in range(20):
        state = state.advance(batch_id)
        assert Library.open(spark, output).batch_id == batch_id
    with pytest.raises(FileExistsError):
        initial_state.advance(0)


@pytest.mark.usefixtures("thin_partitions")
def test_change_rewrites_only_affected_partitions(spark, awkward, output):
    state = Library.open(spark, awkward).publish(
        "a test", output, log=Replace(spark.range(200))
    )
    state = state.advance(
        0, log=state.touched("log", spark.range(0)).replace_keys(spark.range(0))
    )
    before = set(state.locate("log").folders)

    affected = state.touched("log", spark.range(100, 102))
    assert 2 <= affected.rows.count() <= 35
    with pytest.raises(ValueError, match="did not touch"):
        state.advance(1, log=affected.replace_keys(spark.range(1)))
    with pytest.raises(TypeError):
        state.advance(1, log=Append(spark.sql("SELECT 0.5 AS id")))
    state = state.advance(1, log=affected.replace_keys(spark.range(101, 102)))
    state = state.advance(2, log=Append(spark.range(900, 901)))

    after = set(state.locate("log").folders)
    assert (len(before - after), len(after - before)) == (1, 2)
    reopened = Library.open(spark, output)
    ids = sorted(n for (n,) in rows(reopened.table("log")))
    assert ids == [*range(100), *range(101, 200), 900]
    assert rows(reopened.highest("log", "id")) == [(900,)]


def test_setup_library_creates_four_empty_tables_from_empty_input(spark, empty, output):
    for _ in range(2):
        discover_jobs()["setup_library"](spark, empty, output, "village")
    for name, columns in STORED_SCHEMAS.items():
        table = spark.table(f"village.{name}")
        assert table.dtypes == list(columns.items()) and table.isEmpty()


def test_register_database_refuses_to_drop_managed_tables(spark, awkward):
    spark.sql("CREATE DATABASE theirs")
    spark.range(1).write.saveAsTable("theirs.books")
    with pytest.raises(ValueError, match="managed"):
        catalog.register_database(Library.open(spark, awkward), "theirs")


def test_scan_table_rejects_unknown_tables_and_columns(spark, awkward):
    for name, columns in STORED_SCHEMAS.items():
        assert layout.scan_table(spark, awkward, name).dtypes == list(columns.items())
    with pytest.raises(ValueError, match="no table shelves"):
        layout.scan_table(spark, awkward, "shelves")
    with pytest.raises(ValueError, match="no column colour"):
        layout.scan_table(spark, awkward, "books", ["title", "colour"])


@pytest.mark.usefixtures("thin_partitions")
def test_appends_use_tiered_compaction_and_are_partitioned_when_large(
    spark, empty, output, monkeypatch
):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 2)
    state = Library.open(spark, empty).publish(
        "a test", output, log=Create("id bigint")
    )
    rows_written = []
    for n in range(9):
        before = state
        state = state.advance(n, log=Append(spark.range(n, n + 1), by="id"))
        rows_written.append(count_rows_written(before, state, "log"))
    assert rows_written == [1, 1, 3, 1, 1, 3, 7, 1, 1]

    for n, ids in enumerate(
        [spark.range(9, 120), spark.range(120, 121), spark.range(121, 122)], 9
    ):
        before = state
        state = state.advance(n, log=Append(ids, by="id"))
    assert set(before.locate("log").folders) < set(state.locate("log").folders)
    assert sorted(rows(state.table("log"))) == [(n,) for n in range(122)]
    assert (
        2
        <= state.highest("log", "id").count()
        < 40
        > state.touched("log", ids).rows.count()
    )


@pytest.mark.usefixtures("thin_partitions")
@pytest.mark.parametrize("partitioned", [False, True])
def test_archive_loans_partitions_by_year_and_skips_unaffected_files(
    spark, tmp_path, output, partitioned
):
    def make_loan(loan_id: int) -> dict:
        return_date = date(2021 + loan_id % 2 if loan_id < 20 else 2025, 1, 1)
        return {
            "transaction_id": loan_id,
            "status": "Returned",
            "return_date": return_date,
        }

    folder = tmp_path / "a branch"
    folder.mkdir()
    write_library(folder, loans=None, loan_archive=None)
    for start in range(0, 150, 30):
        append_feed_file(
            folder, "loans", [make_loan(n) for n in range(start, start + 30)]
        )
    append_feed_file(folder, "loan_archive", [make_loan(-2), {"transaction_id": -1}])
    before = Library.open(spark, folder)
    if partitioned:
        before = before.publish(
            "a test", None, **before.partitioned(loans="transaction_id")
        )

    discover_jobs()["archive_loans"](spark, before.folder, output)
    after = Library.open(spark, output)
    rewritten_files = set(before.loans.inputFiles()) - set(after.loans.inputFiles())
    assert len(rewritten_files) == 1 and len(before.loans.inputFiles()) >= 5
    assert sorted(rows(after.loans, "transaction_id")) == [(n,) for n in range(20, 150)]
    catalog.register_database(after, "purged")
    assert collect_multiset(spark.table("purged.loans")) == collect_multiset(
        after.loans
    )
    assert collect_multiset(spark.table("purged.loan_archive")) == collect_multiset(
        after.loan_archive
    )

    archive_2021 = layout.scan_table(
        spark, output, "loan_archive", ["transaction_id"], 2021
    )
    assert sorted(rows(archive_2021)) == [(n,) for n in range(-2, 20, 2)]
    assert len(archive_2021.inputFiles()) == len(after.loan_archive.inputFiles()) - 1

    discover_jobs()["archive_loans"](spark, output, f"{output}-again")
    assert Library.open(spark, f"{output}-again").published == after.published


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "theirs.parquet").touch()

    def list_parquet_files() -> set[Path]:
        return set(tmp_path.rglob("*.parquet"))

    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained = scratch.materialize(spark.range(3))
            before = list_parquet_files()
            with scratch.short_lived_scratch(spark):
                scratch.materialize(spark.range(3))
                assert list_parquet_files() > before
            scratch.release(scratch.materialize(spark.range(3)), retained.limit(1))
    assert list_parquet_files() == before > {tmp_path / "theirs.parquet"}
    assert retained.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_sets_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_checkpoint_folder(session)
        == scratch.get_checkpoint_folder(session)
        == checkpoint_dirs[1]
    )
