"""Multi-step pipelines that process a full period on one database.

Each step is published separately, and metrics on the resulting state are written to a journal
table. Rerunning a job with the same output resumes after the last completed step.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import steps
from carrel.functions.loans import TOTAL_TYPE
from carrel.operators.core.joins import union_all
from carrel.operators.enquiries import filter_by_kind
from carrel.policy import OVERDUE, PENDING, RETURNED, RUN_DATE
from carrel.sources import clustered
from carrel.sources.catalog import get_default_database, register_database
from carrel.sources.copies import KEY_COLUMN, LAYOUTS
from carrel.sources.library import Library, run_concurrently
from carrel.sources.schemas import IMPORT_TABLES
from carrel.sources.scratch import materialize, short_lived_scratch
from carrel.sources.tables import Append, Replace


def keep_database_current(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Run a period's loads, registrations, desk transactions and maintenance on a SQL database.

    After each step, the database is re-registered in the catalog and a summary row queried from it
    is appended to `period_journal`. Returns that journal. The database name defaults to one derived
    from the output folder.
    """
    job = "keep_database_current"
    journal = "period_journal"
    source = Library.open(spark, folder)
    previous_run = source.earlier_run(job, output)
    database = database or get_default_database(previous_run)
    pipeline = {
        "open": steps.store_afresh,
        **{
            f"load_{table}": partial(steps.load_table, table=table)
            for table in IMPORT_TABLES
        },
        "register_members": partial(steps.register_members, as_of=as_of),
        "close_desk_period": partial(steps.close_desk_period, as_of=as_of),
        "mark_overdue_loans": partial(steps.mark_overdue_loans, as_of=as_of),
        "recompute_fines": steps.recompute_fines,
        "archive_loans": partial(steps.archive_loans, as_of=as_of),
    }

    def register_and_summarize(state: Library, step_name: str) -> DataFrame:
        register_database(state, database)
        return _summarize_database(spark, database).select(
            F.lit(step_name).alias("job"), "*"
        )

    state = _run_in_steps(
        source, job, previous_run.folder, pipeline, journal, register_and_summarize
    )
    register_database(state, database)
    return state.table(journal)


def keep_indexes_current(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = RUN_DATE
) -> DataFrame:
    """Run a book load, desk transactions and maintenance, keeping four clustered copies in sync.

    After each step, the copies are queried for the enquiry keys: searched authors, their books'
    titles and loans, and the requested members' loans. Per-key aggregates are appended to
    `lookup_journal`, which is returned.
    """
    pipeline = {
        "open": lambda library: steps.store_afresh(library)
        | clustered.copies(library, LAYOUTS),
        "load_books": partial(steps.load_table, table="books"),
        "issue_books": partial(steps.issue_books, as_of=as_of),
        "apply_status_changes": steps.apply_status_changes,
        "recompute_fines": steps.recompute_fines,
        "archive_loans": partial(steps.archive_loans, as_of=as_of),
    }
    job = "keep_indexes_current"
    journal = "lookup_journal"
    source = Library.open(spark, folder)
    state = _run_in_steps(
        source,
        job,
        output,
        pipeline,
        journal,
        lambda library, _: _summarize_lookups(library),
    )
    return state.table(journal)


def _run_in_steps(
    source: Library,
    job: str,
    output: str | None,
    pipeline: Mapping[str, Callable[[Library], steps.Step]],
    journal: str,
    summarize: Callable[[Library, str], DataFrame],
) -> Library:
    """Publish one batch per step, each including the previous step's journal entry.

    A final batch writes the last step's entry. A batch's step and journal entry only read the
    starting snapshot, so they are computed concurrently.
    """
    step_names = list(pipeline)
    state = source.earlier_run(job, output)
    if not state.version:
        state = source.publish(job, state.folder)

    def compute_changes(snapshot: Library, batch_id: int, task: str) -> steps.Step:
        if task != journal:
            return pipeline[task](snapshot)
        entry = summarize(snapshot, step_names[batch_id - 1]).select(
            F.lit(batch_id - 1).alias("step"), "*"
        )
        return {journal: Append(entry) if batch_id > 1 else Replace(entry)}

    for batch_id in range(
        0 if state.batch_id is None else state.batch_id + 1, len(step_names) + 1
    ):
        tasks = step_names[batch_id : batch_id + 1] + ([journal] if batch_id else [])
        with short_lived_scratch(source.spark):
            results = run_concurrently(
                source.spark, partial(compute_changes, state, batch_id), tasks
            )
            state = state.advance(batch_id, **ChainMap(*results.values()))
    return state


def _summarize_database(spark: SparkSession, database: str) -> DataFrame:
    df = spark.sql(f"""
        SELECT 'loan' AS kind, NULL AS copies, transaction_id, status, fine_amount
        FROM {database}.loans
        UNION ALL SELECT 'book', available_copies, NULL, NULL, NULL FROM {database}.books
        UNION ALL SELECT 'member', NULL, NULL, NULL, NULL FROM {database}.members
        UNION ALL SELECT 'archive', NULL, NULL, NULL, fine_amount FROM {database}.loan_archive
        """)
    kinds = ("book", "member", "loan", "archive")
    return df.agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in kinds],
        F.sum("copies").alias("copies_available"),
        F.max("transaction_id").alias("last_transaction_id"),
        F.count_if(F.col("status") == PENDING).alias("pending_loans"),
        F.count_if(F.col("status") == OVERDUE).alias("overdue_loans"),
        F.sum("fine_amount").cast(TOTAL_TYPE).alias("fine_total"),
    )


def _summarize_lookups(state: Library) -> DataFrame:
    enquiries = state.table("enquiries")
    books = materialize(
        clustered.lookup_by_keys(
            state, "books_by_author", filter_by_kind(enquiries, "search")
        )
    )
    lookup_keys = {
        "books_by_title": books,
        "loans_by_book": books,
        "loans_by_member": filter_by_kind(enquiries, "history"),
    }
    results = run_concurrently(
        state.spark,
        lambda name: clustered.lookup_by_keys(state, name, lookup_keys[name]),
        lookup_keys,
    )
    results["books_by_author"] = books
    return union_all(_aggregate_by_key(name, df) for name, df in results.items())


def _aggregate_by_key(layout_name: str, df: DataFrame) -> DataFrame:
    null_col = F.lit(None).cast("bigint")
    if LAYOUTS[layout_name].table == "books":
        copies = F.sum("available_copies")
        returned = null_col
        fines = null_col
    else:
        copies = null_col
        returned = F.count_if(df.status == RETURNED)
        fines = F.sum("fine_amount")
    key_value = F.col(KEY_COLUMN).cast("string").alias("key_value")
    return df.groupBy(F.lit(layout_name).alias("layout"), key_value).agg(
        F.count("*").alias("row_count"),
        copies.alias("copies_available"),
        returned.alias("returned_loans"),
        fines.cast(TOTAL_TYPE).alias("fine_total"),
    )
