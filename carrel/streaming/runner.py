"""Run streaming jobs with exactly-once semantics.

Each micro-batch publishes one version of the output folder, tagged with its batch id. If the stream
stops before publishing, Spark replays the batch against the unchanged previous version. If it stops
after publishing but before Spark commits the batch to the checkpoint, the replay is skipped.

No stream sets an event-time watermark: data may arrive arbitrarily late and is never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carrel.sources import files
from carrel.sources.catalog import register_database
from carrel.sources.feeds import deduplicate_against_log
from carrel.sources.library import Library
from carrel.sources.scratch import materialize, short_lived_scratch
from carrel.sources.tables import Change, Create

# Deduplication log of every `seq` processed by a job with `once_per_seq` set.
DELIVERY_LOG = "deliveries"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class that defines a streaming job's source and its table changes per micro-batch.

    Jobs that count rows should set `once_per_seq` so that duplicate deliveries are filtered out.
    """

    feed: str
    once_per_seq = False

    @property
    def name(self) -> str:
        return f"the stream {type(self).__name__}"

    def opening_tables(self, library: Library) -> dict[str, Change]:
        """Return the changes that initialize the job's tables before the first batch."""
        return {}

    def refreshed_tables(self, library: Library) -> dict[str, Change]:
        """Return the tables to recompute on resume, since the job's settings may have changed."""
        return {}

    def read(self, library: Library, files_per_batch: int | None) -> DataFrame:
        """Return the job's transformed input stream."""
        return self.transform(read_feed(library, self.feed, files_per_batch))

    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups a batch updated."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, library: Library) -> dict[str, Change]:
        """Return the changes to the current state for one micro-batch of the transformed feed."""


def read_feed(
    library: Library, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream with its declared schema, oldest files first."""
    feed = library.locate(name)
    if not files.exists(library.spark, feed.folders[0]):
        raise FileNotFoundError(feed.folders[0])
    reader = library.spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{library.origin}/{{{name}.parquet}}")


def start(
    job: StreamJob,
    source: Library,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Start the job, or resume it if `output` contains a previous run.

    With a trigger `interval` such as "1 minute", the stream keeps polling. Without one, it processes
    the available data and stops. If given, `database` is updated to point to each published state.
    """
    spark, stream = source.spark, job.read(source, files_per_batch)
    previous_run = source.earlier_run(job.name, output)
    checkpoint = f"{previous_run.folder}/_checkpoint"
    state = _get_initial_state(job, source, previous_run, checkpoint)
    if database:
        register_database(state, database)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal state
        with short_lived_scratch(spark):
            state = _process_batch(job, state, batch, batch_id)
        if database:
            register_database(state, database)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(spark):
        return writer.option("checkpointLocation", checkpoint).start()


def process_available_batches(
    job: StreamJob,
    source: Library,
    output: str | None = None,
    files_per_batch: int | None = None,
    database: str | None = None,
) -> Library:
    """Process all available data and return the resulting state."""
    output = source.earlier_run(job.name, output).folder
    query = start(job, source, output, files_per_batch, database=database)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Library.open(source.spark, output)


def _get_initial_state(
    job: StreamJob, source: Library, previous_run: Library, checkpoint: str
) -> Library:
    if previous_run.batch_id is None:
        delivery_log = {DELIVERY_LOG: Create("seq bigint")} if job.once_per_seq else {}
        return source.publish(
            job.name, previous_run.folder, **job.opening_tables(source), **delivery_log
        )
    if not files.exists(source.spark, checkpoint):
        raise ValueError(
            f"{previous_run.folder} holds batches but no checkpoint to resume from"
        )
    changes = job.refreshed_tables(previous_run)
    return (
        previous_run.advance(previous_run.batch_id, **changes)
        if changes
        else previous_run
    )


def _process_batch(
    job: StreamJob, state: Library, batch: DataFrame, batch_id: int
) -> Library:
    expected_id = 0 if state.batch_id is None else state.batch_id + 1
    if batch_id > expected_id:
        raise ValueError(
            f"{state.folder} lacks batch {expected_id}; its tables were replaced"
        )
    # Streaming `dropDuplicates` shuffles all copies of a row to one task; `distinct` deduplicates
    # map-side first. Replayed batches must be evaluated too, or the state store would not advance.
    # Reading the rows back in the caller's session enables AQE for the job's joins.
    rows = materialize(batch.distinct() if job.once_per_seq else batch, state.spark)
    if batch_id < expected_id:
        return state
    if not job.once_per_seq:
        return state.advance(batch_id, **job.apply(rows, state))
    deduplicated = deduplicate_against_log(state, DELIVERY_LOG, rows)
    changes = job.apply(deduplicated.rows, state)
    return state.advance(batch_id, **changes, **deduplicated.logged)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is configured, since query state can exceed the heap."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
