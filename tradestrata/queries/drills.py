"""Helpers that run streaming jobs batch by batch, with restarts or through a simulated crash."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradestrata.plans.bronze import BronzeTable
from tradestrata.plans.layers import Lakehouse
from tradestrata.queries.replay import Replay
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.streaming.consumer import Consumer
from tradestrata.streaming.ingest import IngestSettings, start_upsert

# The replay controls when batches arrive, so the job polls for new files almost continuously.
REPLAY_INTERVAL = "20 milliseconds"

_SIMULATED_CRASH_MESSAGE = "The crash that this drill rehearses"

JobStarter = Callable[[DataFrame, Consumer], StreamingQuery]


def create_replay_consumer(spark: SparkSession, **settings) -> Consumer:
    """Return a consumer with a new checkpoint and the replay trigger interval."""
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    return Consumer(checkpoint=checkpoint_dir, interval=REPLAY_INTERVAL, **settings)


def build_replay_ingest_settings(
    replay: Replay, lakehouse: Lakehouse, **settings
) -> IngestSettings:
    """Return settings for ingesting replayed messages into a lakehouse's bronze table."""
    return IngestSettings(
        **vars(lakehouse.bronze),
        source=replay.folder,
        checkpoint=f"{lakehouse.root}/checkpoints/ingest",
        interval=REPLAY_INTERVAL,
        **settings,
    )


def upsert_each_batch(archive: DataFrame, bronze: BronzeTable) -> BronzeTable:
    """Stream an archive into bronze, with one trigger and one table version per batch."""
    replay = Replay(archive)
    replay.play(
        start_upsert(replay.stream, bronze, create_replay_consumer(bronze.spark))
    )
    return bronze


def run_batch_by_batch(archive: DataFrame, start_job: JobStarter) -> None:
    """Run a job with one trigger per batch, stopping halfway and resuming from its checkpoint."""
    replay = Replay(archive)
    consumer = create_replay_consumer(archive.sparkSession)
    for until in (replay.halfway(), None):
        replay.play(start_job(replay.stream, consumer), until)


def run_backlog_with_restart(archive: DataFrame, start_job: JobStarter) -> None:
    """Drain half an archive with a batch-agnostic job, then restart it to process the rest."""
    replay = Replay(archive)
    consumer = create_replay_consumer(archive.sparkSession, drain=True)
    for until in (replay.halfway(), None):
        replay.deliver(until)
        start_job(replay.stream, consumer).awaitTermination()


def upsert_with_crash_recovery(
    replay: Replay, bronze: BronzeTable, consumer: Consumer
) -> None:
    """Crash the upsert between a write and its checkpoint commit, then restart it."""

    def write_and_crash(batch: DataFrame, label: str) -> None:
        bronze.apply(batch, label)
        raise RuntimeError(_SIMULATED_CRASH_MESSAGE)

    replay.play(start_upsert(replay.stream, bronze, consumer), replay.halfway())
    try:
        replay.play(consumer.start(replay.stream, write_and_crash))
    except StreamingQueryException as error:
        if _SIMULATED_CRASH_MESSAGE not in str(error):
            raise
    replay.play(start_upsert(replay.stream, bronze, consumer))
