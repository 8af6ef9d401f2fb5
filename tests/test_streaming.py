"""Tests for streaming job behavior across micro-batches, failures and restarts."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    timestamp_at,
    delivery,
    write_stream_file,
    create_feed_df,
    create_df,
    make_message,
    make_trade,
    create_df_from_tuples,
)
from tests.comparison import assert_rows_equal
from tradestrata import schemas
from tradestrata.analytics.audit import OBSERVATION_SCHEMA, count_torn_reads
from tradestrata.operators.routing import union_with_label
from tradestrata.plans.bronze import BronzeTable
from tradestrata.sources.folders import Folder
from tradestrata.sources.messages import read_file_stream
from tradestrata.sources.versioned import VersionedTable
from tradestrata.streaming import alerts, batch_log, live_layers, sessions, windows
from tradestrata.streaming.consumer import LATEST, Consumer
from tradestrata.streaming.ingest import (
    KEYLESS_TRADE_SCHEMA,
    IngestSettings,
    StreamSchema,
    start_ingest,
    start_upsert,
)
from tradestrata.streaming.lateness import LateTradeRouter
from tradestrata.streaming.resends import MessageDeduplicator

SECONDS_PER_DAY = 86_400


class CrashBeforeCommitConsumer(Consumer):
    """Consumer that fails after processing a batch, before committing it to the checkpoint."""

    def start(self, stream, handle):
        def handle_then_fail(batch_df, label):
            handle(batch_df, label)
            raise RuntimeError("killed")

        return super().start(stream, handle_then_fail)


class FileStreamHarness:
    """Writes input to a file stream and restarts the job under test on each run."""

    def __init__(
        self, spark, root: Path, start, schema=schemas.FEED_SCHEMA, **consumer_options
    ):
        self.folder = root / "inbox"
        self.start = start
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), schema)
        self.consumer = Consumer(
            checkpoint=str(root / "checkpoint"), drain=True, **consumer_options
        )

    def run(self, *rows):
        if rows:
            write_stream_file(self.folder, rows, self.schema)
        self.start(self.stream, self.consumer).awaitTermination()

    def run_through_a_crash(self, *rows):
        write_stream_file(self.folder, rows, self.schema)
        with pytest.raises(StreamingQueryException, match="killed"):
            self.start(
                self.stream, CrashBeforeCommitConsumer(**vars(self.consumer))
            ).awaitTermination()
        self.run()


@contextmanager
def unreadable(folder, spared_days=()):
    """Temporarily corrupt a table's Parquet files outside ``spared_days``, so reading them fails."""
    excluded_partitions = {
        f"day={int(timestamp_at(days=day).timestamp()) // SECONDS_PER_DAY}"
        for day in spared_days
    }
    files = (
        file
        for file in Path(folder).rglob("*.parquet")
        if file.parent.name not in excluded_partitions
    )
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"junk")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path / "bronze"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_upsert_writes_nothing_for_replayed_empty_or_missing_batches(
    spark, tmp_path, bronze
):
    harness = FileStreamHarness(
        spark, tmp_path, lambda stream, c: start_upsert(stream, bronze, c)
    )
    harness.run_through_a_crash(delivery("a"), delivery(None))
    write_stream_file(harness.folder, [], schemas.FEED_SCHEMA)
    harness.run()
    harness.run()
    assert len(bronze.version().changes) == 1
    assert_rows_equal(bronze.read().select("operation_id"), [("a",), (None,)])


def test_upsert_failure_terminates_query(spark, tmp_path, bronze):
    harness = FileStreamHarness(
        spark, tmp_path, lambda stream, c: start_upsert(stream.drop("price"), bronze, c)
    )
    with pytest.raises(StreamingQueryException, match="lacks"):
        harness.run(delivery())


def test_start_at_latest_skips_backlog_only_on_first_run(spark, tmp_path, bronze):
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: start_upsert(s, bronze, c), start_at=LATEST
    )
    harness.run(delivery("backlog"))
    harness.run(delivery("while stopped", batch=1))
    assert_rows_equal(bronze.read().select("operation_id"), [("while stopped",)])


def test_start_at_latest_on_empty_stream_skips_nothing(spark, tmp_path, bronze):
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: start_upsert(s, bronze, c), start_at=LATEST
    )
    harness.run()
    harness.run(delivery("first"))
    assert bronze.read().count() == 1


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, bronze, output):
    keyless_table = VersionedTable(spark, output, KEYLESS_TRADE_SCHEMA)
    harness = FileStreamHarness(
        spark,
        tmp_path,
        lambda stream, c: start_upsert(stream, bronze, c, keyless_table),
    )
    harness.run(delivery("a"))
    harness.consumer = replace(harness.consumer, checkpoint=str(tmp_path / "another"))
    harness.run(delivery("b", batch=1), delivery(None, batch=1))
    assert_rows_equal(bronze.read().select("operation_id"), [("a",), ("b",)])
    assert keyless_table.read().count() == 1


def test_crash_after_skipping_backlog_does_not_skip_new_data(
    spark, tmp_path, bronze, monkeypatch
):
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: start_upsert(s, bronze, c), start_at=LATEST
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="touch"):
        patch.delattr(Folder, "touch")
        harness.run(delivery("backlog"))
    harness.run(delivery("meanwhile", batch=1))
    assert_rows_equal(bronze.read().select("operation_id"), [("meanwhile",)])


def test_running_ingest_infers_fields_and_populates_added_column(
    spark, tmp_path, lakehouse, output
):
    source_dir = tmp_path / "inbox"
    checkpoint_path = str(tmp_path / "progress")
    stream_options = {
        "source": str(source_dir),
        "checkpoint": checkpoint_path,
        "interval": "20 milliseconds",
    }
    write_stream_file(
        source_dir,
        [make_message({"operation_id": "before", "channel": "web"})],
        schemas.MESSAGE_SCHEMA,
    )
    settings = IngestSettings(
        **vars(lakehouse.bronze), **stream_options, schema_path=output
    )
    query = start_ingest(spark, settings)
    try:
        query.processAllAvailable()
        bronze = lakehouse.bronze.open(spark)
        bronze.add_columns(
            schemas.build_schema(channel=schemas.STRING, urgent=schemas.BOOLEAN)
        )
        write_stream_file(
            source_dir,
            [make_message({"channel": 1.5, "attempt": 2}, batch=1)],
            schemas.MESSAGE_SCHEMA,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (*make_trade("before").values(), None, None),
        (*make_trade().values(), "1.5", None),
    ]
    assert_rows_equal(spark.table(str(bronze.name)), expected)
    unknown_fields_df = (
        StreamSchema(spark, output).read(bronze.schema).filter("NOT in_table")
    )
    assert_rows_equal(
        unknown_fields_df.select("field", "inferred_type"), [("attempt", "long")]
    )


def test_audit_detects_partial_batch_and_trade_on_both_sides(spark, bronze):
    side_correction = delivery("old", batch=1, operation="purchase")
    deduplicated_df = bronze.kept_rows(
        create_feed_df(spark, delivery("a"), delivery(None), side_correction)
    )
    observations = [
        ("bronze", 1, 0),
        ("bronze", 3, 0),
        ("bronze", 2, 1),
        ("gold", 2, 0),
        ("silver", 3, 1),
    ]
    observations_df = create_df_from_tuples(
        spark, observations, OBSERVATION_SCHEMA.simpleString()
    )
    torn_reads_df = count_torn_reads(
        observations_df, create_df(spark, [make_trade("old")]), deduplicated_df
    )
    assert_rows_equal(torn_reads_df, [("gold", 1), ("silver", 1)])


def test_logs_and_counts_handle_split_and_out_of_order_batches(
    spark, tmp_path, bronze, output
):
    log = batch_log.get_batch_log_table(spark, output)
    router = LateTradeRouter(spark, str(tmp_path / "split"))
    gold = live_layers.get_gold_count_table(spark, str(tmp_path / "gold"))
    harness = FileStreamHarness(spark, tmp_path, router.start)
    for micro_batch in (
        [delivery("a", batch=5, traded=9), delivery(None, batch=5)],
        [
            delivery("a", batch=5, operation="purchase"),
            delivery(None, batch=5),
            delivery("b", 5),
        ],
        [delivery("a", batch=1, exchange="WEST")],
    ):
        log.append(
            batch_log.compute_batch_log_deltas(
                create_feed_df(spark, *micro_batch), bronze
            )
        )
        gold.append(
            live_layers.compute_gold_count_deltas(
                bronze.kept_rows(create_feed_df(spark, *micro_batch)), bronze
            )
        )
        bronze.apply(create_feed_df(spark, *micro_batch))
        harness.run(*micro_batch)
    assert_rows_equal(
        log.read(), [(timestamp_at(100), 1, 1, 1, 0), (timestamp_at(500), 5, 3, 2, 1)]
    )
    assert_rows_equal(gold.read(), [("sales", "EAST", 3)])
    assert_rows_equal(
        router.report().select("batch_start", "timely"),
        [(timestamp_at(100), 1), (timestamp_at(500), 5)],
    )


def test_replayed_batch_is_logged_once(spark, tmp_path, bronze, output):
    bronze.overwrite(
        create_df(spark, [make_trade("old"), make_trade("old"), make_trade(None)])
    )
    log = batch_log.get_batch_log_table(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: batch_log.start_logged_upsert(s, bronze, log, c)
    )
    harness.run_through_a_crash(*map(delivery, ["old", "new", "new", None, None]))
    assert_rows_equal(log.read(), [(timestamp_at(0), 5, 3, 2, 1)])


def test_gold_retracts_counts_and_is_idempotent_on_replay(
    spark, tmp_path, bronze, output
):
    bronze.overwrite(
        create_df(
            spark, [make_trade("moved"), make_trade("moved"), make_trade("cancelled")]
        )
    )
    gold = live_layers.get_gold_count_table(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: live_layers.start_gold_counts(s, bronze, gold, c)
    )
    harness.run_through_a_crash(
        delivery("moved", exchange=""), delivery(None, exchange=None)
    )
    assert_rows_equal(gold.read(), [("sales", "EAST", 1), ("sales", None, 2)])
    gold.compact()
    harness.run(delivery("cancelled", batch=1, operation="cancel"))
    assert_rows_equal(gold.read(), [("sales", None, 2)])


def test_silver_reroutes_trade_when_side_is_corrected(spark, tmp_path, output):
    silver = live_layers.get_live_silver_tables(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: live_layers.start_silver_routing(s, silver, c)
    )
    harness.run(delivery("flips"), delivery("goes"), delivery(None))
    silver.table.compact()
    harness.run_through_a_crash(
        delivery("flips", batch=1, traded=-9, operation="purchase"),
        delivery("goes", batch=1, operation=None),
    )
    stored_df = union_with_label(silver.read(), "side").select("side", "operation_id")
    assert_rows_equal(stored_df, [("purchases", "flips")])


def test_deduplicates_payloads_per_day(spark, tmp_path, output):
    deduplicator = MessageDeduplicator(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, deduplicator.start, schemas.MESSAGE_SCHEMA
    )
    midnight = 12 * 3600
    retry, first, tie, before_midnight, next_day = (
        make_message("same", arrival_time=timestamp_at(second))
        for second in (2, 1, 1, midnight - 1, midnight)
    )
    harness.run_through_a_crash(retry, tie, first)
    harness.run(before_midnight, next_day)
    assert_rows_equal(deduplicator.passed.read(), [first.values(), next_day.values()])


def test_very_late_trade_updates_minute_bar(spark, tmp_path, output):
    bars = windows.get_minute_bar_table(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: windows.start_minute_bars(s, bars, c)
    )
    harness.run(delivery(traded=30, price=5.0), delivery(traded=30, price=4.0))
    harness.run_through_a_crash(delivery(batch=300_000, traded=1, price=4.5))
    assert_rows_equal(bars.read(), [("ABC", timestamp_at(0), 4.5, 5.0, 4.0, 4.0, 3)])


def test_late_trade_merges_two_sessions(spark, tmp_path, output):
    sessionizer = sessions.TraderSessionizer(spark, output)
    harness = FileStreamHarness(spark, tmp_path, sessionizer.start)
    harness.run(*(delivery(traded=second) for second in (0, 120, 181)))
    assert sessionizer.read().count() == 3
    harness.run_through_a_crash(
        delivery(traded=60, operation="purchase"), delivery(traded=-1)
    )
    expected = [
        (timestamp_at(-1), timestamp_at(120), 4, 1),
        (timestamp_at(181), timestamp_at(181), 1, 0),
    ]
    assert_rows_equal(sessionizer.read().drop("person_name"), expected)


def test_late_purchase_creates_or_updates_reversal_alert(spark, tmp_path, output):
    def make_purchase(operation_id, traded):
        return delivery(operation_id, traded=traded, operation="purchase")

    detector = alerts.QuickReversalDetector(spark, output)
    harness = FileStreamHarness(spark, tmp_path, detector.start)
    sales = [delivery("s1", traded=60), delivery("s2", traded=500)]
    harness.run(
        *(sale | {"sequence_number": 0} for sale in sales), make_purchase("p1", 0)
    )
    harness.run_through_a_crash(
        make_purchase("p2", 30), make_purchase("s1", 59), make_purchase("p3", 440)
    )
    alerts_df = detector.alerts.read().select("operation_id", "bought_at")
    assert_rows_equal(alerts_df, [("s1", timestamp_at(30)), ("s2", timestamp_at(440))])


def test_late_rows_are_quarantined_and_future_timestamps_do_not_advance_watermark(
    spark, tmp_path, output
):
    router = LateTradeRouter(spark, output)
    harness = FileStreamHarness(spark, tmp_path, router.start)
    harness.run(
        delivery("old", traded=-9_999),
        delivery("now"),
        delivery("future", traded=9_999),
    )
    harness.run_through_a_crash(
        delivery("on the line", batch=1, traded=-600),
        delivery("late", batch=1, traded=-601),
        delivery("undated", batch=1, timestamp=None),
    )
    assert_rows_equal(
        router.report(),
        [
            (timestamp_at(0), None, 3, 0, 0),
            (timestamp_at(100), timestamp_at(-600), 1, 1, 1),
        ],
    )
    assert router.timely.read().count() == 4
    quarantined_df = router.aside.read().select("operation_id", "verdict")
    assert_rows_equal(quarantined_df, [("late", "late"), ("undated", "undated")])


def test_message_four_days_late_is_kept_unless_duplicate(spark, tmp_path, output):
    deduplicator = MessageDeduplicator(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, deduplicator.start, schemas.MESSAGE_SCHEMA
    )
    harness.run(
        make_message("old"), make_message("ahead", arrival_time=timestamp_at(days=4))
    )
    deduplicator.digests.compact()
    with unreadable(output, spared_days=[0]):
        harness.run(make_message("old"), make_message("never seen"))
    assert_rows_equal(
        deduplicator.passed.read().select("payload"),
        [("old",), ("ahead",), ("never seen",)],
    )


def test_sliding_activity_counts_late_replayed_batch_once(spark, tmp_path, output):
    activity = windows.get_activity_table(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: windows.start_sliding_activity(s, activity, c)
    )
    harness.run(delivery(), delivery(exchange=None, arrival_time=timestamp_at(days=4)))
    activity.compact()
    harness.run_through_a_crash(delivery(operation="purchase"))
    window_starts = range(-500, 1, 100)
    later_windows = [
        (timestamp_at(start, days=4), None, 1, 1, 0) for start in window_starts
    ]
    assert_rows_equal(
        activity.read(),
        later_windows
        + [(timestamp_at(start), "EAST", 2, 1, 1) for start in window_starts],
    )


def test_replayed_batch_does_not_duplicate_price_alerts(spark, tmp_path, output):
    history_df = create_df(
        spark, [make_trade(price=price) for price in (9.0, 10.0, 11.0)]
    )
    alert_table = VersionedTable(spark, output, alerts.PRICE_ALERT_SCHEMA)
    harness = FileStreamHarness(
        spark,
        tmp_path,
        lambda s, c: alerts.start_price_alerts(s, history_df, alert_table, c),
    )
    harness.run_through_a_crash(
        delivery("high", price=14.0), delivery("on the line", price=13.0)
    )
    harness.run(delivery("low", price=5.0))
    assert_rows_equal(
        alert_table.read().select("operation_id", "z_score"),
        [("high", 4.0), ("low", -5.0)],
    )


def make_sixty_daily_deliveries():
    return [delivery(f"day {day}", traded=day * SECONDS_PER_DAY) for day in range(60)]


def make_late_delivery(offset_seconds, **overrides):
    return delivery(
        "late",
        arrival_time=timestamp_at(days=400),
        traded=30 * SECONDS_PER_DAY + offset_seconds,
        **overrides,
    )


def test_minute_bars_update_without_reading_existing_bars(spark, tmp_path, output):
    bars = windows.get_minute_bar_table(spark, output)
    harness = FileStreamHarness(
        spark, tmp_path, lambda s, c: windows.start_minute_bars(s, bars, c)
    )
    harness.run(*make_sixty_daily_deliveries())
    bars.compact()
    with unreadable(output):
        harness.run(make_late_delivery(1, price=12.0))
    assert bars.read().count() == 60
    updated_df = bars.read().filter("deliveries > 1")
    assert_rows_equal(
        updated_df, [("ABC", timestamp_at(days=30), 10.0, 12.0, 10.0, 12.0, 2)]
    )


def test_sessionizer_reads_only_day_partitions_in_batch(spark, tmp_path, output):
    sessionizer = sessions.TraderSessionizer(spark, output)
    harness = FileStreamHarness(spark, tmp_path, sessionizer.start)
    harness.run(*make_sixty_daily_deliveries())
    sessionizer.daily.compact()
    with unreadable(output, spared_days=[30]):
        harness.run(make_late_delivery(-60))
    updated_df = (
        sessionizer.read()
        .filter("deliveries > 1")
        .select("session_start", "session_end")
    )
    assert_rows_equal(updated_df, [(timestamp_at(-60, days=30), timestamp_at(days=30))])
    assert sessionizer.read().count() == 60


def test_reversal_detector_reads_only_day_partitions_near_batch(
    spark, tmp_path, output
):
    detector = alerts.QuickReversalDetector(spark, output)
    midnight = SECONDS_PER_DAY // 2
    harness = FileStreamHarness(spark, tmp_path, detector.start)
    harness.run(
        *make_sixty_daily_deliveries(),
        delivery("at night", traded=30 * SECONDS_PER_DAY + midnight + 5),
    )
    detector.legs.compact()
    with unreadable(output, spared_days=[30, 31]):
        harness.run(make_late_delivery(midnight - 5, operation="purchase"))
    assert_rows_equal(detector.alerts.read().select("operation_id"), [("at night",)])


def test_session_spans_midnight(spark, tmp_path, output):
    sessionizer = sessions.TraderSessionizer(spark, output)
    midnight = SECONDS_PER_DAY // 2
    seconds = [
        midnight + offset
        for offset in (-90, -60, 0, 50, SECONDS_PER_DAY - 1, SECONDS_PER_DAY + 60)
    ]
    FileStreamHarness(spark, tmp_path, sessionizer.start).run(
        *(delivery(traded=second) for second in seconds)
    )
    expected = [
        (timestamp_at(seconds[first]), timestamp_at(seconds[last]), last - first + 1)
        for first, last in [(0, 3), (4, 4), (5, 5)]
    ]
    assert_rows_equal(
        sessionizer.read().select("session_start", "session_end", "deliveries"),
        expected,
    )
