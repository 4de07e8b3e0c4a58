"""Tests for streaming guarantees: failure recovery, rate limiting, bounded state and alert delivery."""

import io
import json
import shutil
from datetime import UTC, datetime
from pathlib import Path
from urllib.error import URLError

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.catalog import jobs
from ledgerloom.fraud.daily import DAILY_COUNT
from ledgerloom.fraud.limits import FraudLimits
from ledgerloom.functions.clock import DAY
from ledgerloom.operators.joins import estimated_size_bytes
from ledgerloom.plans.consumer import Consumer
from ledgerloom.schema import ACCOUNT, ALERT_MARK, CUSTOMER, MESSAGE, SENDER
from ledgerloom.session import cores
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.stores import FolderStore
from ledgerloom.sources.topics import ParquetTopic, TextTopic
from ledgerloom.statements import load_statement
from ledgerloom.streaming.activity import ClosingDailyActivity, DailyActivity
from ledgerloom.streaming.chat import (
    ChatService,
    FolderTransport,
    HttpTransport,
    post_json,
)
from ledgerloom.streaming.dashboards import TopCustomers
from ledgerloom.streaming.delivery import LiveAlerts, run_live_alert_delivery
from ledgerloom.streaming.detection import (
    FraudAlerts,
    FraudStatus,
    run_stream_fraud_status,
)
from ledgerloom.streaming.landing import DeduplicatedLanding, Landing
from ledgerloom.streaming.publication import ACTIVITY_TABLE, publish_live_fraud_state
from ledgerloom.streaming.replay import feed_in_order
from ledgerloom.streaming.returns import ReturnedTransfers
from ledgerloom.streaming.sessions import AccountSessions
from ledgerloom.streaming.velocity import SlidingVelocity
from tests.compare import (
    run_sql,
    assert_matches_sql,
    assert_matches_statement,
    assert_rows_equal,
    collect_rows,
)
from tests.made_up import at, frame, landed, message, to_payload, transaction, transfer


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def topic(folder):
    return ParquetTopic(folder / "incoming")


def send(topic, *payloads, arrived=None):
    """Append the payloads to the topic as a single file of messages."""
    start_offset = topic.read().count()
    messages = [
        message(offset, payload, arrived)
        for offset, payload in enumerate(payloads, start_offset)
    ]
    topic.send(frame(topic.folder.spark, MESSAGE, messages).coalesce(1))


def crash_after_writing(monkeypatch, path_suffix):
    """Patch `Folder.write` to raise once, right after writing to a path that ends with `path_suffix`."""
    original_write = Folder.write

    def write_and_crash(folder, writer):
        original_write(folder, writer)
        if folder.path.endswith(path_suffix):
            monkeypatch.setattr(Folder, "write", original_write)
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(Folder, "write", write_and_crash)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_activity", "activity"),
        ("stream_land_deduplicated", "data"),
        ("stream_consumer", "status"),
        ("stream_fraud_alerts", "marks"),
        ("stream_account_sessions", "sessions"),
        ("stream_returned_transfers", "transfers"),
        ("stream_top_customers", "totals"),
        ("stream_daily_activity_closing", "activity"),
    ],
)
def test_exactly_once_after_mid_batch_crash(
    spark, monkeypatch, in_batches, folder, name, table
):
    crash_after_writing(monkeypatch, f"{table}/batch=1")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        jobs()[name](spark, in_batches, folder.path)
    assert_matches_statement(
        jobs()[name](spark, in_batches, folder.path), name, in_batches
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_heavy_receivers",
        "stream_segment_hourly_totals",
        "stream_quarantine_rejects",
    ],
)
def test_exactly_once_after_restart(spark, tmp_path, awkward_bank, name):
    input_dir = str(tmp_path / "bank")
    output_dir = str(tmp_path / "job")
    shutil.copytree(awkward_bank, input_dir, ignore=shutil.ignore_patterns("part-2.*"))
    partial_result = jobs()[name](spark, input_dir, output_dir).toArrow()
    shutil.copy(
        f"{awkward_bank}/txn_messages.parquet/part-2.parquet",
        f"{input_dir}/txn_messages.parquet",
    )
    resumed_df = jobs()[name](spark, input_dir, output_dir)
    single_run_df = jobs()[name](spark, awkward_bank)
    assert (
        resumed_df.exceptAll(single_run_df)
        .union(single_run_df.exceptAll(resumed_df))
        .isEmpty()
    )
    assert not resumed_df.exceptAll(
        spark.createDataFrame(partial_result, resumed_df.schema)
    ).isEmpty()


def test_replay_processes_each_message_once_in_order_in_single_query(
    spark, configure, monkeypatch, folder
):
    messages_df = materialize(
        frame(
            spark,
            MESSAGE,
            [message(-hour, transaction(at(hour))) for hour in range(72)],
        )
    )
    configure(
        {
            "spark.ledgerloom.replayBatchBytes": estimated_size_bytes(messages_df) // 3
            + 1
        }
    )
    job = ClosingDailyActivity(folder, open_for=-DAY)
    finish_calls = []
    monkeypatch.setattr(job, "finish", lambda: finish_calls.append(1))
    assert feed_in_order(job, messages_df).read().count() == 72
    batches = [
        sorted(collect_rows(job.late.changes(batch).select("arrived_at")))
        for batch in job.late.batches()
    ]
    assert len(finish_calls) == 1 < len(batches)
    assert sum(batches, []) == [(at(hour),) for hour in range(72)]


def test_text_topic_preserves_line_order(folder):
    lines = [to_payload(transaction(amount=2**power)) for power in range(12)]
    (folder / "lines").write_note(
        "messages.txt", "\r\n".join([*lines[:6], "", *lines[6:]]) + "\n"
    )
    topic = TextTopic(folder / "lines")
    job = FraudStatus(folder / "job")
    job.run(topic)
    assert_rows_equal(
        topic.read().select("topic_offset", "payload"),
        enumerate([*lines[:6], "", *lines[6:]]),
    )
    assert_rows_equal(job.result().select("daily_count", "daily_amount"), [(2, 3)])


def test_publishes_only_committed_batches(spark, monkeypatch, folder, topic):
    job = FraudStatus(folder / "job")
    store = FolderStore(folder / "published")
    send(topic, transaction(at(1)), transaction(at(2)))
    job.run(topic)
    send(topic, transaction(at(3), 20_000, "B"))
    crash_after_writing(monkeypatch, "activity/batch=1")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.run(topic)
    for _ in range(2):
        published_df = publish_live_fraud_state(FraudStatus(folder / "job"), store)
        assert_rows_equal(published_df, [("A", at().date(), 2, 2, True, 2, 2, at(2))])
    assert pq.read_table(f"{folder.path}/published/{ACTIVITY_TABLE}").num_rows == 1


@pytest.mark.parametrize(
    ("kind", "table"), [(AccountSessions, "sessions"), (ReturnedTransfers, "transfers")]
)
def test_late_message_scans_only_adjacent_date_partitions(folder, topic, kind, table):
    job = kind(folder / "job")
    send(topic, *(transfer("A", "B", at(days=day)) for day in (0, 10, 20)))
    job.run(topic)
    (pruned_file,) = Path(folder.path).glob(
        f"job/{table}/batch=0/*=2024-03-11/*.parquet"
    )
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(b"made-up damage")
    send(topic, transfer("B", "A", at(0.1)), transfer("A", "B", at(0.1, days=20)))
    job.run(topic)
    pruned_file.write_bytes(original_bytes)
    assert job.result().count() == (4 if kind is AccountSessions else 1)


def test_landing_is_rate_limited_and_exposes_only_committed_rows(spark, folder, topic):
    for hour in range(3):
        send(topic, transaction(at(hour)), "made-up junk")
    landing = Landing(folder / "job")
    (query,) = landing.run(ParquetTopic(topic.folder, bytes_per_trigger=1))
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]

    uncommitted_df = landed(spark, [transaction(at(9))]).drop("transaction_date")
    uncommitted_df.write.parquet(
        f"{landing.table.path}/transaction_date=2024-03-01", mode="append"
    )
    assert_rows_equal(
        spark.read.parquet(landing.table.path).select("timestamp"),
        [(at(hour),) for hour in range(3)],
    )


@pytest.mark.parametrize(
    "kind", [FraudStatus, DeduplicatedLanding, ClosingDailyActivity]
)
def test_query_with_two_branches_reads_each_message_once(folder, topic, kind):
    send(topic, transaction(), transaction(at(-99)), "made-up junk", arrived=at())
    (query,) = kind(folder / "job").run(topic)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_replay_sends_missing_messages_after_partial_write(spark, folder):
    messages_df = frame(
        spark, MESSAGE, [message(hour, transaction(at(hour))) for hour in range(4)]
    )
    ParquetTopic(folder / "topic").send(messages_df.filter("topic_offset IN (0, 2)"))
    job = FraudStatus(folder)
    assert_rows_equal(feed_in_order(job, messages_df).read(), collect_rows(messages_df))
    assert_rows_equal(job.result().select("detected_at"), [(at(1),)])


def test_landing_ingests_only_messages_sent_after_reset(folder, topic):
    consumer = Consumer(folder / "job")
    send(topic, transaction(at(1)))
    consumer.run(topic)
    send(topic, transaction(at(2)))
    consumer.landing.reset(topic)
    send(topic, transaction(at(3)))
    Consumer(folder / "job").run(topic)
    assert_rows_equal(consumer.landing.result().select("timestamp"), [(at(3),)])
    assert_rows_equal(
        consumer.result().select("landed_rows", "counted_rows", "alerts"), [(1, 3, 1)]
    )


def test_consumer_stops_all_queries_when_one_fails(spark, monkeypatch, folder, topic):
    send(topic, transaction())
    crash_after_writing(monkeypatch, "activity/batch=0")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        Consumer(folder / "job").run(topic, every="1 second")
    assert not spark.streams.active


def test_exceeding_daily_limit_again_does_not_repeat_detection(folder, topic):
    job = FraudStatus(folder / "job", FraudLimits(count=9))
    for hour, amounts in enumerate([[6_000], [6_000, -9_000], [20_000]]):
        send(topic, *(transaction(at(hour), amount) for amount in amounts))
    job.run(ParquetTopic(topic.folder, bytes_per_trigger=1))
    assert_rows_equal(job.result(), [("A", at().date(), 2, 12_000, at(1))])


@pytest.mark.parametrize("count", [0, 6])
def test_custom_count_limit_matches_sql_across_batches(spark, in_batches, count):
    detections_df = run_stream_fraud_status(
        spark, in_batches, limits=FraudLimits(count=count)
    )
    reference_sql = load_statement("stream_fraud_status").replace(
        "daily_count > 1 ", f"daily_count > {count} "
    )
    assert_matches_sql(detections_df, reference_sql, in_batches)


def test_batch_without_valid_messages_only_expires_alert_marks(spark, folder, topic):
    job = FraudAlerts(
        folder / "job",
        frame(spark, ALERT_MARK, [("expired", at(-48)), ("kept", at(-47))]),
    )
    send(topic, "made-up junk", arrived=at())
    job.run(topic)
    assert_rows_equal(job.marks.read(), [("kept", at(-47), at(1))])
    assert job.activity.read().isEmpty() and job.result().isEmpty()


def test_closed_windows_hold_no_state_and_future_events_do_not_close_windows(
    folder, topic
):
    send(topic, transaction(at()), transaction(at(days=400)), arrived=at())
    send(topic, transaction(at(1)), arrived=at(71.99))
    send(topic, transaction(at(2)), arrived=at(72))
    send(topic, transaction(at(days=9)))
    job = ClosingDailyActivity(folder / "job")
    (query,) = job.run(ParquetTopic(topic.folder, bytes_per_trigger=1))
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        job.result().select("transaction_date", DAILY_COUNT, "late_count"),
        [(at().date(), 2, 1), (at(days=9).date(), 1, 0), (at(days=400).date(), 1, 0)],
    )


def test_lagging_partition_loses_no_messages(folder, topic):
    for day in (0, 5, 6, 0):
        send(topic, transaction(at(days=day)))
    job = ClosingDailyActivity(folder / "job")
    job.run(ParquetTopic(topic.folder, bytes_per_trigger=1))
    assert_rows_equal(
        job.result().select(DAILY_COUNT, "late_count"), [(2, 0), (1, 0), (1, 0)]
    )


def test_late_message_merges_two_sessions(folder, topic):
    job = AccountSessions(folder / "job")
    send(
        topic,
        transaction(at(23.5)),
        transaction(at(24.5)),
        transaction(at(25, microseconds=1)),
    )
    job.run(topic)
    assert job.result().count() == 3
    send(topic, transaction(at(24)))
    job.run(topic)
    isolated_ts = at(25, microseconds=1)
    assert_rows_equal(
        job.result(),
        [("A", at(23.5), at(24.5), 3, 3), ("A", isolated_ts, isolated_ts, 1, 1)],
    )


def test_refund_retracts_flagged_velocity_windows(folder, topic):
    job = SlidingVelocity(folder / "job")
    send(topic, transaction(at(), 20_000))
    job.run(topic)
    assert job.result().count() == 4
    send(topic, transaction(at(0.25), -15_000))
    job.run(topic)
    assert_rows_equal(job.result(), [("A", at(-0.75), at(0.25), 1, 20_000)])


def test_refund_promotes_inactive_customer_to_top_rank(spark, folder, topic):
    history_df = landed(
        spark, [transaction(amount=30), transaction(amount=20, sender="B")]
    )
    accounts_df = frame(spark, ACCOUNT, [("A", 1), ("B", 2)])
    customers_df = frame(spark, CUSTOMER, [])
    job = TopCustomers(folder / "job", history_df, accounts_df, customers_df, size=1)
    send(topic, transaction(amount=-25))
    job.run(topic)
    assert_rows_equal(job.result(), [(2, None, 20, 0, 1)])


def test_uses_rocksdb_state_store_without_changing_session_config(spark, folder, topic):
    send(topic, transaction())
    original_conf = spark.conf.getAll
    (query,) = DailyActivity(folder / "job").run(topic)
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_local_mode_defaults_to_one_state_partition_per_core(spark, folder, topic):
    spark.conf.unset("spark.sql.shuffle.partitions")
    send(topic, transaction())
    (query,) = DailyActivity(folder / "job").run(topic)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == cores(spark)


def test_alert_delivery_uses_processing_time_and_retries_failures(folder, topic):
    outbox = Path(folder.path, "outbox")

    def post(url, body, key):
        """Simulate a chat service that is unavailable until the outbox directory exists."""
        if not outbox.exists():
            raise URLError("made-up outage")
        (outbox / key).write_text(json.dumps(body))

    job = LiveAlerts(
        folder / "job",
        chat=ChatService(
            HttpTransport("https://chat.invalid/made-up-token", post=post)
        ),
    )
    started_at = datetime.now(UTC)
    send(topic, transaction(at(), 20_000))
    job.run(topic)
    assert_rows_equal(job.result().select("status", "attempts"), [("failed", 2)])

    outbox.mkdir()
    job.run(topic)
    assert_rows_equal(job.result().select("status", "attempts"), [("sent", 3)])
    send(topic, transaction(at(days=9), 20_000), transaction(at(days=9), 20_000, "B"))
    job.run(topic)
    assert_rows_equal(
        job.result().select(SENDER, "status", "attempts"),
        [("A", "sent", 3), ("B", "sent", 1)],
    )
    posted_bodies = [json.loads(path.read_text()) for path in outbox.iterdir()]
    assert_rows_equal(
        job.result().select("message"), [(body["text"],) for body in posted_bodies]
    )
    assert all(
        started_at <= alerted_at <= datetime.now(UTC)
        for (alerted_at,) in collect_rows(job.result().select("alerted_at"))
    )


def test_post_json_sends_body_with_idempotency_key(monkeypatch):
    requests = []
    monkeypatch.setattr(
        "urllib.request.urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(),
    )
    post_json(
        "https://chat.invalid/made-up-token",
        {"chat_id": "desk", "text": "🚨 a & b\n"},
        "key",
    )
    (request,) = requests
    assert (request.get_method(), request.get_header("Idempotency-key")) == (
        "POST",
        "key",
    )
    assert json.loads(request.data) == {"chat_id": "desk", "text": "🚨 a & b\n"}


def test_sends_one_alert_per_flagged_account_to_outbox(spark, folder, awkward_bank):
    flagged_sql = f"SELECT DISTINCT sender_account_id, 'sent' FROM ({load_statement('stream_fraud_status')})"
    receipts_df = run_live_alert_delivery(spark, awkward_bank, folder.path)
    assert_rows_equal(
        receipts_df.select(SENDER, "status"),
        collect_rows(run_sql(awkward_bank, flagged_sql)),
    )
    assert_rows_equal(
        spark.read.json(f"{folder.path}/outbox").select("text"),
        collect_rows(receipts_df.select("message")),
    )


def test_queued_alerts_are_sent_after_restart_without_new_messages(
    spark, folder, topic
):
    send(topic, transaction(at(), 20_000))
    job_without_chat = LiveAlerts(folder / "job")
    job_without_chat.run(topic)
    assert_rows_equal(
        job_without_chat.result().select("status", "attempts"), [("queued", 0)]
    )
    job = LiveAlerts(
        folder / "job", chat=ChatService(FolderTransport(folder / "outbox"), "desk")
    )
    for _ in range(2):
        job.run(topic)
    assert_rows_equal(job.result().select("status", "attempts"), [("sent", 1)])
    assert_rows_equal(
        spark.read.json(f"{folder.path}/outbox").select("chat_id"), [("desk",)]
    )


def test_outage_leaves_remaining_alerts_queued(spark):
    def post(url, body, key):
        raise URLError("made-up outage")

    alerts = [(f"A{i}", at().date(), "text", 0) for i in range(5)]
    chat = ChatService(
        HttpTransport(
            "https://chat.invalid/made-up-token", connections=1, patience=2, post=post
        )
    )
    receipts_df = chat.send(
        frame(
            spark,
            f"{SENDER} string, transaction_date date, message string, attempts int",
            alerts,
        )
    )
    assert_rows_equal(
        receipts_df.select("status", "attempts"),
        [("failed", 1)] * 2 + [("queued", 0)] * 3,
    )
