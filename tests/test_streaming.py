"""Streaming jobs match their batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_check_message,
    append_parquet_file,
    make_message,
    at_minute,
    make_payload,
    make_quote,
    make_request,
    make_trade_message,
)
from tests.comparing import assert_matches_sql, rows
from tickerflow.operators import messages
from tickerflow.operators.prices import compute_latest_fetch_stats
from tickerflow.plans.statements import load_statement
from tickerflow.schemas import CHECK_TOPIC, MESSAGES, PAYLOADS, REQUESTS, TRADE_TOPIC
from tickerflow.sources.folders import Folder, read_parquet, stream_parquet
from tickerflow.sources.stored import AppendTable
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics, get_backlog_start_micros
from tickerflow.streaming.bursts import TradeBursts
from tickerflow.streaming.ingestion import Ingestion
from tickerflow.streaming.links import CheckToTrade
from tickerflow.streaming.ordered import PositionFlips, ResentMessages
from tickerflow.streaming.publishing import EventPublisher, Serving
from tickerflow.streaming.quotes import QuoteUpsert, TradePricing
from tickerflow.streaming.totals import CheckWindows, TopPurchases, TradeTrends


class StreamingJobHarness:
    """Runs a streaming job one batch at a time, using a new job instance per batch to simulate a restart."""

    def __init__(self, spark, folder, kind, schema=MESSAGES, **options):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.schema = schema
        self.options = options

    def job(self):
        paths = {name: str(self.folder / name) for name in ("output", "checkpoint")}
        return self.kind(self.spark, **paths, **self.options)

    def source(self):
        return stream_parquet(self.spark, self.schema, str(self.folder / "input"))

    def feed(self, batch):
        append_parquet_file(self.folder / "input", self.schema, batch)
        return self.job().drain(self.source())

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in (self.folder / "checkpoint").rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def feed_in_three(self, records):
        boundaries = [len(records) * n // 3 for n in range(4)]
        first, second, third = (
            records[start:end] for start, end in pairwise(boundaries)
        )
        self.feed(first)
        self.feed(second)
        self.forget_last_commit()
        return self.feed(third)


@pytest.fixture
def roughly_in_broker_order(awkward_rows):
    rng = random.Random(1)
    records = awkward_rows["topic_messages"]
    return sorted(
        records, key=lambda row: row["broker_ts"] + timedelta(minutes=rng.uniform(0, 9))
    )


BROKER_TIME_JOBS = [
    (CheckWindows, "stream_check_windows"),
    (TradeBursts, "stream_trade_bursts"),
    (PositionFlips, "stream_position_flips"),
    (CheckToTrade, "stream_check_to_trade"),
    (ResentMessages, "stream_resent_messages"),
]


@pytest.mark.parametrize(("kind", "name"), BROKER_TIME_JOBS)
def test_batch_limit_does_not_change_results(
    spark, catalog, tmp_path, awkward_dir, awkward_rows, kind, name
):
    """The backlog has one file per partition (two for the first), so batches arrive out of broker-time order."""
    records = sorted(awkward_rows["topic_messages"], key=lambda row: row["broker_ts"])
    first_partition, *other_partitions = (
        [row for row in records if row["partition_id"] == partition]
        for partition in range(3)
    )
    for file_rows in (first_partition[:100], *other_partitions, first_partition[100:]):
        append_parquet_file(tmp_path / "log", MESSAGES, file_rows)
    job = StreamingJobHarness(spark, tmp_path, kind).job()
    catalog.register_view(name, job.definition())
    result = job.drain(
        FileTopics(spark, str(tmp_path / "log"), files_per_batch=1).stream(*kind.TOPICS)
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 4
    assert_matches_sql(result, awkward_dir, load_statement(name))
    assert_matches_sql(catalog.table(name), awkward_dir, load_statement(name))
    assert not (tmp_path / "output_quarantine").exists()


def test_offset_limited_kafka_batch_waits_for_slowest_partition(spark, tmp_path):
    records = [
        make_check_message("A", at_minute(n), partition_id=partition)
        for partition, n in ((0, 1), (0, 9), (1, 2), (1, 4))
    ]
    batch_df = read_parquet(
        spark, MESSAGES, append_parquet_file(tmp_path, MESSAGES, records)
    )
    assert get_backlog_start_micros(batch_df, CHECK_TOPIC) is None
    assert (
        get_backlog_start_micros(
            batch_df.withColumn("cut_by_offset", F.lit(True)), CHECK_TOPIC
        )
        == at_minute(4).timestamp() * 1e6
    )


@pytest.mark.parametrize(("kind", "name"), BROKER_TIME_JOBS)
def test_monitor_matches_batch_in_approximate_broker_order(
    spark, tmp_path, awkward_dir, roughly_in_broker_order, kind, name
):
    result = StreamingJobHarness(spark, tmp_path, kind).feed_in_three(
        roughly_in_broker_order
    )
    assert_matches_sql(result, awkward_dir, load_statement(name))


@pytest.mark.parametrize(
    ("kind", "table", "schema", "name"),
    [
        (TradeTrends, "topic_messages", MESSAGES, "stream_trade_trends"),
        (TopPurchases, "topic_messages", MESSAGES, "stream_top_purchases"),
        (QuoteUpsert, "price_payloads", PAYLOADS, "stream_quote_upsert"),
    ],
)
def test_job_matches_batch_in_any_order(
    spark, tmp_path, awkward_dir, awkward_rows, kind, table, schema, name
):
    result = StreamingJobHarness(spark, tmp_path, kind, schema).feed_in_three(
        awkward_rows[table]
    )
    assert_matches_sql(result, awkward_dir, load_statement(name))


def test_each_batch_is_priced_with_current_quotes(spark, tmp_path):
    upsert_harness = StreamingJobHarness(
        spark, tmp_path / "quotes", QuoteUpsert, PAYLOADS
    )
    harness = StreamingJobHarness(
        spark, tmp_path, TradePricing, REQUESTS, quotes=upsert_harness.job().quotes
    )
    (tmp_path / "input").mkdir()
    query = harness.job().start(harness.source(), "100 milliseconds")
    try:
        for price in (5, 50):
            upsert_harness.feed(
                [make_payload("A", make_quote(price, price), at_minute(price))]
            )
            append_parquet_file(
                tmp_path / "input", REQUESTS, [make_request("POST", "/A/buy/1")]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(harness.job().read().orderBy("request_id"), "price") == [
        (5.0,),
        (50.0,),
    ]


def test_replayed_batch_is_published_with_original_prices(spark, tmp_path, monkeypatch):
    def publish(*payloads):
        payloads_df = read_parquet(
            spark,
            PAYLOADS,
            append_parquet_file(tmp_path / "payloads", PAYLOADS, list(payloads)),
        )
        job = EventPublisher(
            spark,
            lambda: compute_latest_fetch_stats(payloads_df),
            topics,
            f"{tmp_path}/refused",
            f"{tmp_path}/state",
        )
        return job.drain(stream_parquet(spark, REQUESTS, requests_path))

    topics = FileTopics(spark, str(tmp_path / "topics"))
    requests_path = append_parquet_file(
        tmp_path / "requests",
        REQUESTS,
        [make_request("POST", "/A/buy/1"), make_request("POST", "/NEW/buy/1")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        publish(make_payload("A", make_quote(5, 5)))
    rejected_df = publish(
        make_payload("A", make_quote(50, 50)), make_payload("NEW", make_quote(7, 7))
    )
    assert rows(rejected_df, "url_path", "reason") == [("/NEW/buy/1", "no_quote")]
    assert rows(
        messages.parse_accepted_events(topics.read(TRADE_TOPIC), messages.TRADES),
        "price",
    ) == [(5.0,)]


def test_publisher_reads_batch_once_and_writes_separate_files_per_topic(
    spark, tmp_path, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    topics = FileTopics(spark, str(tmp_path / "topics"))
    job = EventPublisher(
        spark,
        lambda: compute_latest_fetch_stats(tables.payloads()),
        topics,
        f"{tmp_path}/bad",
        f"{tmp_path}/state",
    )
    query = job.start(tables.request_stream(), interval=None)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        tables.requests().count()
    ]
    file_topic_pairs = set(
        rows(spark.read.parquet(topics.path).select("_metadata.file_name", "topic"))
    )
    assert len(file_topic_pairs) == len(dict(file_topic_pairs)) >= 3


def test_payloads_arriving_mid_stream_price_later_requests(spark, tmp_path):
    def append_inputs(payloads, *orders):
        append_parquet_file(tmp_path / "payloads", PAYLOADS, payloads)
        append_parquet_file(
            tmp_path / "input",
            REQUESTS,
            [
                make_request("POST", f"/{stock}/buy/1", time=at_minute(n))
                for stock, n in orders
            ],
        )

    def build_source():
        return Serving.arrivals(
            harness.source(),
            stream_parquet(spark, PAYLOADS, str(tmp_path / "payloads")),
        )

    topics = FileTopics(spark, str(tmp_path / "topics"))
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        Serving,
        REQUESTS,
        topics=topics,
        quarantine=str(tmp_path / "refused"),
    )
    append_inputs(
        [make_payload("A", make_quote(5, 5), at_minute(0))], ("A", 0), ("NEW", 1)
    )
    query = harness.job().start(build_source(), "100 milliseconds")
    try:
        query.processAllAvailable()
        append_inputs(
            [
                make_payload(stock, make_quote(50, 50), at_minute(3))
                for stock in ("A", "NEW")
            ],
            ("A", 2),
            ("A", 3),
            ("NEW", 4),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    harness.forget_last_commit()
    append_parquet_file(
        tmp_path / "payloads",
        PAYLOADS,
        [make_payload("A", make_quote(99, 99), at_minute(1))],
    )
    served_rows = rows(
        harness.job().drain(build_source()).orderBy("request_id"), "price", "published"
    )
    assert served_rows == [
        (5.0, True),
        (None, False),
        (5.0, True),
        (50.0, True),
        (50.0, True),
    ]
    published_df = messages.parse_accepted_events(
        topics.read(TRADE_TOPIC), messages.TRADES
    )
    assert sorted(rows(published_df, "price")) == [(5.0,), (5.0,), (50.0,), (50.0,)]
    assert rows(harness.job().quarantine.read(), "reason") == [("no_quote",)]


def test_ingestion_recovers_batch_committed_just_before_crash(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        Ingestion,
        feed=messages.CHECKS,
        quarantine=str(tmp_path / "bad"),
    )
    original_take = Folder.take
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            Folder,
            "take",
            lambda folder, file: (
                1 / 0 if "/output/" in file else original_take(folder, file)
            ),
        )
        harness.feed([make_check_message("A")])
    assert rows(harness.job().drain(harness.source()), "stock_name") == [("A",)]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        Ingestion,
        feed=messages.CHECKS,
        quarantine=str(tmp_path / "quarantine"),
    )
    append_parquet_file(tmp_path / "input", MESSAGES, [make_check_message("A")])
    query = harness.job().start(harness.source(), "100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path / "input", MESSAGES, [make_check_message("B")])
        query.processAllAvailable()
        assert query.isActive and sorted(rows(harness.job().read(), "stock_name")) == [
            ("A",),
            ("B",),
        ]
        assert not (tmp_path / "quarantine").exists()
    finally:
        query.stop()


def test_pending_flip_is_retracted_by_trade_with_same_timestamp(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PositionFlips)
    first_result = harness.feed(
        [
            make_trade_message("buy", "A", 2, at_minute(0)),
            make_trade_message("sell", "A", 3, at_minute(60)),
        ]
    )
    assert rows(first_result) == [("A", at_minute(60), 2, -1)]
    assert (
        rows(
            harness.feed(
                [
                    make_trade_message("buy", "A", 1, at_minute(60)),
                    make_trade_message("buy", "B", 1, at_minute(120)),
                ]
            )
        )
        == []
    )
    assert rows(harness.feed([make_trade_message("sell", "A", 5, at_minute(180))])) == [
        ("A", at_minute(180), 2, -5)
    ]


def test_crash_between_output_and_state_writes_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(spark, tmp_path, ResentMessages)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(ResentMessages, "_memory", lambda *_: 1 / 0)
        harness.feed(
            [make_message(CHECK_TOPIC, b"same", at_minute(n)) for n in (0, 60, 200)]
        )
    assert rows(harness.job().read(), "broker_ts") == [(at_minute(60),)]
    duplicates_df = harness.feed(
        [
            make_message(CHECK_TOPIC, b"same", at_minute(201)),
            make_message(TRADE_TOPIC, b"same", at_minute(201)),
        ]
    )
    assert sorted(rows(duplicates_df, "broker_ts", "previous_ts")) == [
        (at_minute(60), at_minute(0)),
        (at_minute(201), at_minute(200)),
    ]


def test_completed_burst_moves_from_state_to_output_table(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, TradeBursts, max_disorder=timedelta(0)
    )
    trades_below_threshold = [
        make_trade_message("buy", stock, 2, at_minute(n))
        for stock, n in (("A", 0), ("A", 5), ("B", 10))
    ]
    assert rows(harness.feed(trades_below_threshold)) == []
    expected = [("A", at_minute(0), at_minute(10), 3, 6)]
    assert (
        rows(harness.feed([make_trade_message("buy", "A", 2, at_minute(10))]))
        == expected
    )
    assert (
        rows(harness.feed([make_trade_message("buy", "B", 2, at_minute(60))]))
        == expected
    )
    assert rows(spark.read.parquet(str(tmp_path / "output"))) == expected


@pytest.mark.parametrize("disorder", [0, 10])
def test_check_at_allowed_lateness_boundary_is_linked(spark, tmp_path, disorder):
    harness = StreamingJobHarness(
        spark, tmp_path, CheckToTrade, max_disorder=timedelta(minutes=disorder)
    )
    latest_messages = [
        make_trade_message("buy", "B", 1, at_minute(disorder)),
        make_check_message("C", at_minute(disorder)),
    ]
    harness.feed([make_trade_message("buy", "A", 1, at_minute(0)), *latest_messages])
    links_df = harness.feed([make_check_message("A", at_minute(0))])
    assert sorted(rows(links_df, "stock_name", "check_ts")) == [
        ("A", at_minute(0)),
        ("B", None),
    ]


def test_message_beyond_allowed_lateness_is_processed_and_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PositionFlips)
    harness.feed([make_trade_message("buy", "A", 5, at_minute(600))])
    assert rows(harness.feed([make_trade_message("sell", "A", 2, at_minute(0))])) == [
        ("A", at_minute(600), -2, 3)
    ]
    assert rows(harness.job().quarantine.read(), "broker_ts", "reason") == [
        (at_minute(0), "too_late")
    ]
