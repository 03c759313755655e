"""Tests that the batch jobs maintaining stored tables are idempotent."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bar,
    make_df,
    append_parquet_file,
    make_message,
    to_millis,
    at_minute,
    make_payload,
    make_quote,
    make_request,
    make_trade,
    make_trade_message,
)
from tests.comparing import assert_same_rows, rows, fetch_sql_rows
from tickerflow.jobs.backfill import Backfill, backfill_summary
from tickerflow.jobs.bar_archive import BarArchive
from tickerflow.jobs.compaction import DAY_COLUMN, compact_by_day
from tickerflow.jobs.results_log import log_check_results
from tickerflow.jobs.warehouse import Warehouse, report_from_topics
from tickerflow.operators import bar_versions
from tickerflow.plans.ingestion import compact_trades
from tickerflow.plans.statements import load_exact_statement
from tickerflow.schemas import (
    DAILY_BARS,
    MESSAGES,
    OPERATIONS,
    PAYLOADS,
    REQUESTS,
    TRADE_TOPIC,
)
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics


def test_backfill_loads_each_message_once_in_any_order(spark, tmp_path):
    # The last message is intentionally truncated.
    messages = [make_trade_message("buy", "A", 2) for _ in range(3)] + [
        make_message(TRADE_TOPIC, '{"price"')
    ]
    for batch in (messages[2:], messages, messages[:1]):
        backfill = Backfill(
            spark, str(tmp_path / "table"), str(tmp_path / "quarantine")
        )
        backfill.start_with(make_df(spark, OPERATIONS, [make_trade("buy", "A", 2)] * 2))
        backfill.load(make_df(spark, MESSAGES, batch))
    assert rows(backfill_summary(backfill.table.read())) == [("A", 2, 3, 5, 10)]
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "msg_value", "reason"
    ) == [(b'{"price"', "malformed")]


def test_compaction_preserves_rows_and_is_idempotent(
    spark, catalog, awkward_dir, tmp_path
):
    trades_df = Tables(spark, awkward_dir).operations()
    for _ in range(2):
        compact_by_day(
            trades_df.repartition(5), str(tmp_path / "by_day"), catalog, "by_day"
        )
    assert_same_rows(catalog.table("by_day").drop(DAY_COLUMN), trades_df)
    assert {
        len(list(day_dir.glob("*.snappy.parquet")))
        for day_dir in (tmp_path / "by_day").glob(f"{DAY_COLUMN}=*")
    } == {1}


def test_compaction_rejects_stale_output(spark, catalog, tmp_path):
    trades = [make_trade("buy", "A", time=to_millis("2024-03-25"))]
    compact_by_day(
        make_df(spark, OPERATIONS, trades), str(tmp_path / "by_day"), catalog, "by_day"
    )
    with pytest.raises(ValueError, match="2024-03-25"):
        compact_by_day(
            make_df(spark, OPERATIONS, trades * 2),
            str(tmp_path / "by_day"),
            catalog,
            "by_day",
        )


def test_compaction_summary_matches_source(spark, data_dir):
    expected = [
        (*daily_row, 1)
        for daily_row in fetch_sql_rows(data_dir, load_exact_statement("trades_by_day"))
    ]
    assert_same_rows(compact_trades(spark, data_dir), expected)


def test_bar_upsert_is_idempotent(spark, tmp_path):
    def make_price_entry(day, price):
        return {
            "date": int(to_millis(day) / 1000),
            "open": None,
            "close": price,
            "adjclose": price,
        }

    archive = BarArchive(spark, str(tmp_path))
    existing_bars = [
        make_bar("A", date(2020, 1, 2), 1.0),
        make_bar("A", date(2024, 5, 1), 2.0),
        make_bar("A", date(2024, 5, 2), 3.0, at_minute(1)),
    ]
    payloads = [
        make_payload(
            "A",
            [
                make_price_entry("2024-05-01", 4),
                make_price_entry("2024-05-02", 5),
                make_price_entry("2024-05-03", 6),
            ],
        ),
        make_payload(
            "A",
            [
                make_price_entry("2024-05-03", 7),
                make_price_entry("2024-05-03 23:00", 8),
            ],
        ),
    ]
    archive.load(make_df(spark, DAILY_BARS, existing_bars))
    for batch in (payloads, payloads[:1]):
        archive.merge_payloads(make_df(spark, PAYLOADS, batch))
        assert rows(
            archive.read().orderBy("bar_date"), "open_price", "adjclose", "outcome"
        ) == [
            (1.0, 1.0, "kept"),
            (None, 4.0, "updated"),
            (3.0, 3.0, "kept"),
            (None, 7.0, "inserted"),
        ]


@pytest.mark.parametrize("tickers", [10, 40])
def test_bar_merge_bounds_partition_size_for_single_file(
    spark, tmp_path, monkeypatch, capsys, tickers
):
    monkeypatch.setattr(bar_versions, "_VERSIONS_PER_TASK", 300, raising=False)
    prices = dict.fromkeys(("open", "high", "low", "close", "adjclose"), 100.25)
    price_entries = [{"date": day * 86_400} | prices for day in range(100)]
    payloads = [
        make_payload(f"S{n}", price_entries, at_minute(minute))
        for n in range(tickers)
        for minute in (1, 0)
    ]
    payloads_df = spark.read.parquet(append_parquet_file(tmp_path, PAYLOADS, payloads))
    merged_df = bar_versions.merge_fetched_bars(
        make_df(spark, DAILY_BARS, [make_bar("S0", date(1970, 1, 1), 1.0)]), payloads_df
    )

    merged_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    merged_rows = rows(merged_df.select("fetched_at", F.spark_partition_id()))
    assert [fetched_at for fetched_at, _ in merged_rows] == [at_minute(1)] * (
        tickers * 100
    )
    assert 2 * max(Counter(merged_rows).values()) < 400


def test_results_are_logged_once(spark, catalog, tmp_path):
    checks = [make_request("GET", "/A", time=at_minute(n)) for n in (-1, 1, 3)]
    payloads_df = make_df(
        spark,
        PAYLOADS,
        [
            make_payload("A", make_quote(1, 1), at_minute(0)),
            make_payload("A", make_quote(2, 2), at_minute(2)),
        ],
    )
    for batch in (checks[:2], checks):
        logged_df = log_check_results(
            make_df(spark, REQUESTS, batch),
            payloads_df,
            str(tmp_path / "results"),
            catalog,
        )
    assert sorted(rows(logged_df, "request_ts", "mean_price")) == [
        (at_minute(1), 1.0),
        (at_minute(3), 2.0),
    ]
    assert catalog.tables() == ["stock_results"]


def test_reports_include_new_messages_on_each_run(spark, catalog, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for expected_total in (4, 8):
        topics = FileTopics(
            spark,
            append_parquet_file(
                tmp_path / "log", MESSAGES, [make_trade_message("buy", "A", 4)]
            ),
        )
        reports_df = report_from_topics(topics, warehouse, catalog)
        assert rows(
            reports_df.filter(F.col("report_name") == "most_purchased"), "total"
        ) == [(expected_total,)]
