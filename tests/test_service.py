"""Tests for request routing, handling and event publishing. All requests and headers are synthetic."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NAN,
    START,
    make_df,
    append_parquet_file,
    at_minute,
    make_payload,
    make_quote,
    make_request,
)
from tests.comparing import assert_same_rows, rows, fetch_sql_rows
from tickerflow.jobs.warehouse import Warehouse
from tickerflow.operators import events, messages, prices, quality, requests
from tickerflow.plans import service
from tickerflow.plans.statements import load_exact_statement
from tickerflow.schemas import PAYLOADS, REQUESTS
from tickerflow.sources.folders import stream_parquet
from tickerflow.sources.tables import Tables
from tickerflow.sources.topics import FileTopics


@pytest.fixture(scope="module")
def figures(spark):
    fetches = [
        make_payload("AAA", make_quote(118, 121)),
        make_payload("ODD", make_quote(0, NAN)),
        make_payload("NONE", []),
    ]
    return prices.compute_latest_fetch_stats(make_df(spark, PAYLOADS, fetches))


def log(spark, request_lines):
    return make_df(
        spark, REQUESTS, [make_request(*line.split(" ", 1)) for line in request_lines]
    )


def test_classifies_requests_by_route(spark):
    cases = {
        "GET /": ("default", None, None),
        "HEAD /a b": ("check", "a b", None),
        "POST /A/buy/007": ("buy", "A", 7),
        "POST /A/sell/ -3 ": ("sell", "A", -3),
        "POST /A/buy/-2147483648": ("buy", "A", -2147483648),
        "POST /A/buy/+" + "0" * 30 + "1": ("buy", "A", 1),
        "POST /A/buy/2147483648": ("bad_quantity", "A", None),
        "POST /A/buy/1.0": ("bad_quantity", "A", None),
        "POST /A/buy/\t1": ("bad_quantity", "A", None),
        "POST /A/BUY/x": ("bad_action", "A", None),
        "POST /": ("no_route", None, None),
        "GET /A/": ("no_route", None, None),
        "GET /A/buy/1": ("no_route", None, None),
        "POST /A//1": ("no_route", None, None),
    }
    classified = requests.classify(log(spark, cases)).orderBy("request_id")
    assert rows(classified, "kind", "stock_name", "quantity") == list(cases.values())


def test_rejects_requests_missing_required_quote(spark, figures):
    request_lines = [
        "GET /",
        "GET /AAA",
        "POST /ODD/buy/1",
        "GET /NONE",
        "POST /NEW/buy/1",
        "POST /NEW/hold/1",
    ]
    served = requests.serve(log(spark, request_lines), figures).orderBy("request_id")
    assert rows(served, "reason") == [(None,)] * 3 + [
        ("no_quote",),
        ("no_quote",),
        ("bad_action",),
    ]


def test_receipts_preserve_raw_quantity_string(spark, figures):
    executed = requests.get_executed_trades(
        log(spark, ["POST /AAA/buy/007", "POST /AAA/sell/ 4"]), figures
    )
    assert sorted(rows(requests.build_receipts(executed), "receipt")) == [
        ("bought_007_AAA",),
        ("sold_ 4_AAA",),
    ]
    assert sorted(rows(executed, "transaction_amount")) == [(484.0,), (826.0,)]


def test_trade_is_priced_from_latest_fetch_as_of_arrival(spark):
    fetches = [
        make_payload("A", make_quote(1, 1), at_minute(0)),
        make_payload("A", make_quote(2, 2), at_minute(0)),
        make_payload("A", None, at_minute(600)),
        make_payload("A", make_quote(3, 3), at_minute(601)),
    ]
    trades = [
        make_request("POST", "/A/buy/1", time=at_minute(n))
        for n in (-1, 0, 599, 600, 9000)
    ]
    fetch_stats = prices.compute_fetch_stats(make_df(spark, PAYLOADS, fetches))
    priced = requests.price_trades_at_arrival(
        make_df(spark, REQUESTS, trades), fetch_stats
    )
    assert rows(priced.orderBy("request_ts"), "price") == [
        (None,),
        (2.0,),
        (2.0,),
        (None,),
        (3.0,),
    ]


def test_header_overrides_event_field_with_same_name(spark, figures):
    headers = {
        "price": "free",
        "stock_name": None,
        "event_type": "audit",
        "Quantity": "x",
        'X-"é"': "a\\b\n",
    }
    served = requests.serve(
        make_df(spark, REQUESTS, [make_request("POST", "/AAA/buy/2", headers)]), figures
    )
    [(event_type, field_count, value)] = rows(
        events.build_event_messages(served), "event_type", "field_count", "msg_value"
    )
    event_fields = {
        "quantity": 2,
        "transaction_amount": 236.0,
        "transaction_timestamp": START.timestamp() * 1000,
    }
    assert (event_type, field_count, json.loads(value)) == (
        "audit",
        8,
        event_fields | headers,
    )


def test_nan_is_serialised_as_number(spark, figures):
    served = requests.serve(log(spark, ["POST /ODD/sell/1"]), figures)
    [(value,)] = rows(events.build_event_messages(served), "msg_value")
    assert math.isnan(json.loads(value)["price"])


def test_publish_and_ingest_lose_no_data_after_crash(
    spark, awkward_dir, awkward_rows, tmp_path, monkeypatch
):
    def publish(request_rows):
        stream = stream_parquet(
            spark,
            REQUESTS,
            append_parquet_file(tmp_path / "requests", REQUESTS, request_rows),
        )
        Warehouse(spark, str(tmp_path)).publish(stream, tables.payloads(), topics)

    tables = Tables(spark, awkward_dir)
    topics = FileTopics(spark, str(tmp_path / "topics"))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr("tickerflow.streaming.publishing.refusals", lambda _: 1 / 0)
        publish(awkward_rows["http_requests"][::2])
    publish(awkward_rows["http_requests"][1::2])

    published = topics.read("default_call", "stock_call", "stock_operation")
    latest_stats = prices.compute_latest_fetch_stats(tables.payloads())
    for feed, build_events in (
        (messages.CHECKS, events.check_events),
        (messages.TRADES, events.trade_events),
    ):
        unfiltered = messages.parse_accepted_events(
            published, replace(feed, keeps=lambda _: F.lit(True))
        )
        assert_same_rows(
            unfiltered, build_events(tables.requests(), latest_stats).drop("request_id")
        )
    positions = rows(published, *messages.POSITION_COLUMNS)
    assert len(set(positions)) == len(positions)
    assert set(rows(quality.reconcile_ingestion(published), "missing_offsets")) == {
        (0,)
    }
    assert (
        len(positions) + spark.read.parquet(f"{tmp_path}/quarantine/requests").count()
        == tables.requests().count()
    )


def expected_messages(data_dir):
    """Return the expected (topic, event) for each request ID, built row by row in Python."""
    served = fetch_sql_rows(data_dir, load_exact_statement("published_requests"))
    messages_by_id = {}
    for request_id, kind, stock, quantity, price, timestamp, headers in served:
        if kind == "default":
            topic = "default_call"
            event = {"event_type": "default instructions"}
        elif kind == "check":
            topic = "stock_call"
            event = {"event_type": f"check_stock_{stock}", "query_timestamp": timestamp}
        else:
            topic = "stock_operation"
            event = {
                "event_type": f"{kind}_{stock}",
                "transaction_timestamp": timestamp,
            }
            event |= {
                "quantity": quantity,
                "price": price,
                "transaction_amount": price * quantity,
            }
        messages_by_id[request_id] = topic, event | (
            {"stock_name": stock} if stock else {}
        ) | dict(headers or {})
    return messages_by_id


def test_published_messages_match_reference_implementation(spark, any_dir):
    published = rows(service.event_publish(spark, any_dir))
    expected = expected_messages(any_dir)
    assert sorted(row[0] for row in published) == sorted(expected)
    for request_id, topic, event_type, field_count, value in published:
        expected_topic, event = expected[request_id]
        assert (topic, event_type, field_count) == (
            expected_topic,
            event["event_type"],
            len(event),
        )
        assert sorted(json.loads(value, object_pairs_hook=list)) == sorted(
            event.items()
        )
