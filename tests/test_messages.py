"""Tests for how ingestion handles each message type. The corrupted messages are synthetic."""

from dataclasses import replace

from tests.builders import (
    START,
    utc_datetime,
    make_df,
    make_message,
    make_trade_message,
)
from tests.comparing import assert_same_rows, rows
from tickerflow.operators import messages, quality
from tickerflow.schemas import (
    BINARY,
    CHECK_TOPIC,
    INT,
    LONG,
    MESSAGES,
    TEXT,
    TIMESTAMP,
    TRADE_TOPIC,
    build_struct,
)
from tickerflow.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
)


def get_parse_outcomes(spark, topic, values):
    classified_df = messages.with_outcome(
        make_df(spark, MESSAGES, [make_message(topic, value) for value in values])
    )
    return dict(
        zip(
            values,
            (
                outcome
                for (outcome,) in rows(classified_df.orderBy("msg_offset"), "outcome")
            ),
        )
    )


def test_checks_are_filtered_by_event_type_prefix(spark):
    cases = {
        '{"event_type": "check_stock"}': "kept",
        '{"event_type": "check_stock_A", "price": "undeclared here"}': "kept",
        '{"event_type": "checkXstock_A"}': "filtered",
        '{"event_type": "CHECK_STOCK_A"}': "filtered",
        '{"event_type": 5}': "filtered",
        '{"event_type": null}': "missing_event_type",
        '{"Event_Type": "check_stock_A"}': "missing_event_type",
        '{"query_timestamp": "today"}': "malformed",
        b'{"event_type": "check_stock_\xff"}': "malformed",
        None: "malformed",
    }
    assert get_parse_outcomes(spark, CHECK_TOPIC, cases) == cases


def test_trades_are_filtered_by_price_only(spark):
    cases = {
        '{"price": -5}': "kept",
        '{"price": NaN, "event_type": "transfer"}': "kept",
        '{"price": 0}': "filtered",
        '{"price": -0.0}': "filtered",
        '{"price": null}': "filtered",
        "{}": "filtered",
        '{"price": "1.5"}': "malformed",
        '{"price": 0, "quantity": 3000000000}': "malformed",
    }
    assert get_parse_outcomes(spark, TRADE_TOPIC, cases) == cases


def test_feed_accepts_custom_filter_predicate(spark):
    messages_df = make_df(
        spark,
        MESSAGES,
        [make_trade_message("buy", "A", 5), make_trade_message("buy", "B", 500)],
    )
    large_trades_feed = replace(
        messages.TRADES, keeps=lambda event: event["quantity"] > 100
    )
    assert rows(
        messages.parse_accepted_events(messages_df, large_trades_feed), "stock_name"
    ) == [("B",)]


def test_replay_shows_text_only_for_valid_utf8(spark):
    raw_messages = [
        make_message("t", b"", utc_datetime("2024-03-10 02:30:00")),
        make_message("t", b"\xff", utc_datetime("2024-06-03 19:07:03.250")),
    ]
    decoded_df = messages.decode_messages(
        make_df(spark, MESSAGES, raw_messages)
    ).select("value_text", "value_bytes", "broker_time")
    assert_same_rows(
        decoded_df,
        [("", 0, "2024-03-10 02:30:00"), (None, 1, "2024-06-03 19:07:03.25")],
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    value = '{"price": "a", "Host": null, "price": NaN, "": {"k": 1, "k": [2]}, "a.b": false, "n": "7", "q\\"": []}'
    profile_df = quality.profile_json_fields(
        make_df(spark, MESSAGES, [make_message(TRADE_TOPIC, value)])
    )
    assert_same_rows(
        profile_df.select("field_name", "json_type", "declared", "message_count"),
        [
            ("price", "number", True, 1),
            ("Host", "null", True, 1),
            ("", "object", False, 1),
            ("a.b", "boolean", False, 1),
            ("n", "string", False, 1),
            ('q"', "array", False, 1),
        ],
    )


def test_kafka_record_conversion_round_trip(spark):
    kafka_schema = build_struct(
        key=BINARY,
        value=BINARY,
        topic=TEXT,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    kafka_record = {
        "value": b"{}",
        "topic": "t",
        "partition": 2,
        "offset": 9,
        "timestamp": START,
    }
    messages_df = from_kafka(make_df(spark, kafka_schema, [kafka_record]))
    assert (messages_df.schema, rows(messages_df)) == (
        MESSAGES,
        [(2, 9, START, b"{}", "t")],
    )
    assert rows(to_kafka(messages_df), "topic", "value") == [("t", b"{}")]


def test_open_topics_selects_backend_by_uri_scheme(spark):
    kafka = open_topics(spark, "kafka://a:9092,b:9092", batch_limit=5)
    assert kafka == KafkaTopics(spark, "a:9092,b:9092", 5)
    assert (
        kafka.source_options("x", "y").items()
        >= {"subscribe": "x,y", "startingOffsets": "earliest"}.items()
    )
    assert open_topics(spark, "hdfs:///log") == FileTopics(spark, "hdfs:///log")
