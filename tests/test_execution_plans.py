"""Tests for the physical plan properties required to run at scale."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_price_history, to_millis
from tests.comparing import rows
from tickerflow.functions.times import MINUTE_MS
from tickerflow.operators import positions, reports, similarity
from tickerflow.operators.joins import asof_join, lookup_join
from tickerflow.plans import discover_queries
from tickerflow.schemas import DAILY_BARS
from tickerflow.session import scoped_settings
from tickerflow.sources.tables import Tables
from tickerflow.sources.workspace import checkpointed
from tickerflow.streaming.links import join_trades_to_checks


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_query_plan(discover_queries()[name](spark, data_dir))


@pytest.fixture
def lopsided_trades(spark):
    """Return skewed trades: one per minute, with a third of the rows on a single ticker."""
    row_id = F.col("id")
    return spark.range(60_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, "HOT")
        .otherwise((row_id % 500).cast("string"))
        .alias("stock_name"),
        F.lit("buy").alias("event_type"),
        F.lit(1).alias("quantity"),
        (row_id * MINUTE_MS + to_millis("2024-01-01")).alias("transaction_timestamp"),
    )


@pytest.mark.parametrize("name", [*reports.VOLUME_REPORTS, *reports.PRICE_REPORTS])
def test_trade_reports_prune_columns_and_avoid_full_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and not re.search(
        r"\) Sort\b", plan_text
    )
    assert "StringContains(event_type" in plan_text
    assert (
        "ReadSchema: struct<stock_name:string,quantity:int,price:double,event_type:string>"
        in plan_text
    )


@pytest.mark.parametrize("name", ["parse_call_events", "parse_trade_events"])
def test_ingestion_parses_once_in_jvm_without_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("allowNonNumericNumbers,false") == 1
    assert (
        "Exchange" not in plan_text
        and "Python" not in plan_text
        and "EqualTo(topic" in plan_text
    )


@pytest.mark.parametrize(
    "name", ["stock_summary", "check_events", "check_responses", "trade_events"]
)
def test_lookups_use_broadcast_join_without_shuffle(plan, name):
    plan_text = plan(name)
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "price_trades_asof",
        "checks_before_trades",
        "check_conversion",
        "agent_breakdown",
        "activity_spikes",
        "weekly_leaders",
    ],
)
def test_time_ranges_and_totals_avoid_nested_loop_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize(
    "compare", [similarity.similar_stocks, similarity.comoving_groups]
)
def test_block_comparison_does_not_shuffle_or_broadcast_return_series(
    spark, monkeypatch, compare
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_query_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(similarity, "checkpointed", capture_plan_and_checkpoint)
    bars = [
        bar
        for n in range(1, 7)
        for bar in make_price_history(f"S{n}", [0.01, -0.01] * 20 + [n / 1000])
    ]
    assert (
        len(
            set(
                rows(
                    compare(make_df(spark, DAILY_BARS, bars), block_size=2),
                    "stock_name",
                )
            )
        )
        == 6
    )
    (comparison_plan,) = (plan_text for plan_text in plans if "InPandas" in plan_text)
    assert "returns#" in comparison_plan and not re.search(
        r"Exchange\nInput .*returns#", comparison_plan
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, lopsided_trades):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, skew_join_conf):
        joined_df = lookup_join(
            lopsided_trades, lopsided_trades.groupBy("stock_name").count(), "stock_name"
        )
        assert len(rows(joined_df)) == 60_000
    assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df)


def test_standard_reports_scan_trades_once_after_computing_totals(spark, data_dir):
    tables = Tables(spark, data_dir)
    plan_text = get_query_plan(
        reports.build_standard_reports(tables.calls(), tables.operations())
    )
    assert len(re.findall(r"ReadSchema: .*price:double", plan_text)) == 1


@pytest.mark.parametrize(
    "squeeze",
    [pytest.param(1, id="over weeks"), pytest.param(1000, id="within an hour")],
)
def test_running_total_distributes_hot_key_across_partitions(
    spark, lopsided_trades, squeeze
):
    start_ms = to_millis("2024-01-01")
    trade_ts = F.col("transaction_timestamp")
    compressed_ts = F.when(
        F.col("stock_name") == "HOT", start_ms + (trade_ts - start_ms) / squeeze
    ).otherwise(trade_ts)
    lopsided_trades = lopsided_trades.withColumn("transaction_timestamp", compressed_ts)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions_df = positions.compute_running_net_shares(lopsided_trades).withColumn(
            "task", F.spark_partition_id()
        )
        hot_key_rows = rows(
            positions_df.where(F.col("stock_name") == "HOT"),
            "transaction_timestamp",
            "net_shares",
            "task",
        )
    assert [net_shares for _, net_shares, _ in sorted(hot_key_rows)] == list(
        range(1, 20_001)
    )
    assert (
        max(
            sum(partition_id == n for _, _, partition_id in hot_key_rows)
            for n in range(8)
        )
        < 20_000 / 5
    )


@pytest.fixture
def flood(spark):
    """Yield a burst of 40,000 messages, 1 ms apart, for a single client and ticker."""
    key_columns = (
        F.lit("HOT").alias(name) for name in ("stock_name", "host", "user_agent")
    )
    offset_columns = F.lit(0).alias("partition_id"), F.col("id").alias("msg_offset")
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield spark.range(40_000).select(
            *key_columns, *offset_columns, F.timestamp_millis("id").alias("broker_ts")
        )


def test_asof_join_distributes_burst_across_partitions(flood):
    fetches_df = flood.where("msg_offset % 100 = 0").selectExpr(
        "stock_name", "broker_ts AS at", "msg_offset AS fetch_id"
    )
    joined_df = asof_join(
        flood, fetches_df, "stock_name", "broker_ts", "at"
    ).withColumn("task", F.spark_partition_id())
    joined_rows = rows(joined_df, "msg_offset", "fetch_id", "task")
    assert all(fetch_id == offset // 100 * 100 for offset, fetch_id, _ in joined_rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in joined_rows).values())
        < 40_000 / 5
    )


def test_trade_check_join_distributes_burst_across_partitions(spark, flood):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_trades_to_checks(
            flood.where("msg_offset < 2"), flood, timedelta(minutes=10)
        )
        partition_sizes = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == 2 * 40_000 - 1
        and max(partition_sizes.values()) < partition_sizes.total() / 5
    )
