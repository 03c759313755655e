"""Tests for similarity search and grouping against brute-force pairwise comparison."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import make_df, make_price_history, write_parquet_file
from tests.comparing import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows
from tickerflow.operators import similarity
from tickerflow.operators.components import connected_components
from tickerflow.plans.prices import approx_similar_stocks, watchlist_correlations
from tickerflow.plans.statements import load_exact_statement, load_statement
from tickerflow.schemas import DAILY_BARS, LONG, build_struct
from tickerflow.session import scoped_settings
from tickerflow.sources.tables import Tables


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write synthetic bars with loosely correlated sectors, late listings, constant returns and duplicate series."""
    rng, bars = np.random.default_rng(3), []
    for sector in range(20):
        sector_returns = rng.normal(0, 0.01, 90)
        for member in range(8):
            returns = sector_returns + rng.normal(0, rng.uniform(0.003, 0.01), 90)
            start_offset = int(rng.choice([0, 0, 30, 58]))
            bars += make_price_history(
                f"S{sector}M{member}",
                returns[start_offset:],
                date(2024, 1, 1) + timedelta(days=start_offset),
            )
    for copy_index in range(40):
        bars += make_price_history(f"COPY{copy_index}", sector_returns)
    for name, constant_return in (
        ("FLAT", 0.0),
        ("STILL", 0.0),
        ("DOUBLING", 1.0),
        ("TWICE", 1.0),
    ):
        bars += make_price_history(
            name, [*rng.normal(0, 0.01, 50), *[constant_return] * 40]
        )
    bars += make_price_history(
        "ONLY_DOUBLING", [1.0] * 35 + [0.1], date(2024, 1, 1) + timedelta(days=55)
    )
    dataset_dir = tmp_path_factory.mktemp("market")
    write_parquet_file(
        dataset_dir / "daily_bars.parquet",
        DAILY_BARS,
        bars + make_price_history("NEW", []) + make_price_history("PEG", [0] * 90),
    )
    return str(dataset_dir)


def test_watchlist_correlations_are_symmetric(spark, data_dir):
    correlations = {
        (stock, peer): value
        for stock, peer, _, value, _ in rows(watchlist_correlations(spark, data_dir))
    }
    symmetric_pairs = [
        (correlations[stock, peer], correlations[peer, stock])
        for stock, peer in correlations
        if (peer, stock) in correlations
    ]
    assert symmetric_pairs and all(
        forward == reverse for forward, reverse in symmetric_pairs
    )


def test_approx_search_matches_exact_peers_on_small_dataset(spark, any_dir):
    exact_peers = [
        pair[:3]
        for pair in fetch_sql_rows(any_dir, load_exact_statement("similar_pairs"))
        if pair[3] <= 5
    ]
    assert exact_peers
    assert_same_rows(approx_similar_stocks(spark, any_dir), exact_peers)


def test_approx_search_reaches_90_percent_recall_on_largest_dataset(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    exact_peers = {
        pair[:2]
        for pair in fetch_sql_rows(dataset_dir, load_exact_statement("similar_pairs"))
        if pair[3] <= 5
    }
    approx_peers = set(
        rows(approx_similar_stocks(spark, dataset_dir), "stock_name", "peer_name")
    )
    assert len(approx_peers & exact_peers) >= 0.9 * len(exact_peers) > 0


@pytest.mark.parametrize(
    "block_size",
    [pytest.param(16, id="few buckets"), pytest.param(5, id="many buckets")],
)
def test_blockwise_search_reaches_90_percent_recall(spark, market_dir, block_size):
    exact_rows = fetch_sql_rows(market_dir, load_exact_statement("similar_pairs"))
    pairs = {(stock, peer): (cosine, rank) for stock, peer, cosine, rank in exact_rows}
    approx_rows = rows(
        similarity.similar_stocks(
            Tables(spark, market_dir).bars(), block_size=block_size
        )
    )
    approx_peers = {(stock, peer) for stock, peer, _ in approx_rows}
    exact_peers = {pair for pair, (_, rank) in pairs.items() if rank <= 5}
    assert len(approx_peers) == len(approx_rows) and len(
        approx_peers & exact_peers
    ) >= 0.9 * len(exact_peers)
    assert all(
        cosine == pytest.approx(pairs[stock, peer][0])
        for stock, peer, cosine in approx_rows
    )
    assert (
        np.unique([stock for stock, _ in approx_peers], return_counts=True)[1].max()
        == 5
    )
    assert {pair for pair in exact_peers if pair[0].startswith("COPY")} <= approx_peers


def test_peers_are_independent_of_partition_and_arrow_batch_size(
    spark, market_dir, monkeypatch
):
    bars = Tables(spark, market_dir).bars()
    expected = rows(similarity.similar_stocks(bars, block_size=16))
    monkeypatch.setattr(similarity, "_PART_SIZE", 32)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(similarity.similar_stocks(bars, block_size=16), expected)


def test_comoving_groups_are_independent_of_block_size(spark, market_dir):
    groups = similarity.comoving_groups(Tables(spark, market_dir).bars(), block_size=32)
    assert_matches_sql(groups, market_dir, load_statement("comoving_groups"))


def test_comoving_groups_match_sql_when_tickers_exceed_block_size(spark, tmp_path):
    rng, bars = np.random.default_rng(5), []
    for sector in range(220):
        sector_returns = rng.normal(0, 0.01, 36)
        start_date = date(2020, 1, 1) + timedelta(days=4 * (sector % 60))
        for member in range(5):
            returns = (sector_returns + rng.normal(0, 0.005, 36))[2 * member :]
            bars += make_price_history(
                f"S{sector}M{member}", returns, start_date + timedelta(days=2 * member)
            )
        bars += make_price_history(f"S{sector}", sector_returns, start_date)
    write_parquet_file(tmp_path / "daily_bars.parquet", DAILY_BARS, bars)
    groups = similarity.comoving_groups(Tables(spark, str(tmp_path)).bars())
    assert_matches_sql(groups, str(tmp_path), load_statement("comoving_groups"))


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(10, 70), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (5, 5),
        (7, 8),
        (8, 7),
    ]
    graph = make_df(
        spark, build_struct(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    expected = (
        [(node, 10) for node in range(11, 70)]
        + [(node, 100) for node in (*range(101, 130), 199)]
        + [(8, 7)]
    )
    assert_same_rows(connected_components(graph), expected)
