"""Tests for every CLI command, using the edge-case tables."""

import inspect

import pytest

from tests.builders import (
    append_parquet_file,
    make_payload,
    make_quote,
    make_request,
    make_trade_message,
)
from tests.comparing import assert_matches_sql, rows, fetch_sql_rows
from tickerflow.cli import ARGUMENT_PARSERS, main
from tickerflow.jobs.bar_archive import BarArchive
from tickerflow.plans import discover_queries
from tickerflow.plans.statements import load_statement
from tickerflow.schemas import MESSAGES, PAYLOADS, REQUESTS


@pytest.fixture
def run(catalog, awkward_dir, tmp_path):
    """Return a CLI runner that expands ``{out}`` to a temporary directory and other placeholders to test inputs."""
    placeholders = {
        "out": tmp_path,
        "data": awkward_dir,
        "source": f"--source={awkward_dir}/topic_messages.parquet",
        "requests": f"--requests={awkward_dir}/http_requests.parquet",
        "payloads": f"--payloads={awkward_dir}/price_payloads.parquet",
        "database": f"--database={catalog.database}",
    }
    return lambda command: main([arg.format(**placeholders) for arg in command.split()])


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_requests_to_report_does_not_republish_requests(
    spark, run, awkward_dir, tmp_path
):
    path_args = (
        "--refused {out}/quarantine/requests --checkpoint {out}/checkpoints/requests"
    )
    run("publish {requests} {payloads} --topics {out}/log --drain " + path_args)
    run(
        "requests-to-report {requests} {payloads} --topics {out}/log --root {out} {database} --save {out}/top"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"),
        awkward_dir,
        load_statement("requests_to_report"),
    )


def test_stream_and_backfill_cannot_share_output_table(spark, run, tmp_path):
    ingest_command = "ingest trades --source {out}/log --output {out}/%s --checkpoint {out}/%s.state --drain"
    backfill_command = "backfill trades --source {out}/log --output {out}/%s"
    for stock in "ABC":
        append_parquet_file(
            tmp_path / "log", MESSAGES, [make_trade_message("buy", stock)]
        )
        run(ingest_command % ("streamed", "streamed"))
        with pytest.raises(ValueError, match="kept by a stream"):
            run(backfill_command % "streamed")
    run(backfill_command % "loaded")
    with pytest.raises(Exception, match="kept by a batch job"):
        run(ingest_command % ("loaded", "loaded"))
    for table in ("streamed", "loaded"):
        assert sorted(
            rows(spark.read.parquet(f"{tmp_path}/{table}"), "stock_name")
        ) == [("A",), ("B",), ("C",)]


def test_two_publishers_share_topic_log(spark, run, tmp_path):
    base_command = (
        "publish {payloads} --topics {out}/log --refused {out}/refused --drain"
    )
    for name in ("one", "other"):
        requests_path = append_parquet_file(
            tmp_path / name,
            REQUESTS,
            [make_request("GET", "/"), make_request("PUT", "/")],
        )
        run(
            f"{base_command} --requests {requests_path} --checkpoint {requests_path}.state"
        )
    assert (
        len(
            set(
                rows(
                    spark.read.parquet(f"{tmp_path}/log"), "partition_id", "msg_offset"
                )
            )
        )
        == 2
    )
    assert spark.read.parquet(f"{tmp_path}/refused").count() == 2


def test_null_header_overrides_field_end_to_end(spark, run, tmp_path):
    headers_by_quantity = {
        1: {},
        10: {"price": None},
        100: {"quantity": None},
        1000: {"transaction_amount": None},
    }
    append_parquet_file(
        tmp_path / "requests",
        REQUESTS,
        [
            make_request("POST", f"/A/buy/{n}", headers)
            for n, headers in headers_by_quantity.items()
        ],
    )
    append_parquet_file(
        tmp_path / "payloads", PAYLOADS, [make_payload("A", make_quote(1000, 1))]
    )
    input_args = "--requests {out}/requests --payloads {out}/payloads"
    run(
        "requests-to-report "
        + input_args
        + " --topics {out}/log --root {out} {database} --save {out}/top"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/top")) == [("A", 1001, 500.5)]


def test_backfill_then_compact(run, catalog, awkward_dir):
    run(
        "backfill trades {source} --output {out}/trades --start-with {data}/stock_operations.parquet"
    )
    run(
        "compact trades --input {out}/trades --output {out}/by_day --table by_day {database}"
    )
    [(expected_count,)] = fetch_sql_rows(
        awkward_dir, f"SELECT sum(rows_after) FROM ({load_statement('topic_backfill')})"
    )
    assert catalog.table("by_day").count() == expected_count


def test_merge_bars_and_log_results_match_sql(
    spark, run, catalog, awkward_dir, tmp_path
):
    run(
        "merge-bars {payloads} --output {out}/bars --start-with {data}/daily_bars.parquet"
    )
    run("log-results {requests} {payloads} --output {out}/results {database}")
    assert_matches_sql(
        BarArchive(spark, f"{tmp_path}/bars").read(),
        awkward_dir,
        load_statement("bar_archive_upsert"),
    )
    assert_matches_sql(
        catalog.table("stock_results"), awkward_dir, load_statement("stock_results_log")
    )


def test_commands_print_results(run, capsys):
    run("query most_checked --data {data}")
    assert "|HOT " in capsys.readouterr().out
    run("replay stock_call {source} --rows 2")
    assert capsys.readouterr().out.count("|stock_call|") == 2
    run("topics-to-reports {source} --root {out}/root {database}")
    assert capsys.readouterr().out.count("|most_sold ") == 5


def test_query_accepts_only_declared_parameters(run, capsys):
    run("query stock_summary --data {data} --set as_of=2025-02-01T03:04")
    assert "01/02/2025 03:04:00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no parameter 'asof'"):
        run("query stock_summary --data {data} --set asof=2025-02-01")


def test_every_query_parameter_type_has_parser():
    optional_parameters = [
        list(inspect.signature(query).parameters.values())[2:]
        for query in discover_queries().values()
    ]
    assert {
        parameter.annotation
        for parameters in optional_parameters
        for parameter in parameters
    } <= set(ARGUMENT_PARSERS)


def test_save_does_not_overwrite_existing_directory(run):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("query most_checked --data {data} --save {out}")
