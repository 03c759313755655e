"""Log of the results returned for check requests."""

from pyspark.sql import DataFrame

from tickerflow.operators.prices import METRICS, compute_fetch_stats
from tickerflow.operators.requests import answer_checks_at_arrival
from tickerflow.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_struct
from tickerflow.sources.catalog import Catalog
from tickerflow.sources.stored import AppendTable

TABLE_NAME = "stock_results"
SCHEMA = build_struct(
    request_id=LONG,
    request_ts=TIMESTAMP,
    stock_name=TEXT,
    fetch_id=LONG,
    **dict.fromkeys(METRICS, DOUBLE)
)


def log_check_results(
    requests: DataFrame, payloads: DataFrame, path: str, catalog: Catalog
) -> DataFrame:
    """Append each check's price summary as of its request time to ``stock_results`` and return the table.

    Checks that are already logged are skipped.
    """
    table = AppendTable(requests.sparkSession, path, SCHEMA)
    table.append(
        answer_checks_at_arrival(
            table.unseen(requests, ["request_id"]), compute_fetch_stats(payloads)
        )
    )
    catalog.register(TABLE_NAME, path, SCHEMA)
    return catalog.table(TABLE_NAME)
