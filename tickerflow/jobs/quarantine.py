"""Batch jobs that quarantine invalid input. They are idempotent: rerunning on the same input adds no rows."""

from pyspark.sql import DataFrame

from tickerflow.operators.messages import POSITION_COLUMNS, get_rejected_messages
from tickerflow.operators.requests import refusals
from tickerflow.schemas import REFUSED_REQUESTS, REJECTED_MESSAGES
from tickerflow.sources.stored import AppendTable


def quarantine_messages(messages: DataFrame, path: str) -> DataFrame:
    """Append messages that ingestion cannot parse to the quarantine table at ``path`` and return the full table."""
    table = AppendTable(messages.sparkSession, path, REJECTED_MESSAGES)
    table.append_unseen(get_rejected_messages(messages), POSITION_COLUMNS)
    return table.read()


def quarantine_requests(served_requests: DataFrame, path: str) -> DataFrame:
    """Append requests rejected by ``requests.serve`` to the quarantine table at ``path`` and return the full table."""
    table = AppendTable(served_requests.sparkSession, path, REFUSED_REQUESTS)
    table.append_unseen(refusals(served_requests), ["request_id"])
    return table.read()
