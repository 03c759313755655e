"""Apply a corpus operator to its table, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerflow.llm import queries
from tickerflow.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.license_labels,
    queries.secret_spans,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.training_mixture,
    queries.piece_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tickerflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="the new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tickerflow {args.query.__name__}"
    )
    args.query(spark, args.data).write.parquet(args.save, mode="errorifexists")


if __name__ == "__main__":
    main()
