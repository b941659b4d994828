"""Run a corpus operator on a directory of tables and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from fleetlens.llm import queries
from fleetlens.session import build_session

QUERIES = (
    queries.license_scan,
    queries.repeated_passages,
    queries.page_main_text,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.embedding_duplicates,
    queries.document_shards,
    queries.near_duplicate_documents,
    queries.quality_scores,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
