"""Run a ready-made corpus query on a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from voxelgrove.llm import queries
from voxelgrove.session import start_session

QUERIES = (
    queries.toxicity_scores,
    queries.page_texts,
    queries.chat_transcripts,
    queries.benchmark_overlap,
    queries.shard_assignment,
    queries.exact_copies,
    queries.repeated_passages,
    queries.token_totals,
    queries.near_duplicates,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m voxelgrove.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data", help="folder with one <table>.parquet per table")
        subparser.add_argument(
            "output", help="folder for the result, which must not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
