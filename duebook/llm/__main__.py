"""Command-line entry point: ``python -m duebook.llm <query> --tables <folder> --output <new folder>``."""

import argparse
from collections.abc import Sequence

from duebook.llm import queries
from duebook.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.document_languages,
    queries.near_duplicate_classes,
    queries.deduplicated_substrings,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.stored_tokens,
    queries.document_shards,
    queries.nearest_vectors,
    queries.fingerprint_classes,
    queries.periodic_runs,
    queries.shared_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="duebook.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
