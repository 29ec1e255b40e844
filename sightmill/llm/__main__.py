"""CLI for the built-in corpus queries: ``python -m sightmill.llm <query> --input DIR --output DIR``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from sightmill.llm import queries
from sightmill.session import build_session

COMMANDS = (
    queries.document_languages,
    queries.boilerplate_free_documents,
    queries.near_duplicate_components,
    queries.documents_without_repeats,
    queries.benchmark_leaks,
    queries.document_fingerprints,
    queries.document_scores,
    queries.document_licenses,
    queries.personal_data_spans,
    queries.document_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m sightmill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="a folder with documents.parquet and benchmark.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
