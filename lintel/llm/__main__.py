"""Command-line interface for corpus queries: ``python -m lintel.llm QUERY --source FOLDER --target FOLDER``."""

import argparse
from collections.abc import Sequence

from lintel.llm import queries
from lintel.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_articles,
        queries.document_languages,
        queries.near_duplicate_documents,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_documents,
        queries.nearest_embeddings,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet to a folder that does not exist yet."""
    parser = argparse.ArgumentParser(prog="lintel.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument("--target", required=True, help="the folder to write")
    options = parser.parse_args(arguments)
    QUERIES[options.query](build_session(), options.source).write.parquet(
        options.target
    )


if __name__ == "__main__":
    main()
