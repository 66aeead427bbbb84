"""CLI that runs one corpus operator on a directory of tables and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from payops.llm import queries
from payops.session import build_session

COMMANDS = (
    queries.archived_pages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_likelihoods,
    queries.near_copy_classes,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.embedding_duplicates,
    queries.document_pieces,
    queries.packed_documents,
)

_OPTION_HELP = {
    "output": "a new folder in which to keep the archives",
    "tokenizers": "the folder of tokenizer files (default: TOKENIZER_DIR)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator specified on the command line."""
    parser = argparse.ArgumentParser(
        "payops.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(
        title="operators", metavar="OPERATOR", required=True
    )
    for query in COMMANDS:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="a folder of <table>.parquet")
        subparser.add_argument("result", help="a new folder for the result, as Parquet")
        for name in list(inspect.signature(query).parameters)[2:]:
            subparser.add_argument(
                f"--{name}", metavar="FOLDER", help=_OPTION_HELP[name]
            )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    result_path = options.pop("result")
    query(build_session(f"payops {query.__name__}"), **options).write.parquet(
        result_path
    )


if __name__ == "__main__":
    main()
