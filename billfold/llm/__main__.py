"""Run a corpus operator over a data folder, and show or save its result."""

import argparse
from collections.abc import Sequence

from billfold.llm import queries
from billfold.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_grades,
        queries.jaccard_components,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.nearest_vectors,
        queries.sentencepiece_round_trip,
        queries.packed_sequences,
        queries.balanced_shards,
        queries.token_file_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m billfold.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in _QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=_QUERIES, metavar="name")
    parser.add_argument(
        "data_dir", help="folder that holds each input as <table>.parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    args = parser.parse_args(argv)
    result = _QUERIES[args.name](build_session(args.master), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
