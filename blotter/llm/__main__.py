"""``python -m blotter.llm QUERY DATA_DIR OUTPUT`` writes a corpus query's result as a table."""

import argparse
from collections.abc import Sequence

from blotter.llm import queries
from blotter.session import start_session
from blotter.storage import write_table

QUERIES = (
    queries.near_duplicates,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.repeated_lines,
    queries.fingerprints,
    queries.quality,
    queries.toxicity,
    queries.contamination,
    queries.source_mix,
    queries.shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write the result to a table named after it, and show the first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "blotter.llm",
        description="Report on a corpus of documents.",
        epilog="\n".join(
            f"{name:20}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", metavar="QUERY", choices=queries_by_name, help="one of those below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="a folder with documents.parquet"
    )
    parser.add_argument("output", metavar="OUTPUT", help="the folder for the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](start_session(), args.data_dir)
    write_table(result, args.output, args.query).show(truncate=40)


if __name__ == "__main__":
    main()
