"""Run one corpus operator with its production settings and save the result as Parquet.

python -m judgeworks.llm near_duplicates <tables> <output>
"""

import argparse
from collections.abc import Sequence

from judgeworks.llm import queries
from judgeworks.runtime.session import build_session

OPERATORS = (
    queries.line_quality,
    queries.licence_scan,
    queries.suffix_dedup,
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.quality_ranking,
    queries.shard_placement,
    queries.sequence_packing,
    queries.language_id,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator named on the command line. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="judgeworks.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(metavar="operator", required=True)
    for operator in OPERATORS:
        subparser = subparsers.add_parser(operator.__name__, help=operator.__doc__)
        subparser.add_argument(
            "tables", help="folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(run=operator)
    args = parser.parse_args(argv)
    spark = build_session(args.run.__name__)
    args.run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
