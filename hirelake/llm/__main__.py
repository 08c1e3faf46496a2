"""Apply a corpus operator to the tables of a data folder, and write or print its result."""

import argparse
from collections.abc import Sequence

from hirelake.llm import queries
from hirelake.session import build_session

OPERATORS = (
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.substring_dedup,
    queries.line_dedup,
    queries.language_id,
    queries.toxicity,
    queries.secret_scan,
    queries.decontamination,
    queries.kd_tree_sharding,
    queries.pattern_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hirelake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="OPERATOR")
    for query in OPERATORS:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--data-dir", required=True, help="folder of documents.parquet"
        )
        command.add_argument(
            "--output", help="a new folder to write to instead of printing"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    result = args.query(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
