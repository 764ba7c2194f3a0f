"""Run a predefined corpus query on a data directory and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickmill.llm import queries
from clickmill.menu import get_public_functions, summary
from clickmill.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("clickmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_public_functions(queries).items():
        subparser = subparsers.add_parser(
            name, help=summary(query), description=summary(query)
        )
        subparser.add_argument("data_dir", help="a folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or session_builder(f"clickmill {args.query.__name__}").getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
