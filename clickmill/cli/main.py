"""CLI entry point: parse arguments, start a Spark session, run the command and return an exit code."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from clickmill.cli import commands
from clickmill.functions.times import REPORTING_MONTH
from clickmill.menu import get_all_queries, get_public_functions, summary
from clickmill.operators.exports import FaultyExport
from clickmill.operators.sampling import DEFAULT_MODULUS
from clickmill.plans.daily import STAGES
from clickmill.plans.erasure import ErasureFailed
from clickmill.plans.gates import QualityFailure
from clickmill.plans.incremental import UnknownPosition
from clickmill.session import session_builder
from clickmill.sources.message_log import open_log

log = logging.getLogger("clickmill")

_DAY = {"type": date.fromisoformat, "metavar": "DATE"}

# argparse settings keyed by parameter name. A name has the same meaning in every command.
_POSITIONALS = {
    "export": {"help": "a CSV file, folder or pattern"},
    "log": {
        "type": open_log,
        "help": "kafka://HOST:PORT/TOPIC, or a folder of messages",
    },
    "letters": {"help": "a dead-letter table"},
    "requests": {"help": "a table with the user_id of each user to erase"},
    "root": {"help": "the folder that holds the lake"},
    "bronze": {"help": "a table of landed rows"},
    "silver": {"help": "a table of cleaned events"},
    "table": {"help": "a bronze or silver table"},
    "target": {"help": "where the result goes"},
    "held": {"help": "where the faulty dates go"},
    "first": {"type": date.fromisoformat, "help": "the first date, as YYYY-MM-DD"},
    "last": {"type": date.fromisoformat, "help": "the last date, included"},
    "layer": {"choices": list(commands.LAYERS)},
    "kind": {"choices": list(commands.DELTA_READERS)},
    "job": {"choices": list(commands.LIVE_JOBS)},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "data_dir": {"help": "a folder with the input tables"},
}
_OPTIONS = {
    "modulus": {
        "type": int,
        "default": DEFAULT_MODULUS,
        "help": "keep one user in this many",
    },
    "limit": {
        "type": int,
        "default": 0,
        "help": "send only the first rows; 0 means all",
    },
    "strict": {
        "action": "store_true",
        "help": "change nothing if any file or value is unusable",
    },
    "whole_records": {
        "action": "store_true",
        "help": "sample each file with all its columns and line breaks",
    },
    "multi_line": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running instead of stopping when done",
    },
    "stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "changed_only": {
        "action": "store_true",
        "help": "redo only the dates that received rows",
    },
    "first_day": {
        **_DAY,
        "default": REPORTING_MONTH.first,
        "help": "the first acceptable date",
    },
    "last_day": {
        **_DAY,
        "default": REPORTING_MONTH.last,
        "help": "the last acceptable date",
    },
    "expected_days": {"type": int, "help": "by default, every acceptable date"},
    "output": {"help": "a new folder for the whole result, as Parquet"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`commands`, based on its signature."""
    parser = argparse.ArgumentParser(
        "clickmill", description="Clickstream jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for name, command in get_public_functions(commands).items():
        help_text = summary(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters
        for parameter in parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
            else:
                subparser.add_argument(parameter, **_POSITIONALS[parameter])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Data validation failures return exit code 1; other exceptions propagate."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name:32}{summary(query)}"
                for name, query in get_all_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(
            spark or session_builder(f"clickmill {command.__name__}").getOrCreate(),
            **arguments,
        )
    except (ErasureFailed, FaultyExport, QualityFailure, UnknownPosition) as error:
        log.error("%s", error)
        return 1
    return 0
