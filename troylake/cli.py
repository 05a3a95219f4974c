"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from troylake.catalog import QUERIES
from troylake.commands import COMMANDS, LIVE_TABLES
from troylake.errors import DataError
from troylake.plans.lake import LakePaths
from troylake.session import build_session
from troylake.sources.topic import open_topic

log = logging.getLogger("troylake")

OPTIONS = {
    "database": {"help": "catalog database of the warehouse (default: %(default)s)"},
    "every": {
        "help": "go on for good with a batch at this interval, such as '1 minute' (default: stop when drained)"
    },
    "exports": {"help": "wide history CSV file, or a folder of them"},
    "history": {"help": "folder of the prepared history CSV"},
    "lake": {
        "help": "root folder of a lake in the standard layout",
        "type": LakePaths.under,
    },
    "late": {"help": "folder for quotes that came after their hour closed"},
    "loaded_at": {
        "help": "ISO load time, UTC unless it has an offset (default: now)",
        "type": datetime.fromisoformat,
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
    "output": {"help": "folder for the result"},
    "progress": {"help": "folder in which the stream keeps its position"},
    "quarantine": {
        "help": "folder of the malformed raw documents that loads pass over"
    },
    "raw": {"help": "folder of the raw quotes"},
    "rejected": {"help": "folder for malformed messages"},
    "silver": {"help": "folder of the silver table"},
    "snapshot": {"help": "folder with one Parquet table per input"},
    "source": {"help": "Parquet file or folder to read"},
    "table": {"help": "the live table to keep", "choices": sorted(LIVE_TABLES)},
    "table_format": {
        "help": "file format of silver and the star (default: %(default)s)"
    },
    "topic": {
        "help": "kafka://SERVERS/NAME or a folder, either with optional ?option=value&...",
        "type": open_topic,
    },
    "warehouse": {"help": "folder of the warehouse"},
    "year": {"help": "calendar year", "type": int},
}


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `COMMANDS`. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="troylake", description="A gold price lakehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _session, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **arg_kwargs,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success or 1 on `DataError`. Other exceptions propagate."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        COMMANDS[name](build_session(f"troylake {name}", spark_conf), **options)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0
