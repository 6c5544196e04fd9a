"""CLI that exposes each command in :mod:`loadlens.commands` as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.commands import COMMANDS, QUERIES
from loadlens.schemas import TELEMETRY_KEYS
from loadlens.session import build_session
from loadlens.settings import PeakHours, Weights
from loadlens.sources.export import Export
from loadlens.storage.tracking import LAYOUTS, TrackingStore
from loadlens.streaming.runner import await_streams


def _peak_hours(text: str) -> PeakHours:
    return PeakHours(*map(int, text.split("-")))


def _weights(text: str) -> Weights:
    cpu, reads, wait = map(float, text.split(","))
    return Weights(cpu, reads, wait)


_OPTIONS = {
    "database": {"help": "name of the monitored database"},
    "drain": {"action": "store_true", "help": "process what has landed, then stop"},
    "export": {"help": "folder with the input tables, each as NAME.parquet"},
    "folder": {"help": "folder of raw files"},
    "interval": {"type": float, "help": "seconds between polls"},
    "kind": {"choices": list(TELEMETRY_KEYS), "help": "kind of telemetry"},
    "landing": {"help": "folder in which new files land, in one subfolder per table"},
    "name": {"choices": list(QUERIES), "metavar": "NAME", "help": "one of %(choices)s"},
    "name_list": {"help": "list with one procedure name per line"},
    "peak_hours": {
        "type": _peak_hours,
        "metavar": "FIRST-LAST",
        "help": "peak hours, both included, such as 7-18",
    },
    "percent": {"type": float, "help": "share of the procedures to choose"},
    "procedures": {"nargs": "+", "help": "bare procedure names"},
    "release": {
        "type": datetime.fromisoformat,
        "help": "when the change went live, such as 2025-02-06T12:00",
    },
    "server": {"help": "name of the database's server"},
    "since": {"type": date.fromisoformat, "help": "first day to repair"},
    "stage": {"type": int, "help": "1 worth measuring, 2 shortlisted, 3 finalist"},
    "store": {"help": "folder of the tracking tables"},
    "table": {
        "choices": list(LAYOUTS),
        "metavar": "TABLE",
        "help": "one of %(choices)s",
    },
    "weights": {
        "type": _weights,
        "metavar": "CPU,READS,WAIT",
        "help": "weights of the three costs",
    },
}

# Folder options, mapped to the class that wraps the path before it is passed to a command.
_FOLDER_ARG_TYPES = {"export": Export, "store": TrackingStore}


def _add_command(subparsers: argparse._SubParsersAction, command: Callable) -> None:
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS[name]
            )
    if "drain" not in inspect.signature(command).parameters:
        parser.add_argument(
            "--output",
            help="new folder for the whole result, as Parquet; else its start is shown",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run one command. Options are validated before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="loadlens", description="Find the stored procedures worth tuning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)

    spark = spark or build_session()
    options.update(
        {
            name: cls(spark, options[name])
            for name, cls in _FOLDER_ARG_TYPES.items()
            if name in options
        }
    )
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark
    result = command(**options)

    if not isinstance(result, DataFrame):
        await_streams(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=80)
