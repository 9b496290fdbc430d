"""Command-line interface: `python -m txnwatch <command> --source <folder> [options]`.

Each plan, job and stream is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from txnwatch import jobs, plans, streaming
from txnwatch.analytics.rules import Rules
from txnwatch.session import defaulting, get_session, is_local

Command = Callable[..., DataFrame]

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_HELP = {
    "source": "the folder that holds the tables",
    "target": "the folder to write to; without it, a trial run in scratch space",
    "inbox": "the folder that holds the waiting rows, if not the source",
    "feed": "the folder in which new files land; without it, the source is replayed",
    "every": 'keep running, looking for new files this often, like "1 minute"',
    "today": "the day up to which the dashboard looks; without it, the current date",
    "legacy": "the folder that holds the other database's three tables",
    "batch_rows": "commit this many rows at a time",
    "url": "the database's JDBC URL",
    "properties": "JDBC properties, such as the user",
    "statement": "Spark SQL, with :name for each parameter",
    "parameters": "numbers and times are read as such, unless in double quotes",
}


def get_commands() -> dict[str, Command]:
    """Return all commands defined in the plans, jobs and streaming packages."""
    return discover_commands(
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )


def discover_commands(modules: Iterable[ModuleType]) -> dict[str, Command]:
    """Return the modules' public functions that take a `spark` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Command] | None = None
) -> None:
    available = available or get_commands()
    options = vars(_build_parser(available).parse_args(argv))
    command = available[options["command"]]
    spark = get_session()
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaulting(spark, local_conf if is_local(spark) else {}):
        result = command(spark, **_build_call_arguments(command, options))
        if options["output"]:
            result.write.parquet(options["output"])
        else:
            result.show(options["show"], truncate=False)


def _build_parser(available: Mapping[str, Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnwatch", description="Transaction monitoring jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in sorted(available.items()):
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, param_type in _get_parameters(command):
            _add_option(subparser, parameter, param_type)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="else print this many rows"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    def add_argument(name: str, **kwargs: object) -> None:
        default_help = (
            "default: %(default)s" if kwargs.get("default") is not None else None
        )
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(option, help=_HELP.get(name, default_help), **kwargs)

    if param_type is Rules:
        for name, field_type in get_type_hints(Rules).items():
            add_argument(name, type=field_type, default=getattr(Rules, name))
    elif get_origin(param_type) is Mapping:
        add_argument(parameter.name, nargs="*", default=[], metavar="NAME=VALUE")
    elif parameter.default is parameter.empty:
        add_argument(parameter.name, type=param_type, required=True)
    else:
        add_argument(
            parameter.name,
            type=_CONVERTERS.get(param_type, param_type),
            default=parameter.default,
        )


def _build_call_arguments(
    command: Command, options: Mapping[str, object]
) -> dict[str, object]:
    arguments = {}
    for parameter, param_type in _get_parameters(command):
        if param_type is Rules:
            value = Rules(
                **{f.name: options[f.name] for f in dataclasses.fields(Rules)}
            )
        elif get_origin(param_type) is Mapping:
            convert = str if get_args(param_type)[1] is str else _typed
            pairs = (pair.partition("=") for pair in options[parameter.name])
            value = {name: convert(text) for name, _, text in pairs}
        else:
            value = options[parameter.name]
        arguments[parameter.name] = value
    return arguments


def _get_parameters(command: Command) -> list[tuple[inspect.Parameter, type]]:
    """Return a command's (parameter, type) pairs, skipping the session and unwrapping optionals."""
    hints = get_type_hints(command)
    for name, param_type in hints.items():
        if get_origin(param_type) is UnionType:
            hints[name] = next(
                member for member in get_args(param_type) if member is not NoneType
            )
    parameters = list(inspect.signature(command).parameters.values())[1:]
    return [(parameter, hints[parameter.name]) for parameter in parameters]


def _typed(text: str) -> object:
    """Parse `text` as a number or datetime if possible. Double-quoted values are always strings."""
    if text[:1] == text[-1:] == '"':
        return text[1:-1]
    if text[-1:].isdigit():
        for convert in (int, Decimal, datetime.fromisoformat):
            with suppress(ValueError, InvalidOperation):
                return convert(text)
    return text
