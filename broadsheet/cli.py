"""Command-line interface. Each job or query is a subcommand with arguments derived from its function signature."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException

import broadsheet
from broadsheet import jobs, plans
from broadsheet.console import print_rows
from broadsheet.session import build_session
from broadsheet.sources.formats import PARQUET
from broadsheet.workspace import scratch_scope


def iter_public_functions(package: ModuleType) -> Iterator[Callable]:
    """Recursively yield the public functions of a module or package that take ``spark`` as their first parameter."""
    for name, member in vars(package).items():
        if (
            inspect.isfunction(member)
            and member.__module__ == package.__name__
            and not name.startswith("_")
        ):
            if next(iter(inspect.signature(member).parameters), None) == "spark":
                yield member
    for module_info in pkgutil.iter_modules(
        getattr(package, "__path__", []), f"{package.__name__}."
    ):
        yield from iter_public_functions(importlib.import_module(module_info.name))


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(
            parameter.name, nargs="+" if get_origin(annotation) is list else None
        )
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            default=parameter.default,
            type=annotation if annotation in (int, float) else str,
            choices=get_args(annotation) if get_origin(annotation) is Literal else None,
            help="default: %(default)s",
        )


def _add_commands(parser: argparse.ArgumentParser, package: ModuleType) -> None:
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for function in iter_public_functions(package):
        description = inspect.getdoc(function).replace("``", "")
        name = function.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(command, parameter)
        command.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print only N rows of the result",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as a new Parquet table instead",
        )
        command.set_defaults(function=function)


def build_parser(
    program: ModuleType = broadsheet,
    job_module: ModuleType = jobs,
    query_module: ModuleType = plans,
) -> argparse.ArgumentParser:
    """Build a parser with one ``job`` subcommand per job and one ``query`` subcommand per query."""
    parser = argparse.ArgumentParser(prog=program.__name__, description=program.__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_commands(subparsers.add_parser("job", help="run a job on files"), job_module)
    _add_commands(
        subparsers.add_parser(
            "query", help="run a query on a folder of Parquet tables"
        ),
        query_module,
    )
    return parser


def _run_command(
    function: Callable, show: int, save: str | None, **kwargs: object
) -> None:
    spark = build_session()
    with scratch_scope(spark):
        result = function(spark, **kwargs)
        if result is not None and save:
            PARQUET.write(result, save)
        elif result is not None:
            print_rows(result, show)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one command, and print or save its result."""
    parser = parser or build_parser()
    try:
        _run_command(**vars(parser.parse_args(argv)))
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")
    except (AnalysisException, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
