"""Command-line interface: ``python -m loadcrest JOB SOURCE --output FOLDER [options]``.

Each job in ``loadcrest.plans`` is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadcrest import plans
from loadcrest.errors import LoadcrestError
from loadcrest.layouts import Conventions
from loadcrest.runtime.session import build_session
from loadcrest.sinks.store import Store, replace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``loadcrest.plans`` whose first parameters are (spark, source), keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _has_output_param(job: Callable[..., DataFrame]) -> bool:
    return "output" in inspect.signature(job).parameters


def _add_options(parser: argparse.ArgumentParser, defaults: dict) -> None:
    for option, default in defaults.items():
        flag = "--" + option.replace("_", "-")
        if isinstance(default, Conventions):
            _add_options(parser, default._asdict())
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)r"
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)r"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadcrest",
        description="Envelope, trace, export and import solver results.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, keep_result=not _has_output_param(job))
        subparser.add_argument(
            "source",
            help="a dataset of Parquet tables or, for jobs on files, a real folder",
        )
        subparser.add_argument(
            "--output",
            help="the folder to publish to (default: a new one in spark.checkpoint.dir)",
        )
        if _has_output_param(job):
            subparser.add_argument(
                "--keep-result",
                action="store_true",
                help="also publish the returned rows",
            )
        _add_options(subparser, job.__kwdefaults__ or {})
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show the first rows of its result and print its output locations."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    keep_result = options.pop("keep_result")
    if options.keys() >= set(Conventions._fields):
        options["names"] = Conventions(*map(options.pop, Conventions._fields))
    spark = build_session()
    try:
        store = Store(spark, options.pop("output"))
        result = (
            job(spark, source, store.root, **options)
            if _has_output_param(job)
            else job(spark, source, **options)
        )
        if keep_result:
            store.publish(result=replace(result))
            result = store.read("result")
    except (LoadcrestError, FileNotFoundError, ValueError) as error:
        print(f"loadcrest: {error}", file=sys.stderr)
        return 1
    result.show(10, truncate=40)
    for name in store.names():
        print(f"{name}: {store.folder(name) or 'no rows'}")
    return 0
