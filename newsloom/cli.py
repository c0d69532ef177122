"""Run a job on a directory of input tables and publish the results to an output directory."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from newsloom.plans import (
    cleaning,
    crawl,
    models,
    monitoring,
    refresh,
    reports,
    searching,
    stories,
    streams,
    terms,
    trends,
)
from newsloom.session import build_session
from newsloom.sources.versions import resolve_output_path, publish_table

_PLANS = (
    *(reports, refresh, crawl, cleaning, monitoring, searching),
    *(trends, terms, stories, models, streams),
)
_NON_OPTION_PARAMS = ("spark", "data_dir", "out_dir")


def discover_jobs(modules: Sequence[ModuleType] = _PLANS) -> dict[str, Callable]:
    """Return the public functions in ``modules`` annotated to return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if inspect.signature(job).return_annotation is DataFrame
    }


def _get_param_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.name not in _NON_OPTION_PARAMS}


def _get_field_values(config: object) -> dict[str, object]:
    return {field.name: getattr(config, field.name) for field in fields(config)}


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    """Add a CLI option for each supported parameter, expanding dataclasses to one per field."""
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        help_text = f"default: {default}"
        if is_dataclass(default):
            _add_options(parser, _get_field_values(default))
        elif name == "analyzer":
            parser.add_argument(
                flag, type=pkgutil.resolve_name, metavar="MODULE:FACTORY"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, help=help_text
            )
        elif type(default) is tuple:
            parser.add_argument(flag, type=type(default[0]), nargs="*", help=help_text)
        elif isinstance(default, int | float | str):
            parser.add_argument(flag, type=type(default), help=help_text)
        elif default is None:
            parser.add_argument(flag)


def _resolve_options(
    defaults: dict[str, object], args: dict[str, object]
) -> dict[str, object]:
    return {
        name: (
            replace(default, **_resolve_options(_get_field_values(default), args))
            if is_dataclass(default)
            else args.get(name, default)
        )
        for name, default in defaults.items()
    }


def build_parser(modules: Sequence[ModuleType] = _PLANS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "out_dir", help="folder for results; earlier ones are kept"
        )
        _add_options(subparser, _get_param_defaults(job))
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _PLANS
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    name = args["job"]
    data_dir = args["data_dir"]
    out_dir = args["out_dir"]
    job = discover_jobs(modules)[name]
    spark = build_session()
    options = _resolve_options(_get_param_defaults(job), args)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, out_dir=out_dir, **options)
    else:
        result = publish_table(
            job(spark, data_dir, **options), resolve_output_path(spark, out_dir, name)
        )
    print(f"{name}: {result.count()} rows published under {out_dir}")
