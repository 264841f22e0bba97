"""Command-line interface: one subcommand per job, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from spendreach.plans import (
    addressable,
    archive,
    corrections,
    extracts,
    keys,
    predictions,
    profiles,
    shares,
    strategy,
    supplier_types,
    vehicles,
)
from spendreach.sources import scratch
from spendreach.sources.tables import TABLE_CONF_PREFIX, write_table
from spendreach.streaming import upkeep

log = logging.getLogger(__name__)

JOB_MODULES = (
    extracts,
    archive,
    addressable,
    keys,
    shares,
    supplier_types,
    vehicles,
    strategy,
    profiles,
    corrections,
    predictions,
    upkeep,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation) is Sequence:
        return {**_get_argparse_options(get_args(annotation)[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (date, datetime):
        return {"type": annotation.fromisoformat}
    if hasattr(annotation, "parse"):
        return {
            "type": annotation.parse,
            "help": _get_plain_docstring(annotation.parse),
        }
    return {"type": annotation}


def _get_plain_docstring(func: Callable) -> str:
    return re.sub(r"(:\w+:)?`~?", "", inspect.getdoc(func))


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _get_argparse_options(parameter.annotation)
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        display_default = (
            " ".join(map(str, default)) if isinstance(default, tuple) else default
        )
        flag = "--" + parameter.name.replace("_", "-")
        options["help"] = f"{options.get('help', '')} Default: {display_default}"
        subparser.add_argument(flag, default=default, **options)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``modules``."""
    parser = argparse.ArgumentParser("spendreach", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = _get_plain_docstring(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--read",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "LOCATION"),
            help="In a batch job, read one of the input tables from another place",
        )
        subparser.add_argument(
            "--result-dir", help=f"Store the whole result there, as {name}_result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="Rows to print. Default: 20"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. Master, memory and other settings come from ``spark-submit`` or its defaults."""
    options = vars(build_parser(modules).parse_args(argv))
    name, result_dir, rows_to_show = (
        options.pop(key) for key in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendreach").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"spendreach {name}").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    start_time = time.monotonic()
    for table, location in options.pop("read"):
        spark.conf.set(TABLE_CONF_PREFIX + table, location)
    with scratch.scope(spark):
        result = discover_jobs(modules)[name](spark, **options)
        if result_dir:
            result = write_table(result, result_dir, f"{name}_result")
        result.show(rows_to_show, truncate=40)
    log.info("%s took %.1f s", name, time.monotonic() - start_time)
