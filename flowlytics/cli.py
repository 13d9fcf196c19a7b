"""Command-line interface: ``python -m flowlytics JOB DATA_DIR [--out-dir DIR] [job options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from flowlytics import analytics, models, plans, streaming
from flowlytics.functions.filters import Filter
from flowlytics.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, analytics, models, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="flowlytics", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the landed tables")
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as Parquet or print it."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flowlytics").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


class _StorePairs(argparse.Action):
    """Parse ``a=b c`` into ``{"a": "b", "c": "c"}``, converting each value with ``const``."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = (value.partition("=") for value in values)
        setattr(
            namespace,
            self.dest,
            {key: self.const(value or key) for key, _, value in pairs},
        )


def _argparse_options(annotation: object) -> dict[str, object]:
    member_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    origin_types = {get_origin(member) or member for member in member_types} - {
        NoneType,
        DataFrame,
    }
    mapping_options = {"nargs": "+", "action": _StorePairs}
    if Mapping[str, Filter] in member_types:
        return mapping_options | {"const": json.loads, "metavar": "NAME=JSON"}
    if Filter in member_types:
        return mapping_options | {
            "const": lambda values: values.split("|"),
            "metavar": "COLUMN=A|B",
        }
    if Mapping in origin_types:
        return mapping_options | {"const": str, "metavar": "KEY=VALUE"}
    if Sequence in origin_types:
        return {"nargs": "+"}
    if bool in origin_types:
        return {"action": "store_true"}
    if datetime in origin_types:
        return {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    return {"type": origin_types.pop()}
