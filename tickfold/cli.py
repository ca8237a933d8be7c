"""Run any job from the command line. A job's keyword arguments are its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tickfold import plans, streaming
from tickfold.runtime import build_session, scratch_scope
from tickfold.sources.store import Outputs

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported via ``__all__`` by the modules in ``plans`` and ``streaming``, keyed by name."""
    packages = (plans, streaming)
    names = (
        f"{package.__name__}.{info.name}"
        for package in packages
        for info in iter_modules(package.__path__)
    )
    return {
        job: getattr(module, job)
        for module in map(import_module, names)
        for job in getattr(module, "__all__", ())
    }


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs from :func:`find_jobs`."""
    parser = argparse.ArgumentParser(prog="tickfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--out-dir",
            help="store the job's tables here; without it the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless the launcher names one"
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "out_dir":
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job. If it does not write its own tables, save its result under the job name in ``--out-dir``."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, out_dir, master = map(
        options.pop, ("job", "data_dir", "out_dir", "master")
    )
    job = (jobs or find_jobs())[name]
    writes_tables = "out_dir" in inspect.signature(job).parameters
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickfold").setLevel(logging.INFO)

    spark = build_session(master)
    with scratch_scope(spark):
        result = job(
            spark,
            data_dir,
            **options,
            **({"out_dir": out_dir} if writes_tables else {}),
        )
        if out_dir is None:
            result.show(truncate=False)
        elif not writes_tables:
            Outputs(spark, out_dir).write(name, result)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a scalar, a sequence of scalars or a mapping (as JSON). Skip other parameter types."""
    types = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else (parameter.annotation,)
    )
    arg_type = types[0]
    default_help = f"default: {parameter.default}"
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction, "help": default_help}
    elif arg_type in _PARSERS:
        kwargs = {
            "type": (
                _make_optional_parser(_PARSERS[arg_type])
                if NoneType in types
                else _PARSERS[arg_type]
            ),
            "help": default_help,
        }
    elif get_origin(arg_type) is Sequence and get_args(arg_type)[0] in _PARSERS:
        kwargs = {
            "type": _PARSERS[get_args(arg_type)[0]],
            "nargs": "+",
            "help": "one or more values",
        }
    elif get_origin(arg_type) is Mapping:
        kwargs = {"type": json.loads, "help": "a JSON object"}
    else:
        return
    if parameter.default is parameter.empty:
        kwargs |= {"required": True, "help": None}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
    )


def _make_optional_parser(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    def optional(text: str) -> Any:
        return None if text == "none" else parse(text)

    return optional
