"""Command-line interface: ``python -m modelyard JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters. Lists and mappings are passed as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from modelyard.entry_points import get_entry_points
from modelyard.errors import InvalidInput
from modelyard.session import build_session

_PLAIN_TYPES = {"str": str, "int": int, "float": float}


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif type_name in _PLAIN_TYPES:
            kwargs = {"type": _PLAIN_TYPES[type_name]}
        else:
            kwargs = {"type": json.loads, "metavar": "JSON"}
        default = " ".join(
            json.dumps(parameter.default, default=str)
            .replace("\\n", " ")
            .replace("%", "%%")
            .split()
        )
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag, default=argparse.SUPPRESS, help=f"default: {default}", **kwargs
        )


def build_parser(
    jobs: Iterable[Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all registered entry points."""
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Spark jobs for a machine-learning workspace."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or get_entry_points().values():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the result to a new Parquet directory instead",
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Iterable[Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the selected job and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, show, save_to = (
        options.pop(name) for name in ("job", "master", "show", "save_to")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = job(build_session(master), **options)
    except (InvalidInput, AnalysisException) as error:
        print(f"modelyard: {error}", file=sys.stderr)
        return 2
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(show, truncate=60)
    return 0
