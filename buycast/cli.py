"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from buycast.jobs import JOBS, Job
from buycast.session import build_session
from buycast.sources.exports import export
from buycast.sources.inputs import TEXT_FORMATS, TYPED_FORMATS


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job setting and option."""
    parser = argparse.ArgumentParser(prog="buycast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output", required=True, help="folder for tables and models"
            )
        subparser.add_argument(
            "--export", help="new folder to copy the result to, as plain files"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=TYPED_FORMATS + TEXT_FORMATS
        )
        defaults = _options(job)
        for group in _option_groups(job).values():
            defaults |= asdict(group)
        for option, default in defaults.items():
            _add_flag(subparser, option, default)
    return parser


def _options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _option_groups(job: Job) -> dict[str, Any]:
    """Return the job's dataclass defaults (settings and learner), whose fields become flags."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if is_dataclass(p.default)}


def _add_flag(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    is_multi_value = isinstance(default, tuple)
    sample_value = default[0] if is_multi_value else default
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if name.endswith("_day") else type(sample_value),
        nargs="+" if is_multi_value else None,
        default=default,
        help="default: %(default)s",
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job specified by the parsed arguments and return its result."""
    job, arg_values = JOBS[args.job], vars(args)
    kwargs = {name: arg_values[name] for name in _options(job)}
    if "output" in arg_values:
        kwargs["output_dir"] = args.output
    for name, group in _option_groups(job).items():
        kwargs[name] = replace(
            group, **{field: arg_values[field] for field in asdict(group)}
        )
    return job(spark, args.data, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then export its result or show the first rows."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"buycast {args.job}")
    result_df = run(spark, args)
    if args.export:
        export(result_df, args.export, args.format)
    else:
        result_df.show()
