"""Find anomalous days in the data of solar radiometers. Each job is a command; ``JOB --help`` describes it."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from noonarc.plans.catalog import JOBS
from noonarc.session import build_session
from noonarc.settings import Settings
from noonarc.sources.filesystem import require_paths_absent

Jobs = Mapping[str, Callable[..., DataFrame]]

FORMATS = ("parquet", "orc", "json", "csv")
_SETTINGS_DEFAULTS = {
    field.name: field.default for field in dataclasses.fields(Settings)
}


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, description: str = __doc__
) -> None:
    """Run one job, and save its result or show its first rows."""
    parser = _build_parser(jobs, description)
    options = vars(parser.parse_args(argv))
    job = jobs[options["job"]]
    try:
        options["settings"] = Settings(
            **{name: options[name] for name in _SETTINGS_DEFAULTS if name in options}
        )
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("noonarc").setLevel(logging.INFO)
    spark = build_session(options["master"])
    if options["save"]:
        require_paths_absent(spark, options["save"])
    result = job(
        spark,
        **{
            parameter.name: options[parameter.name]
            for parameter in _get_job_parameters(job)
        },
    )
    if options["save"]:
        result.write.format(options["format"]).option("header", True).save(
            options["save"]
        )
    else:
        result.show(truncate=False)


def _build_parser(jobs: Jobs, cli_description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="noonarc", description=cli_description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default=FORMATS[0], help="the format of --save"
        )
        subparser.add_argument(
            "--master", help="where Spark runs; leave it out under spark-submit"
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def add_option(name: str, default: Any) -> None:
        flag = f"--{name.replace('_', '-')}"
        if name.endswith("_dir"):
            parser.add_argument(
                flag, metavar="FOLDER", required=default is parameter.empty
            )
        elif default is parameter.empty:
            parser.add_argument(flag, type=_infer_arg_type(default), required=True)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_infer_arg_type(default),
                default=default,
                help=f"default: {default}",
            )

    if parameter.name == "settings":
        for name, default in _SETTINGS_DEFAULTS.items():
            add_option(name, default)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        add_option(parameter.name, parameter.default)
    else:
        parser.add_argument(parameter.name)


def _infer_arg_type(default: Any) -> Callable[[str], Any]:
    """Return an argparse converter for a number (``0.05``), or for several (``30,60``) if the default is a tuple."""

    def numbers(text: str) -> Any:
        try:
            value = ast.literal_eval(text)
        except SyntaxError as error:
            raise ValueError(text) from error
        return (
            (value,)
            if isinstance(default, tuple) and not isinstance(value, tuple)
            else value
        )

    return numbers
