"""Command-line interface: each job is a subcommand whose options are the job's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from broadsheet.plans import deployment
from broadsheet.plans.evaluation import jobs as evaluation
from broadsheet.plans.examples import jobs as examples
from broadsheet.plans.features import jobs as features
from broadsheet.plans.maintenance import jobs as maintenance
from broadsheet.plans.monitoring import jobs as monitoring
from broadsheet.plans.preparation import jobs as preparation
from broadsheet.plans.quality import jobs as quality
from broadsheet.plans.serving import jobs as serving
from broadsheet.plans.signals import jobs as signals
from broadsheet.plans.training import jobs as training
from broadsheet.session import build_session
from broadsheet.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules) -> dict[str, Job]:
    """Find the public functions in `modules` that take a SparkSession and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and "spark" in member.__annotations__
        if member.__annotations__["return"] is DataFrame
    }


TABLE_JOBS = discover_jobs(
    preparation,
    quality,
    features,
    examples,
    signals,
    training,
    serving,
    evaluation,
    monitoring,
    maintenance,
    streaming,
)
COMMANDS = discover_jobs(deployment) | TABLE_JOBS


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    flag = "--" + parameter.name.replace("_", "-")
    common_kwargs = {
        "default": parameter.default,
        "help": f"default: {parameter.default}",
    }
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif typing.get_origin(parameter.annotation) is Sequence:
        parser.add_argument(flag, type=value_type, nargs="+", **common_kwargs)
    else:
        parse = datetime.fromisoformat if value_type is datetime else value_type
        parser.add_argument(flag, type=parse, **common_kwargs)


def build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="new folder for the whole result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = COMMANDS,
    program: str = "broadsheet",
) -> None:
    """Run one command, then write its result or show the first rows."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    name, master, result_dir = (
        options.pop(key) for key in ("command", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    result = jobs[name](build_session(f"{program} {name}", master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
