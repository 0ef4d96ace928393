"""Command-line interface: ``python -m beckon JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from importlib import import_module

from pyspark.sql import DataFrame

from beckon import plans, streaming
from beckon.session import build_session
from beckon.snapshots import make_train_eval_snapshots
from beckon.storage.store import open_output_store

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take ``spark`` and ``input_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(inspect.getmembers(import_module(module_info.name), _is_job))
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beckon", description="Run one job and store its result."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in sorted(find_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="raw exports, or the output of preprocess_raw_files"
        )
        subparser.add_argument(
            "output_dir", help="gets the job's tables and its result, in results/JOB"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has chosen one"
        )
        for parameter in _get_option_parameters(job):
            _add_option(subparser, parameter)
    return parser


def job_options(args: argparse.Namespace) -> dict:
    """Build the keyword arguments for the selected job."""
    options = {
        parameter.name: _read_option(args, parameter)
        for parameter in _get_option_parameters(args.job)
    }
    if "output_dir" in inspect.signature(args.job).parameters:
        options["output_dir"] = args.output_dir
    return options


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("beckon").setLevel(logging.INFO)
    spark = build_session(f"beckon {args.name}", args.master)
    store = open_output_store(spark, args.output_dir)
    result = args.job(spark, args.input_dir, **job_options(args))
    store.write(f"results/{args.name}", result).show()


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def _get_option_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return [
        param
        for name, param in parameters.items()
        if name not in ("spark", "input_dir", "output_dir")
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Register a job parameter as a CLI flag, or a dataclass parameter as one flag per field."""

    def add_flag(name: str, default, **kwargs) -> None:
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)

    name, default = parameter.name, parameter.default
    if name == "snapshots":
        cutoffs = [snapshot.cutoff for snapshot in default]
        add_flag("cutoffs", cutoffs, type=int, nargs=2, metavar=("TRAIN", "EVAL"))
    elif name == "days":
        add_flag(name, default, type=int, nargs="+")
    elif isinstance(default, bool):
        add_flag(name, default, action="store_true")
    else:
        for field, value in (
            asdict(default) if is_dataclass(default) else {name: default}
        ).items():
            nargs_option = {"nargs": "+"} if isinstance(value, tuple) else {}
            add_flag(
                field,
                value,
                type=float if isinstance(value, float) else int,
                **nargs_option,
            )


def _read_option(args: argparse.Namespace, parameter: inspect.Parameter):
    if parameter.name == "snapshots":
        return make_train_eval_snapshots(*args.cutoffs)
    if is_dataclass(parameter.default):
        fields = {field: getattr(args, field) for field in asdict(parameter.default)}
        return replace(parameter.default, **fields)
    return getattr(args, parameter.name)
