"""Command-line interface for running any job on an input directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from termtide.analytics import queries as analytics
from termtide.audits import queries as audits
from termtide.layout import FRACTIONAL, LEGACY_GUARDS, Layout
from termtide.models import queries as models
from termtide.operators.drops import FaultyDropError
from termtide.plans import steps
from termtide.plans import queries as plans
from termtide.session import build_session
from termtide.streaming import queries as streaming
from termtide.workbooks import queries as workbooks


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(plans, workbooks, streaming, audits, analytics, models, steps)
LAYOUT_FLAGS = {
    "--legacy-guards": (
        ("guards", LEGACY_GUARDS),
        "key the two full segment names as older histories did",
    ),
    "--fractional-volumes": (
        ("volume_type", FRACTIONAL),
        "take every decimal numeral as a volume, such as 12.5",
    ),
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="termtide", description="Run a job on the tables or files of a folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.add_argument(
            "input_dir", help="the folder with the input tables or the account folders"
        )
        parameters = inspect.signature(job).parameters
        if "output_dir" in parameters:
            command.add_argument(
                "output_dir",
                help="the folder for tables and reports; reuse it between runs",
            )
        if "strict" in parameters:
            command.add_argument(
                "--strict",
                action="store_true",
                help="stop before any write at a bad file or volume",
            )
        if "drop_id" in parameters:
            command.add_argument(
                "--drop",
                dest="drop_id",
                metavar="ID",
                type=int,
                required=True,
                help="the drop",
            )
        if "drop_name" in parameters:
            command.add_argument(
                "--drop",
                dest="drop_name",
                metavar="NAME",
                required=True,
                help="the drop's folder",
            )
        if "account" in parameters:
            account_group = command.add_mutually_exclusive_group(required=True)
            account_group.add_argument(
                "--account", metavar="NAME", help="the account's folder"
            )
            account_group.add_argument(
                "--all-accounts",
                dest="account",
                action="store_const",
                help="every account",
            )
        if "layout" in parameters:
            for flag, (_, help_text) in LAYOUT_FLAGS.items():
                command.add_argument(
                    flag,
                    dest="layout_flags",
                    action="append_const",
                    const=flag,
                    help=help_text,
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet table"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    rows_to_show = options.pop("show")
    if flags := options.pop("layout_flags", None):
        options["layout"] = Layout(**dict(LAYOUT_FLAGS[flag][0] for flag in flags))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termtide").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = job(spark, **options)
    except FaultyDropError as error:
        raise SystemExit(f"Nothing was written: {error}") from error
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if rows_to_show:
        result.show(rows_to_show)
