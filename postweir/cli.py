"""Command-line interface with one subcommand per job and job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from postweir.catalog import get_all_jobs
from postweir.session import ObjectStore, build_session

# Option value parsers, keyed by type annotation.
_ARG_PARSERS = dict(
    int=int, float=float, date=date.fromisoformat, datetime=datetime.fromisoformat
)
_ARG_HELP = {
    "out": "folder for the job's tables; without it they are discarded when the run ends",
    "run_time": "UTC time that stamps the run; default: now. Give a retry that of its run",
    "logs": "folder of collectors' text logs, to read instead of the table log_lines",
    "day": "the only day whose logs are loaded, as 2022-07-14; default: all days",
    "staged": "folder of staged CSV files, to read instead of the table staging_files",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each registered job."""
    now = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(
        prog="postweir", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--result", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--endpoint", help="URL of the object store behind s3a:// paths"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_ARG_PARSERS.get(
                        param.annotation.removesuffix(" | None"), str
                    ),
                    default=now if param.name == "run_time" else param.default,
                    help=_ARG_HELP.get(param.name, "default: %(default)s"),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, result_path = (
        options.pop(key) for key in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postweir").setLevel(logging.INFO)
    spark = build_session(master)
    if endpoint := options.pop("endpoint"):
        ObjectStore(endpoint).connect(spark)
    result = get_all_jobs()[job_name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()
