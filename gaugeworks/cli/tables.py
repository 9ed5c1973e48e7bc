"""CLI commands for listing jobs and running them on the Parquet tables."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from gaugeworks.cli.commands import (
    PROPERTIES_OPTION,
    command,
    database,
    key_value_option,
    option,
    summary,
)
from gaugeworks.jobs.catalogue import all_jobs
from gaugeworks.jobs.support import Job
from gaugeworks.sources.files import write_parquet
from gaugeworks.streaming.runs import StreamRun


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the Spark session and table directory."""
    return {
        param.name: param.default
        for param in list(inspect.signature(job).parameters.values())[2:]
    }


def list_jobs() -> str:
    """Return the name and summary of each job, one per line."""
    return "\n".join(f"{name:36} {summary(job)}" for name, job in all_jobs().items())


def describe_job(name: str) -> str:
    """Return a job's docstring followed by its options and their defaults."""
    job = all_jobs()[name]
    option_lines = [
        f"  {option_name}={default!r}"
        for option_name, default in _get_job_options(job).items()
    ]
    return "\n".join(
        [inspect.getdoc(job), "", "Options:", *(option_lines or ["  none"])]
    )


@command(
    option("job", "a name from the list command", choices=all_jobs(), metavar="job"),
    option("--tables", "the folder that holds the Parquet tables", required=True),
    option(
        "--output",
        "a new folder for the result as Parquet; without it, the first rows are shown",
    ),
    key_value_option("options of the job, which the list command shows"),
    option("--state", "for streaming jobs: the folder from which a later run resumes"),
    option("--url", "for database jobs: the JDBC URL"),
    PROPERTIES_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on the Parquet tables."""
    job = all_jobs()[args.job]
    options = dict(args.set)
    if args.state:
        options["run"] = StreamRun.under(args.state)
    if args.url:
        options["database"] = database(args)
    if unknown_options := options.keys() - _get_job_options(job):
        raise SystemExit(
            f"{args.job} has no option {', '.join(sorted(unknown_options))}; see: gaugeworks list {args.job}"
        )
    result_df = job(spark, args.tables, **options)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(truncate=60)
