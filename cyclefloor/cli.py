"""Run any query or job from the command line."""

import argparse
import inspect
import os
from collections.abc import Sequence

from cyclefloor import plans, streaming
from cyclefloor.errors import InputError
from cyclefloor.session import build_session
from cyclefloor.sources.inputs import Inputs
from cyclefloor.sources.published import publish
from cyclefloor.sources.service import SeriesService

# Read the access key from the environment, because arguments show up in process lists and logs.
ACCESS_KEY_VARIABLE = "CYCLEFLOOR_ACCESS_KEY"

# Options passed to the job unchanged.
PASSTHROUGH_OPTIONS = (
    "run_id",
    "shift",
    "hard_bound",
    "measures",
    "reference_measure",
    "columns",
)

JOBS = {
    name: job
    for package in (plans, streaming)
    for name, job in inspect.getmembers(package, inspect.isfunction)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then save or show its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = _build_job_options(args)
    job_params = inspect.signature(job).parameters
    unsupported_options = [name for name in options if name not in job_params]
    if unsupported_options:
        parser.error(f"{args.job} takes no {', '.join(unsupported_options)}")
    if job is plans.fetch_series_payloads and "service" not in options:
        parser.error(f"{args.job} needs --service-url")

    spark = build_session(args.master)
    try:
        result_df = job(
            spark, Inputs(spark, args.data_dir, **dict(args.input or [])), **options
        )
    except InputError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.save:
        publish(result_df, args.save)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="cyclefloor",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries).replace("%", " percent"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="job", help="one of the jobs below")
    add("data_dir", help="folder of input tables")
    add("--out", metavar="FOLDER", help="where a job keeps the tables that it writes")
    add(
        "--save",
        metavar="PATH",
        help="store the result as a table instead of showing its top",
    )
    add(
        "--input",
        metavar="TABLE=PATH",
        type=_parse_table_location,
        action="append",
        help="relocate an input",
    )
    add(
        "--strict",
        action="store_true",
        help="stop on bad input instead of setting it aside",
    )
    add(
        "--service-url",
        help=f"URL with {{series_id}} and {{access_key}} (${ACCESS_KEY_VARIABLE})",
    )
    add(
        "--connections",
        type=int,
        default=SeriesService.connections,
        help="open requests at most",
    )
    add("--run-id", help="the download run to start or resume")
    add(
        "--shift",
        type=int,
        metavar="ROWS",
        help="how far to move peaks; negative is earlier",
    )
    add(
        "--hard-bound",
        action=argparse.BooleanOptionalAction,
        help="keep floors in 0 to the value",
    )
    add(
        "--measures",
        type=_parse_name_list,
        metavar="A,B",
        help="the measures to estimate",
    )
    add(
        "--reference-measure",
        metavar="NAME",
        help="the measure whose peaks others may borrow",
    )
    add(
        "--columns",
        type=_parse_name_list,
        metavar="A,B",
        help="the columns to adjust for seasons",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help='keep a streaming job running, such as "10 minutes"',
    )
    add("--master", help="Spark master, when not run by spark-submit")
    return parser


def _parse_table_location(text: str) -> tuple[str, str]:
    table, path = text.split("=", 1)
    return table, path


def _parse_name_list(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def _build_job_options(args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from the CLI arguments, omitting unset options."""
    access_key = os.environ.get(ACCESS_KEY_VARIABLE, "")
    service = args.service_url and SeriesService(
        args.service_url, access_key, args.connections
    )
    options = {
        "out_dir": args.out,
        "strict": args.strict or None,
        "service": service,
        "pace": args.every and streaming.Pace(interval=args.every),
        **{name: getattr(args, name) for name in PASSTHROUGH_OPTIONS},
    }
    return {name: value for name, value in options.items() if value is not None}
