"""CLI: ``python -m cellarbook JOB DATA_DIR [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import itertools
import logging
import typing
from collections.abc import Mapping, Sequence

from cellarbook.jobs import JOB_GROUPS, Job
from cellarbook.session import build_session
from cellarbook.sources.store import publish

JobGroups = Mapping[str, Sequence[Job]]

# Output dataset name for jobs that don't write their own datasets.
RESULT_DATASET = "result"

_OPTION_HELP = {
    "csv_dir": "a folder of CSV exports to read instead of the export_files table",
    "download_dir": "a download folder to list instead of reading the downloads table",
    "files_per_batch": "the most files to take in one batch",
    "member_id": "whose exports the folder holds, where neither a manifest nor their paths say so",
    "unpack": "also write each order's newest PDF as an ordinary file",
    "watch_seconds": "keep running, and look for new files this often",
}


def build_parser(
    subjects: JobGroups = JOB_GROUPS, program: str = "cellarbook"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program,
        epilog=_format_job_list(subjects),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in itertools.chain(*subjects.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=_get_job_summary(job)
        )
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "data_dir", help="the folder with the input tables, or with CSV exports"
        )
        subparser.add_argument(
            "--output", help="where to write; without it nothing is kept"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            help="how many rows to print (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in _get_job_options(job):
            if option.name != "output":
                _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None,
    subjects: JobGroups = JOB_GROUPS,
    program: str = "cellarbook",
) -> None:
    args = build_parser(subjects, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellarbook").setLevel(logging.INFO)

    job = args.run
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session(
        f"{program} {args.job}", dict(setting.split("=", 1) for setting in args.conf)
    )
    result_df = job(spark, args.data_dir, **options)
    if args.output and "output" not in options:
        result_df = publish(result_df, args.output, RESULT_DATASET)
    if args.show:
        result_df.drop(
            *(column for column, dtype in result_df.dtypes if dtype == "binary")
        ).show(args.show, truncate=False)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = (typing.get_args(option.annotation) or [option.annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": option_type}
    )
    help_text = _OPTION_HELP.get(option.name, "default: %(default)s")
    parser.add_argument(
        f"--{option.name.replace('_', '-')}",
        default=option.default,
        help=help_text,
        **kwargs,
    )


def _get_job_summary(job: Job) -> str:
    return job.__doc__.splitlines()[0]


def _format_job_list(subjects: JobGroups) -> str:
    sections = (
        "\n".join(
            [
                f"{group_name}:",
                *(f"  {job.__name__:31}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for group_name, jobs in subjects.items()
    )
    return "\n\n".join(sections)
