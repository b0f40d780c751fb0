"""Run a corpus job on a folder of Parquet tables, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from staycast.llm import jobs
from staycast.session import build_session
from staycast.sources.store import publish

_JOBS = (
    jobs.license_scan,
    jobs.language_id,
    jobs.toxicity_scores,
    jobs.near_dedup,
    jobs.secret_scan,
    jobs.source_mix,
    jobs.sequence_packing,
    jobs.chat_segments,
    jobs.embedding_dedup,
    jobs.neighbour_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result as a new version in ``--output`` and print the first rows."""
    parser = argparse.ArgumentParser(prog="python -m staycast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        sub = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        sub.set_defaults(job=job)
        sub.add_argument(
            "--data", dest="data_dir", required=True, help="folder of Parquet tables"
        )
        sub.add_argument("--output", required=True, help="result folder")
        for dir_param in list(inspect.signature(job).parameters)[2:]:
            sub.add_argument(f"--{dir_param.replace('_', '-')}", metavar="DIR")

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session(f"staycast {job.__name__}")
    name = job.__name__
    publish(spark, output, {name: job(spark, **options)})[name].show(truncate=40)


if __name__ == "__main__":
    main()
