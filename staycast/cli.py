"""Find the customers who are likely to leave, and check the models that say so."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staycast.models.classifiers import standard_candidates
from staycast.models.scorer import Scorer
from staycast.plans import (
    campaigns,
    evaluation,
    exploration,
    ingestion,
    live,
    preparation,
    profiling,
    ranking,
    selection,
    study,
    training,
)
from staycast.plans.inputs import load_training_table
from staycast.session import build_session
from staycast.sources.csv_files import number_lines, read_text, stream_text
from staycast.sources.store import publish
from staycast.streaming.jobs import Pace, load_files
from staycast.telecom import CHURN, CHURN_WITHOUT_ID, get_record_schema

_JOB_MODULES = (
    study,
    ingestion,
    profiling,
    exploration,
    preparation,
    training,
    selection,
    evaluation,
    ranking,
    campaigns,
    live,
)


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that accept ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_parameter(function, "data_dir")
    }


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    text_df = read_text(spark, {"train": args.train, "test": args.test})
    churn_study = study.Study(text_df, args.results, args.spec)
    summary_df = churn_study.run()
    churn_study.scores()
    return summary_df.orderBy("stage", "model_name")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    text_df = read_text(spark, {"train": args.train, "test": args.test})
    return ingestion.load_lines(number_lines(text_df), args.output, args.spec).counts()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    text_df = stream_text(
        spark, {"train": args.train, "test": args.test}, args.files_per_batch
    )
    job = load_files(text_df, get_record_schema(args.spec), args.spec, args.output)
    return job.run(args.every).counts()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    name = args.classifier
    train_df = load_training_table(spark, args.data)
    estimator = standard_candidates(CHURN)[name]
    if args.balanced:
        scorer = Scorer.fit_balanced({name: estimator}, train_df, CHURN)[name]
    else:
        scorer = Scorer.fit(estimator, train_df, CHURN)
    scorer.save(spark, args.model)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    scorer = Scorer.load(spark, args.model)
    scorer = replace(scorer, spec=replace(scorer.spec, key=args.spec.key))
    lines = number_lines(read_text(spark, {"new": args.files}))
    return training.score_lines(scorer, lines, args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = find_jobs()[args.job]
    all_options = {
        "output": args.output,
        "pace": Pace(args.every, args.files_per_batch),
        "validation": replace(selection.FIVE_FOLDS, folds=args.folds, seed=args.seed),
    }
    job_options = {
        name: value for name, value in all_options.items() if _has_parameter(job, name)
    }
    result_df = job(spark, args.data, **job_options)
    if args.output and "output" not in job_options:
        return publish(spark, args.output, {args.job: result_df})[args.job]
    return result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--show", type=int, default=30, metavar="N", help="result rows to print"
        )
        return sub

    def add_id_argument(sub: argparse.ArgumentParser) -> None:
        help_text = "the files need no customer id; records are known by file and line"
        spec_options = {"dest": "spec", "const": CHURN_WITHOUT_ID, "default": CHURN}
        sub.add_argument(
            "--no-id", action="store_const", help=help_text, **spec_options
        )

    def add_csv_arguments(sub: argparse.ArgumentParser) -> None:
        add_id_argument(sub)
        for split in ("train", "test"):
            help_text = f"{split} CSV files, folders or patterns"
            sub.add_argument(
                f"--{split}", nargs="+", required=True, metavar="PATH", help=help_text
            )

    def add_trigger_arguments(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. every '5 minutes'"
        )
        sub.add_argument(
            "--files-per-batch", type=int, metavar="N", help="limit each batch"
        )

    sub = add_command("study", _study, "run the whole study on CSV files, or resume it")
    add_csv_arguments(sub)
    sub.add_argument("--results", required=True, help="results folder")

    sub = add_command(
        "load", _load, "load CSV files into a typed table and a quarantine"
    )
    add_csv_arguments(sub)
    sub.add_argument("--output", required=True, help="result folder")

    sub = add_command(
        "watch", _watch, "load and prepare the CSV files that are new in two folders"
    )
    sub.add_argument("--train", required=True, help="folder where training files land")
    sub.add_argument("--test", required=True, help="folder where test files land")
    sub.add_argument("--output", required=True, help="result folder")
    add_id_argument(sub)
    add_trigger_arguments(sub)

    sub = add_command(
        "train", _train, "fit a classifier on the training table and save it"
    )
    sub.add_argument("--data", required=True, help="folder of Parquet tables")
    sub.add_argument("--classifier", choices=("NB", "RF", "GBT"), default="GBT")
    sub.add_argument(
        "--balanced", action="store_true", help="thin out the larger class first"
    )
    sub.add_argument("--model", required=True, help="folder to save the model in")

    sub = add_command(
        "score", _score, "score CSV files, labelled or not, with a saved model"
    )
    sub.add_argument("--model", required=True, help="folder of the saved model")
    sub.add_argument(
        "--files", nargs="+", required=True, metavar="PATH", help="CSV files"
    )
    sub.add_argument("--output", required=True, help="result folder")
    add_id_argument(sub)

    sub = add_command("run", _run, "run one job on a folder of Parquet tables")
    sub.add_argument(
        "job", choices=find_jobs(), metavar="JOB", help="see 'staycast jobs'"
    )
    sub.add_argument("--data", required=True, help="folder of Parquet tables")
    sub.add_argument("--output", help="result folder")
    for name in ("folds", "seed"):
        default, help_text = (
            getattr(selection.FIVE_FOLDS, name),
            f"{name} of jobs that cross-validate",
        )
        sub.add_argument(
            f"--{name}", type=int, default=default, metavar="N", help=help_text
        )
    add_trigger_arguments(sub)

    subparsers.add_parser("jobs", help="list the jobs that 'run' takes")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:27} {inspect.getdoc(job).splitlines()[0]}")
        return
    has_trigger_options = args.command == "run" and (args.every or args.files_per_batch)
    if has_trigger_options and not _has_parameter(find_jobs()[args.job], "pace"):
        parser.error("--every and --files-per-batch are only for the stream_* jobs")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    result_df = args.action(build_session(f"staycast {args.command}"), args)
    if result_df is not None:
        result_df.show(args.show, truncate=40)
