"""Command-line interface for the library's jobs, run with ``python -m effectframe`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from effectframe.models.additive import Effect
from effectframe.models.store import ModelStore
from effectframe.models.study import StudySettings
from effectframe.models.training import fit
from effectframe.plans import (
    diagnostics,
    fitting,
    learning,
    profiling,
    recommending,
    records,
    selection,
    splitting,
    study,
)
from effectframe.session import build_session
from effectframe.sources.deliveries import load_archives, load_text_files
from effectframe.sources.sync import DEFAULT_PARTITIONS, SyncedTable
from effectframe.storage.tables import publish
from effectframe.streaming import effects, landing, scoring
from effectframe.streaming.runner import Pace

BATCH_MODULES = (
    records,
    profiling,
    splitting,
    study,
    fitting,
    selection,
    diagnostics,
    learning,
    recommending,
)
STREAM_MODULES = (landing, effects, scoring)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the table jobs by name: all public functions whose first two parameters are ``spark, data_dir``."""
    return {
        name: func
        for module in (*BATCH_MODULES, *STREAM_MODULES)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_table_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in parameters else {}
    for config in (
        Pace(args.every),
        _build_study_settings(args),
        scoring.Schedule(args.refit_every, args.retune_every),
    ):
        job_kwargs.update(
            {
                name: config
                for name, param in parameters.items()
                if type(param.default) is type(config)
            }
        )
    result_df = job(spark, args.data, **job_kwargs)
    return (
        result_df
        if args.output is None
        else publish(result_df, f"{args.output}/{args.job}")
    )


def _build_study_settings(args: argparse.Namespace) -> StudySettings:
    return StudySettings(args.seed, args.fraction, args.grid, args.repeats)


def _study_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return study.repeat_study(
        spark,
        args.ratings,
        args.catalog,
        args.output,
        args.seeds or [args.seed],
        _build_study_settings(args),
    )


def _study_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_df = spark.read.parquet(args.input)
    return study.run_study_by_keys(
        input_df,
        args.target,
        args.key,
        args.id,
        args.output,
        _build_study_settings(args),
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return landing.watch_archive_folder(
        spark, args.archives, args.output, Pace(args.every), args.numbered
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ModelStore(spark, args.model)
    store.save(fit(spark.read.parquet(args.input), args.target, args.effect))
    return store.load().summary()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = ModelStore(spark, args.model).load()
    return publish(
        model.transform(spark.read.parquet(args.input), fallback=args.fallback),
        args.output,
    )


def _effect(text: str) -> Effect:
    key, _, penalty = text.partition("=")
    try:
        return Effect(key, key, float(penalty or 0))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _grid(text: str) -> tuple[float, ...]:
    """Parse penalties from a comma-separated list ('0,1,5') or an inclusive start:stop:step range ('0:10:0.25')."""
    try:
        if ":" in text:
            start, stop, step = map(Fraction, text.split(":"))
            penalties = [start + i * step for i in range((stop - start) // step + 1)]
        else:
            penalties = [Fraction(part) for part in text.split(",")]
    except (ValueError, ZeroDivisionError) as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither like 0,1,5 nor like 0:10:0.25."
        ) from error
    if min(penalties, default=-1) < 0:
        raise argparse.ArgumentTypeError(
            "A grid holds at least one penalty, and all are not negative."
        )
    return tuple(map(float, penalties))


def _add_study_arguments(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("study settings")
    defaults = StudySettings()
    group.add_argument(
        "--seed", type=int, default=defaults.seed, help="the seed of every draw"
    )
    group.add_argument(
        "--fraction",
        type=float,
        default=defaults.fraction,
        help="the share of the rows in each hold-out",
    )
    group.add_argument(
        "--grid",
        type=_grid,
        default=defaults.grid,
        help="the penalties to try, as 0,1,5 or 0:10:0.25",
    )
    group.add_argument(
        "--repeats",
        type=int,
        default=defaults.repeats,
        help="how many hold-outs to tune on",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="effectframe", description="Additive-effects rating models on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' offers")

    def add_command(
        name: str, summary: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    def add_interval_argument(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep a stream running, for example '1 minute'",
        )

    study_parser = add_command(
        "study",
        "run the whole study on a folder of zip files; resumes after a stop",
        lambda spark, args: study.run_study(
            spark,
            args.archives,
            args.output,
            _build_study_settings(args),
            args.numbered,
        ),
        "archives",
        "output",
    )
    study_text_parser = add_command(
        "study-text",
        "the same on unpacked files",
        _study_text,
        "ratings",
        "catalog",
        "output",
    )
    study_text_parser.add_argument(
        "--seeds",
        type=int,
        nargs="+",
        help="repeat the study under each of these seeds",
    )
    study_table_parser = add_command(
        "study-table",
        "study any Parquet table",
        _study_table,
        "input",
        "target",
        "id",
        "output",
    )
    study_table_parser.add_argument(
        "--key",
        action="append",
        required=True,
        help="a key column, in the order of fitting",
    )
    load_parser = add_command(
        "load-archives",
        "load a folder of zip files into a joined table",
        lambda spark, args: load_archives(
            spark, args.archives, args.output, numbered=args.numbered
        ),
        "archives",
        "output",
    )
    add_command(
        "load-text",
        "load unpacked rating and catalog files into a joined table",
        lambda spark, args: load_text_files(
            spark, args.ratings, args.catalog, args.output
        ),
        "ratings",
        "catalog",
        "output",
    )
    sync_parser = add_command(
        "sync-text",
        "keep a joined table in step with folders of unpacked files, and list the files that changed",
        lambda spark, args: SyncedTable(spark, args.output, args.partitions).sync(
            args.ratings, args.catalog
        ),
        "ratings",
        "catalog",
        "output",
    )
    sync_parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="in how many parts to store the table",
    )
    watch_parser = add_command(
        "watch-archives",
        "append the ratings of new zip files to a table",
        _watch,
        "archives",
        "output",
    )
    add_interval_argument(watch_parser)

    fit_parser = add_command(
        "fit",
        "fit a model on any Parquet table and save it",
        _fit,
        "input",
        "target",
        "model",
    )
    fit_parser.add_argument(
        "--effect",
        type=_effect,
        action="append",
        required=True,
        metavar="KEY[=PENALTY]",
    )
    score_parser = add_command(
        "score",
        "score any Parquet table with a saved model",
        _score,
        "input",
        "model",
        "output",
    )
    score_parser.add_argument(
        "--fallback",
        action="store_true",
        help="let unseen key values add 0 instead of giving null",
    )

    run_parser = add_command(
        "run", "run one job on a folder of tables", _run_table_job, "data"
    )
    run_parser.add_argument("job", choices=discover_table_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--output",
        help="where to keep the job's tables and, under the job's name, its result",
    )
    add_interval_argument(run_parser)
    for name, seconds in vars(scoring.Schedule()).items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=seconds,
            metavar="SECONDS",
        )

    for subparser in (study_parser, study_text_parser, study_table_parser, run_parser):
        _add_study_arguments(subparser)
    for subparser in (study_parser, load_parser, watch_parser):
        subparser.add_argument(
            "--numbered",
            action="store_true",
            help="take ids from file names such as 17_export.zip",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_table_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.local)
    args.action(spark, args).show(args.show, truncate=60)
