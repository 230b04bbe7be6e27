"""Run a corpus job from the command line: ``python -m effectframe.llm JOB --data tables/ --output out/``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from effectframe import build_session, publish
from effectframe.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.predict_languages,
        jobs.report_quality,
        jobs.group_near_duplicates,
        jobs.report_contamination,
        jobs.report_personal_data,
        jobs.report_licenses,
        jobs.report_blocked_pages,
        jobs.filter_pages,
        jobs.render_chats,
        jobs.report_chats,
        jobs.pack_documents,
        jobs.shard_documents,
        jobs.audit_mirror,
        jobs.report_mirror_changes,
        jobs.mix_documents,
        jobs.whiten_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="effectframe.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="where to publish the result")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    publish(JOBS[args.job](spark, args.data), args.output).show(truncate=60)


if __name__ == "__main__":
    main()
