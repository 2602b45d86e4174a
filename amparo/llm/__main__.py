"""Command-line interface: ``python -m amparo.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from amparo.llm import jobs
from amparo.session import build_session

JOBS = (
    jobs.token_digests,
    jobs.document_lengths,
    jobs.document_languages,
    jobs.document_fingerprints,
    jobs.documents_without_repeated_lines,
    jobs.near_duplicate_documents,
    jobs.repeated_passage_report,
    jobs.nearest_embeddings,
    jobs.shard_manifest,
    jobs.training_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="amparo.llm", description="Run a job on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="where the tables are"
        )
        command.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new folder"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(f"amparo {options.job.__name__}")
    options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
