"""CLI for the corpus jobs. Run `python -m tenure.llm` or pass this file to `spark-submit`."""

import argparse

from tenure import cli
from tenure.llm import jobs

JOBS = (
    jobs.secret_findings,
    jobs.embedding_duplicates,
    jobs.url_rulings,
    jobs.backoff_scores,
    jobs.simhash_groups,
    jobs.packed_pieces,
    jobs.packed_sequences,
    jobs.source_mix,
    jobs.nearest_vectors,
    jobs.toxicity_scores,
    jobs.archive_pages,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenure.llm", description="Training-data jobs on Spark."
    )
    cli.add_job_subcommands(parser, {job.__name__: job for job in JOBS})
    return parser


if __name__ == "__main__":
    cli.main(parser=build_parser())
