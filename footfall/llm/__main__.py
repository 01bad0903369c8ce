"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import jobs
from footfall.session import build_session, temporary_stages

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.document_languages,
        jobs.rule_verdicts,
        jobs.quality_scores,
        jobs.document_fingerprints,
        jobs.near_duplicate_groups,
        jobs.simhash_groups,
        jobs.simhash_survivors,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.exported_tokens,
        jobs.training_triplets,
        jobs.conversation_prefixes,
        jobs.training_turns,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    job_summaries = (
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="footfall.llm",
        description=__doc__,
        epilog="\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--files", help="new folder for the archives or token files of a job"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = {"folder": args.files} if args.files else {}
    if job_kwargs and "folder" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no files")
    spark = build_session()
    with temporary_stages(spark):
        job(spark, args.data, **job_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
