"""CLI for the corpus jobs: `python -m sparkroster.llm JOB DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from sparkroster.catalog import get_module_jobs
from sparkroster.llm import queries
from sparkroster.session import build_session
from sparkroster.sources.outputs import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a data folder, store its result as JOB.parquet and preview it."""
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(
        "python -m sparkroster.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and embeddings.parquet"
    )
    parser.add_argument("output", help="folder to write to")
    args = parser.parse_args(argv)
    result = jobs[args.job](build_session(), args.data_dir)
    publish(result, args.job, args.output).show()


if __name__ == "__main__":
    main()
