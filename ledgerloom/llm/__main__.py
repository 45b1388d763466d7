"""CLI entry point for the corpus jobs: ``python -m ledgerloom.llm <job> <input folder> [options]``."""

from ledgerloom.catalog import get_package_jobs
from ledgerloom.cli import main

if __name__ == "__main__":
    main(jobs=get_package_jobs("llm"))
