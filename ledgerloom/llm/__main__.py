"""Command-line entry point: ``python -m ledgerloom.llm JOB INPUT_DIR [options]``."""

import sys

from ledgerloom.catalog import discover_jobs
from ledgerloom.cli import main

if __name__ == "__main__":
    sys.exit(
        main(
            jobs={
                job.__name__: job
                for job in discover_jobs("llm")
                if job.__module__.endswith(".queries")
            }
        )
    )
