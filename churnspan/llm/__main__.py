"""Command-line entry point for the corpus jobs: ``python -m churnspan.llm JOB --input DIR [--output DIR]``."""

from churnspan.cli import main
from churnspan.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
