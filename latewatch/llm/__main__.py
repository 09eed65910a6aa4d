"""CLI entry point for the text operators: ``python -m latewatch.llm JOB ...``."""

import sys

from latewatch import cli
from latewatch.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(
        cli.main(
            parser=cli.build_parser(
                JOBS, "latewatch.llm", "Preparing text for training language models."
            )
        )
    )
