"""CLI entry point for ``python -m latewatch`` and ``spark-submit``."""

import sys

from latewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
