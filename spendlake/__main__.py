"""CLI entry point for `python -m spendlake` and spark-submit."""

import sys

from spendlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
