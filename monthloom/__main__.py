"""CLI entry point for ``python -m monthloom`` and ``spark-submit``."""

import sys

from monthloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
