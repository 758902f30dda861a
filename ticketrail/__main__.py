"""CLI entry point for ``python -m ticketrail`` and ``spark-submit``."""

import sys

from ticketrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
