"""CLI entry point for ``python -m loadcrest`` and ``spark-submit``."""

import sys

from loadcrest.cli import main

if __name__ == "__main__":
    sys.exit(main())
