"""CLI entry point for ``python -m martwright`` and ``spark-submit``."""

import sys

from martwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
