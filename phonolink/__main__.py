"""CLI entry point for ``python -m phonolink`` and ``spark-submit``."""

import sys

from phonolink.cli import main

if __name__ == "__main__":
    sys.exit(main())
