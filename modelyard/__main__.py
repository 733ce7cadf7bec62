"""CLI entry point for ``python -m modelyard`` and ``spark-submit``."""

import sys

from modelyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
