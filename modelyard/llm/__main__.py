"""CLI entry point for the corpus queries: ``python -m modelyard.llm JOB DATA_DIR [options]``."""

import sys

from modelyard.cli import main
from modelyard.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
